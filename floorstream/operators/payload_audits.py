"""Audit raw camera payloads for schema drift, id variants and exposed credentials."""

import json
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    flatten,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_from_arrays,
    posexplode,
    schema_of_variant,
    size,
    split,
    substring,
    timestamp_micros,
    transform,
    try_parse_json,
    try_validate_utf8,
    unix_micros,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from floorstream import schema
from floorstream.distributed.lookups import join_lookup
from floorstream.functions import evaluate_once, struct_of
from floorstream.functions.text import canonical_id, has_login
from floorstream.operators.parsing import filter_accepted, read_frames
from floorstream.storage.scratch import Workspace, materialize

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
# Covers the root and the four nesting levels of a frame in a single pass.
_LEVELS_PER_PASS = 5
_MESSAGE_COLUMNS = ("topic", "received")
_FIELD_COUNTS_SCHEMA = "topic string, path string, json_type string, found long, payloads long, earliest long"


def id_variants(frames: DataFrame) -> DataFrame:
    """Return each distinct raw location, floor and camera id with its frame count and document key.

    ``canonical_id`` is null if the raw id is not a UUID. ``spellings`` counts the raw ids of the
    same kind that normalize to the same key.
    """
    ids = frames.select("location.id", "location.floor", "sensor.id")
    id_counts = materialize(
        ids.toDF("location", "floor", "camera")
        .unpivot(
            ids=[], values=None, variableColumnName="kind", valueColumnName="raw_id"
        )
        .where("raw_id IS NOT NULL")
        .groupBy("kind", "raw_id")
        .agg(F.count("*").alias("frames"))
        .withColumn("canonical_id", canonical_id("raw_id"))
    )
    join_key = ["kind", "canonical_id"]
    uuids = id_counts.where("canonical_id IS NOT NULL")
    non_uuids = id_counts.where("canonical_id IS NULL")
    return (
        join_lookup(
            uuids,
            uuids.groupBy(*join_key).agg(F.count("*").alias("spellings")),
            join_key,
        )
        .unionByName(non_uuids, allowMissingColumns=True)
        .select("kind", "raw_id", "canonical_id", "frames", "spellings")
    )


def find_exposed_credentials(messages: DataFrame) -> DataFrame:
    """Find cameras, per server, whose ``sensor.uri`` contains credentials. URIs are never returned."""
    # Parse as a variant: as a string, an array or object would become JSON text that may look like a URL.
    uri = from_json("value", "sensor struct<uri: variant>")["sensor"]["uri"]
    is_exposed = (schema_of_variant("uri") == "STRING") & has_login(
        col("uri").cast("string")
    )
    return (
        filter_accepted(read_frames(messages))
        .withColumns({"camera_id": canonical_id("sensor.id"), "uri": uri})
        .where("camera_id IS NOT NULL")
        .withColumn("exposed_at", when(is_exposed, col("received_at")))
        .groupBy("topic", "camera_id")
        .agg(
            F.count("*").alias("messages"),
            F.count("exposed_at").alias("exposed_messages"),
            F.min("exposed_at").alias("first_exposed_at"),
            F.max("exposed_at").alias("last_exposed_at"),
        )
        .where("exposed_messages > 0")
    )


def field_census(messages: DataFrame) -> DataFrame:
    """Count the JSON paths and value types that each server sends, to detect schema drift.

    Counts every value, at any depth, in every payload that is a JSON object. A path joins keys
    with ``.`` and marks array elements with ``[]``. ``declared`` indicates whether the path is in
    the frame schema. Values are never returned.

    Payloads are parsed into variants and flattened several levels per pass. A payload stays in one
    row until its distinct fields are known, so aggregation state is per field rather than per
    message. Only the few payloads that Spark's parser rejects, such as those with duplicate keys,
    fall back to Python.
    """
    frame_schema = StructType.fromDDL(schema.JSON_FRAME)
    declared_paths = [
        path
        for field in frame_schema
        for path in _declared_paths(field.name, field.dataType)
    ]
    # The intermediate tables hold raw values that may include credentials, so they are dropped on exit.
    with Workspace(messages.sparkSession, "census") as workspace:
        return materialize(
            _profile_payload_fields(messages, workspace)
            .groupBy("topic", "path", "json_type")
            .agg(
                F.sum("found").alias("occurrences"),
                F.sum("payloads").alias("messages"),
                timestamp_micros(F.min("earliest")).alias("first_received_at"),
            )
            .withColumn("declared", col("path").isin(declared_paths))
        )


def _profile_payload_fields(messages: DataFrame, workspace: Workspace) -> DataFrame:
    root = evaluate_once(
        try_parse_json(try_validate_utf8(col("payload").cast("string")))
    )
    parsed = messages.withColumn("received", unix_micros("received_at")).withColumn(
        "value", root
    )
    is_object = col("payload").cast("string").rlike(r"\A\s*\{")
    remaining = parsed.where(is_object & isnotnull("value")).select(
        *_MESSAGE_COLUMNS,
        array().cast("array<string>").alias("fields"),
        array(struct_of(path=lit(None).cast("string"), value="value")).alias("pending"),
    )
    pass_counts = []
    while True:
        flattened = _flatten_levels(remaining)
        pass_counts.append(workspace.table(_count_fields(flattened)))
        if pass_counts[-1].where("path IS NULL").isEmpty():
            break
        remaining = workspace.table(flattened.where("size(pending) > 0"))
    unparsed = parsed.where(is_object & isnull("value")).select(
        "topic", "received", "payload"
    )
    field_counts = reduce(DataFrame.union, pass_counts).where("path IS NOT NULL")
    return unparsed.mapInPandas(_tally_paths, _FIELD_COUNTS_SCHEMA).union(field_counts)


def _flatten_levels(payloads: DataFrame) -> DataFrame:
    """Flatten ``_LEVELS_PER_PASS`` levels of ``pending`` into ``fields``; deeper values stay pending.

    A field is encoded as ``"<json_type> <path>"``. The root has no path, so its field is null.
    """
    for _ in range(_LEVELS_PER_PASS):
        expanded = evaluate_once(transform("pending", _expand_value)).alias("opened")
        payloads = payloads.select(*_MESSAGE_COLUMNS, "fields", expanded).select(
            *_MESSAGE_COLUMNS,
            concat("fields", "opened.field").alias("fields"),
            flatten(array_compact("opened.members")).alias("pending"),
        )
    return payloads


def _expand_value(pending: Column) -> Column:
    """Return a value's ``field`` and, if it is an object or an array, its ``members``."""
    path, value = pending["path"], pending["value"]
    object_members = transform(
        map_entries(value.try_cast("map<string, variant>")),
        lambda entry: struct_of(
            path=concat_ws(".", path, entry["key"]), value=entry["value"]
        ),
    )
    array_elements = transform(
        value.try_cast("array<variant>"),
        lambda element: struct_of(path=concat(path, lit("[]")), value=element),
    )

    def build_node(members: Column, elements: Column) -> Column:
        container_type = when(members.isNotNull(), "object").when(
            elements.isNotNull(), "array"
        )
        field = concat(container_type.otherwise(_json_type(value)), lit(" "), path)
        return struct_of(field=field, members=coalesce(members, elements))

    # Bind the members as lambda arguments so they are evaluated once despite being referenced twice.
    return zip_with(array(object_members), array(array_elements), build_node)[0]


def _count_fields(payloads: DataFrame) -> DataFrame:
    """Count, per topic and field, the total occurrences and the payloads that contain the field.

    Payloads that still have ``pending`` values are counted under a null path instead.
    """
    fields = when(size("pending") == 0, col("fields")).otherwise(lit(["unfinished"]))
    field_lists = posexplode(array(fields, array_distinct(fields))).alias(
        "list", "listed"
    )
    is_distinct = col("list") == 1
    parts = split("field", " ", 2)
    return (
        payloads.select(*_MESSAGE_COLUMNS, field_lists)
        .select(*_MESSAGE_COLUMNS, "list", explode("listed").alias("field"))
        .where("field IS NOT NULL")
        .groupBy("topic", "field")
        .agg(count_if(~is_distinct), count_if(is_distinct), F.min("received"))
        .toDF("topic", "field", "found", "payloads", "earliest")
        .withColumns({"json_type": parts[0], "path": get(parts, 1)})
        .select("topic", "path", "json_type", "found", "payloads", "earliest")
    )


def _json_type(variant: Column) -> Column:
    """Return the JSON type of a leaf value, based on the prefix of its Spark type name."""
    prefix = substring(schema_of_variant(variant), 1, 3)
    json_types = {
        "STR": "string",
        "BOO": "boolean",
        "VOI": "null",
        "OBJ": "object",
        "ARR": "array",
    }
    type_by_prefix = map_from_arrays(
        lit(list(json_types)), lit(list(json_types.values()))
    )
    return coalesce(type_by_prefix[prefix], lit("number"))


def _declared_paths(path: str, data_type: DataType) -> Iterator[str]:
    yield path
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _declared_paths(f"{path}.{field.name}", field.dataType)
    elif isinstance(data_type, ArrayType):
        yield from _declared_paths(f"{path}[]", data_type.elementType)


def _tally_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        field_stats = {}
        for topic, received, payload in batch.itertuples(index=False):
            for field, count in Counter(_typed_paths(payload)).items():
                occurrences, payload_count, earliest = field_stats.get(
                    (topic, field), (0, 0, received)
                )
                field_stats[topic, field] = (
                    occurrences + count,
                    payload_count + 1,
                    min(earliest, received),
                )
        # A JSON escape can encode a lone surrogate, which is not a valid Spark string.
        rows = [
            (topic, path.encode(errors="replace").decode(), json_type, *stats)
            for (topic, (path, json_type)), stats in field_stats.items()
        ]
        if rows:
            yield pd.DataFrame(rows)


def _typed_paths(payload: bytes | None) -> Iterator[tuple[str, str]]:
    """Yield the path and type of every value in a payload, or nothing if it is not a JSON object."""
    try:
        root = json.loads((payload or b"").decode(), parse_int=float)
    except (ValueError, RecursionError):
        return
    stack = list(root.items()) if isinstance(root, dict) else []
    while stack:
        path, value = stack.pop()
        yield path, _JSON_TYPES[type(value)]
        if isinstance(value, dict):
            stack.extend((f"{path}.{name}", member) for name, member in value.items())
        elif isinstance(value, list):
            stack.extend((f"{path}[]", element) for element in value)
