"""Convert between broker messages and typed frames.

Parsing never fails a job or drops a row on malformed input. Every row is returned with a
rejection ``reason``, which is null for valid rows.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    is_valid_utf8,
    isnotnull,
    isnull,
    when,
)

from floorstream import schema
from floorstream.functions import evaluate_once, struct_of
from floorstream.functions.times import parse_iso_timestamp

EMPTY = "empty"
CORRUPT = "corrupt"

JSON_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "true",
}
# With options set, Spark parses every schema field, so type errors are caught in unused ones too.
_JSON_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_unreadable",
    "allowSingleQuotes": "false",
}
_TIME_FIELDS = ("timestamp", "@timestamp")

# Maps each JSON frame field to its column name.
JSON_FIELDS = {
    "version": "version",
    "id": "frame_id",
    "timestamp": "frame_time",
    "location": "location",
    "sensor": "sensor",
    "analyticsModule": "analytics_module",
    "objects": "objects",
}


def read_frames(messages: DataFrame, json_schema: str = schema.JSON_FRAME) -> DataFrame:
    """Parse messages into typed frames with ``reason``, ``payload_bytes`` and the raw ``value``."""
    return flatten_frames(
        event_time(parse_frames(decode_records(messages), json_schema))
    )


def decode_records(messages: DataFrame) -> DataFrame:
    """Cast key and payload to strings (``key``, ``value``); use the message ID as ``record_id``."""
    return messages.selectExpr(
        "message_id AS record_id",
        "topic",
        "received_at",
        "string(message_key) AS key",
        "string(payload) AS value",
        "bigint(coalesce(octet_length(payload), 0)) AS payload_bytes",
    )


def parse_frames(records: DataFrame, json_schema: str = schema.JSON_FRAME) -> DataFrame:
    """Parse ``value`` with ``json_schema``, adding a ``parsed`` struct and a rejection ``reason``.

    Null or blank values are marked ``empty``. Values that aren't a UTF-8 JSON object, or have a
    schema field of the wrong type, are marked ``corrupt``. ``parsed`` is undefined in both cases.
    """
    parsed_json = from_json(
        "value", f"{json_schema}, _unreadable string", _JSON_READ_OPTIONS
    )
    is_corrupt = isnotnull("parsed._unreadable") | ~is_valid_utf8("value")
    reason = when(isnull("parsed"), EMPTY).when(is_corrupt, CORRUPT)
    return records.withColumn("parsed", evaluate_once(parsed_json)).withColumn(
        "reason", reason
    )


def event_time(parsed: DataFrame) -> DataFrame:
    """Add ``frame_time`` from ``timestamp``, falling back to ``@timestamp``.

    Rows with an unparseable value in either field are marked ``corrupt``.
    """
    frame = col("parsed")
    timestamps = col("instants")
    parse_expr = struct_of(
        **{name: parse_iso_timestamp(frame[name]) for name in _TIME_FIELDS}
    )
    parse_failures = (
        frame[name].isNotNull() & timestamps[name].isNull() for name in _TIME_FIELDS
    )
    return (
        reject(
            parsed.withColumn("instants", evaluate_once(parse_expr)),
            reduce(or_, parse_failures),
            CORRUPT,
        )
        .withColumn(
            "frame_time", coalesce(*(timestamps[name] for name in _TIME_FIELDS))
        )
        .drop("instants")
    )


def has_unreadable_time(frame: Column) -> Column:
    """Check whether either timestamp field of a parsed frame is non-null but unparseable."""
    values = (frame[name] for name in _TIME_FIELDS)
    return reduce(
        or_,
        (value.isNotNull() & parse_iso_timestamp(value).isNull() for value in values),
    )


def flatten_frames(parsed: DataFrame) -> DataFrame:
    """Promote the parsed fields to top-level frame columns; inner structs stay nested."""
    return parsed.selectExpr(
        "* EXCEPT (parsed, frame_time)",
        "parsed.version",
        "parsed.id AS frame_id",
        "frame_time",
        "parsed.location",
        "parsed.sensor",
        "parsed.analyticsModule AS analytics_module",
        "parsed.objects",
    )


def reject(df: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set the rejection ``reason`` on rows matching ``condition``, keeping any existing reason."""
    return df.withColumn("reason", coalesce("reason", when(condition, reason)))


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the rows with no rejection ``reason``, dropping that column."""
    return df.filter("reason IS NULL").drop("reason")


def filter_rejected(df: DataFrame) -> DataFrame:
    """Return the rows with a rejection ``reason``."""
    return df.filter("reason IS NOT NULL")
