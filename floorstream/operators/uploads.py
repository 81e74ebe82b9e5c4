"""Parse frames from uploaded files and reconcile them with the live feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    count_if,
    exists,
    isnull,
    lit,
    min_by,
    posexplode_outer,
    struct,
    when,
)

from floorstream import schema
from floorstream.operators.frames import DEDUP_KEY, entity_keys, require_dedup_key
from floorstream.operators.parsing import (
    CORRUPT,
    event_time,
    flatten_frames,
    has_unreadable_time,
    parse_frames,
    reject,
)

# Frame sources in priority order, most trusted first.
SOURCES = ("live", "file", "compact")


def read_uploaded_frames(files: DataFrame) -> DataFrame:
    """Parse typed frames from a DataFrame of ``file_id`` and ``file_text``.

    A frame is identified by its file (``record_id``) and its position in the file's array
    (``frame_index``). Parsing is all-or-nothing per file: a malformed file produces a single row
    with a ``reason`` and a null ``frame_index``.
    """
    raw_records = files.withColumnsRenamed(
        {"file_id": "record_id", "file_text": "value"}
    )
    parsed = parse_frames(raw_records, schema.JSON_BATCH_FILE).drop("value")
    frame_array = when(isnull("reason"), col("parsed.cameras"))
    exploded = (
        reject(parsed, exists("parsed.cameras", has_unreadable_time), CORRUPT)
        .select("*", posexplode_outer(frame_array).alias("frame_index", "element"))
        .filter("element IS NOT NULL OR reason IS NOT NULL")
        .drop("parsed")
        .withColumnRenamed("element", "parsed")
    )
    return flatten_frames(event_time(exploded))


def union_sources(
    live: DataFrame, uploaded: DataFrame, compact: DataFrame
) -> DataFrame:
    """Union the parsed frames from all three sources and validate their entity and dedup keys."""
    combined = (
        live.withColumn("source", lit("live"))
        .unionByName(
            uploaded.withColumn("source", lit("file")), allowMissingColumns=True
        )
        .unionByName(
            compact.withColumn("source", lit("compact")), allowMissingColumns=True
        )
        .withColumnRenamed("record_id", "source_id")
        .select("source", "source_id", "frame_index", "reason", *schema.FRAME_COLUMNS)
    )
    return require_dedup_key(entity_keys(combined))


def deduplicate_by_source_priority(frames: DataFrame) -> DataFrame:
    """Deduplicate accepted frames, keeping the earliest copy from the highest-priority source.

    ``<source>_copies`` counts how often each source delivered the frame.
    """
    source = col("source")
    sort_key = struct(
        array_position(lit([*SOURCES]), source), "source_id", "frame_index"
    )
    source_counts = (
        count_if(source == name).alias(f"{name}_copies") for name in SOURCES
    )
    return _deduplicate_frames(frames, sort_key, *source_counts)


def missing_frames(uploaded: DataFrame, history: DataFrame) -> DataFrame:
    """Deduplicate valid uploaded frames that have an id and a time; return those not in ``history``."""
    keyed_frames = uploaded.filter("frame_id IS NOT NULL AND frame_time IS NOT NULL")
    candidates = _deduplicate_frames(keyed_frames, struct("record_id", "frame_index"))
    return candidates.join(
        history.select(*DEDUP_KEY).distinct(), list(DEDUP_KEY), "left_anti"
    )


def _deduplicate_frames(
    frames: DataFrame, sort_key: Column, *aggregates: Column
) -> DataFrame:
    non_key_fields = struct(*(name for name in frames.columns if name not in DEDUP_KEY))
    deduplicated = frames.groupBy(*DEDUP_KEY).agg(
        min_by(non_key_fields, sort_key).alias("kept"), *aggregates
    )
    return deduplicated.select("*", "kept.*").drop("kept")
