"""Route each frame to its floor's topic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, from_json, isnull, lit, to_json, when

from floorstream.functions import evaluate_once, struct_of
from floorstream.operators.frames import NO_FLOOR, quarantine_record
from floorstream.operators.parsing import JSON_FIELDS, JSON_WRITE_OPTIONS, reject
from floorstream.schema import FLOOR_TOPIC_PREFIX, QUARANTINE, QUARANTINE_TOPIC

_FRAME_SUMMARY_SCHEMA = (
    "timestamp timestamp, sensor struct<id: string>, objects array<struct<id: string>>"
)


def route_by_floor(parsed: DataFrame) -> DataFrame:
    """Add each parsed frame's ``destination`` topic.

    A successfully parsed frame only needs a floor; validation is left to the downstream floor job.
    All other messages are routed to the quarantine topic.
    """
    floor_topic = concat(lit(FLOOR_TOPIC_PREFIX), "location.floor")
    destination = when(isnull("reason"), floor_topic).otherwise(QUARANTINE_TOPIC)
    checked = reject(parsed, isnull("location.floor"), NO_FLOOR)
    return checked.withColumn("destination", destination)


def routed_records(routed: DataFrame) -> DataFrame:
    """Build one output message for each input message.

    A frame is keyed by its id, with its schema fields and topic serialized as JSON. A quarantined
    message carries the rejection reason instead of its payload, which may contain credentials.
    """
    is_frame = isnull("reason")
    frame_json = to_json(
        struct_of(**JSON_FIELDS, topic="destination"), JSON_WRITE_OPTIONS
    )
    quarantine_json = to_json(quarantine_record(), JSON_WRITE_OPTIONS)
    return routed.select(
        col("record_id").alias("message_id"),
        col("destination").alias("topic"),
        "received_at",
        when(is_frame, col("frame_id").cast("string"))
        .cast("binary")
        .alias("message_key"),
        when(is_frame, frame_json)
        .otherwise(quarantine_json)
        .cast("binary")
        .alias("payload"),
    )


def describe_records(messages: DataFrame) -> DataFrame:
    """Decode routed frames to strings and extract each one's camera, time and detection count."""
    records = messages.selectExpr(
        "message_id",
        "topic",
        "string(message_key) AS record_key",
        "string(payload) AS record_value",
    )
    frame_summary = evaluate_once(from_json("record_value", _FRAME_SUMMARY_SCHEMA))
    return records.withColumn("frame", frame_summary).selectExpr(
        *records.columns,
        "frame.sensor.id AS sensor_id",
        "frame.timestamp AS frame_time",
        "array_size(frame.objects) AS object_count",
    )


def parse_quarantine_records(messages: DataFrame) -> DataFrame:
    """Parse the messages routed to the quarantine topic into a table of rejection reasons."""
    record = from_json(col("payload").cast("string"), QUARANTINE).alias("notice")
    return (
        messages.filter(col("topic") == QUARANTINE_TOPIC)
        .select(record)
        .select("notice.*")
    )
