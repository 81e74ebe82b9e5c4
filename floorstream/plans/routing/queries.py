"""Split the raw camera stream into one stream per floor."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from floorstream.functions.times import timestamp_literal
from floorstream.operators import routing
from floorstream.operators.parsing import filter_accepted, decode_records, read_frames
from floorstream.sinks.fanout import read_fanout
from floorstream.sources import streams
from floorstream.sources.replay import Replay
from floorstream.sources.streams import subscribe
from floorstream.sources.tables import read_table, stream_address, stream_table
from floorstream.storage.scratch import materialize, new_scratch_path
from floorstream.streaming.router import start_router
from floorstream.streaming.runner import start

RESTART_AT = datetime(2024, 3, 21, tzinfo=UTC)


def raw_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consume the raw stream and log one row per message, excluding the payload."""
    records = decode_records(
        streams.raw_stream(spark, stream_address(data_dir, "camera_messages"))
    )
    log_df = records.selectExpr(
        "record_id AS message_id", "topic", "received_at", "payload_bytes"
    )
    return _drain_to_parquet(log_df, output_dir or new_scratch_path(spark, "raw-log"))


def floor_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consume all floor streams and log each parseable frame with its topic and key."""
    parsed = read_frames(
        streams.floor_stream(spark, stream_address(data_dir, "floor_messages"))
    )
    log_df = filter_accepted(parsed).selectExpr(
        "record_id AS message_id",
        "topic",
        "make_valid_utf8(key) AS record_key",
        "frame_id",
        "frame_time",
        "array_size(objects) AS object_count",
    )
    return _drain_to_parquet(log_df, output_dir or new_scratch_path(spark, "floor-log"))


def route_by_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the router, returning each message's destination topic and any rejection reason."""
    routed = routing.route_by_floor(
        read_frames(read_table(spark, data_dir, "camera_messages"))
    )
    return routed.selectExpr("record_id AS message_id", "destination", "reason")


def routed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the router, returning the topic, key and JSON value of each record it would send."""
    routed = routing.route_by_floor(
        read_frames(read_table(spark, data_dir, "camera_messages"))
    )
    return routing.routed_records(routed).selectExpr(
        "message_id",
        "topic",
        "string(message_key) AS record_key",
        "string(payload) AS record_value",
    )


def route_frames_by_floor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the router over the raw stream and return the records written to the floor streams."""
    output_dir = output_dir or new_scratch_path(spark, "router")
    messages = stream_table(spark, data_dir, "camera_messages")
    start_router(
        messages, f"{output_dir}/streams", f"{output_dir}/checkpoint"
    ).awaitTermination()
    return routing.describe_records(
        subscribe(read_fanout(spark, f"{output_dir}/streams"))
    )


def route_frames_after_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    restart_at: datetime = RESTART_AT,
) -> DataFrame:
    """Demonstrate that the router delivers each record exactly once across restarts.

    The router runs three times: on messages received before ``restart_at``, on the remaining
    messages, and with no new input. Returns the record count per topic after each run.
    """
    output_dir = output_dir or new_scratch_path(spark, "router-drill")
    streams_dir = f"{output_dir}/streams"
    replay = Replay(
        read_table(spark, data_dir, "camera_messages"), f"{output_dir}/arrivals"
    )

    def run_router() -> DataFrame:
        start_router(
            replay.stream(), streams_dir, f"{output_dir}/checkpoint"
        ).awaitTermination()
        return subscribe(read_fanout(spark, streams_dir))

    replay.deliver(until=timestamp_literal(restart_at))
    first_run = materialize(
        run_router().groupBy("topic").agg(count("*").alias("records_first"))
    )
    replay.deliver()
    second_run = materialize(
        run_router().groupBy("topic").agg(count("*").alias("records_second"))
    )
    third_run = (
        routing.describe_records(run_router())
        .groupBy("topic")
        .agg(
            count("*").alias("records_third"), F.sum("object_count").alias("detections")
        )
    )
    return (
        first_run.join(second_run, "topic", "full")
        .join(third_run, "topic", "full")
        .fillna(0)
    )


def _drain_to_parquet(stream: DataFrame, output_dir: str) -> DataFrame:
    """Append all available data from a stream to a Parquet table and return that table."""
    writer = stream.writeStream.format("parquet").option("path", f"{output_dir}/log")
    start(writer, f"{output_dir}/checkpoint", interval=None).awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{output_dir}/log")
