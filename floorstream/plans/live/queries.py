"""Rebuild the streaming jobs' output tables by replaying recorded data.

The data is replayed in two batches, ordered by ``received_at``. The job stops after the first
and resumes from its checkpoint for the second. Each function returns the job's final table.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from floorstream.operators.frames import select_detection_fields
from floorstream.sources.replay import Replay
from floorstream.sources.tables import read_table
from floorstream.storage.scratch import new_scratch_path
from floorstream.storage.store import TableStore
from floorstream.streaming import (
    crowds,
    deduplication,
    heatmaps,
    monitoring,
    occupancy,
    synchronisation,
)


def stream_deduplicate_frames(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate frames in the raw stream, regardless of how often or how late they are resent."""
    messages = read_table(spark, data_dir, "camera_messages")
    store = _replay_stream(messages, deduplication.start_deduplication, output_dir)
    return store.read(deduplication.UNIQUE_FRAMES).selectExpr(
        "camera_id",
        "frame_id",
        "frame_time",
        "record_id AS message_id",
        "floor_id",
        "size(objects.id) AS object_count",
    )


def stream_live_heatmap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a heatmap of the floor streams whose weights decay with a one-hour half-life."""
    messages = read_table(spark, data_dir, "floor_messages")
    return _replay_stream(messages, heatmaps.start_live_heatmap, output_dir).read(
        heatmaps.LIVE_HEATMAP
    )


def approx_heavy_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each floor's heavy-hitter cells in bounded memory."""
    store = _replay_stream(
        _read_pruned_frames(spark, data_dir), heatmaps.start_heavy_cells, output_dir
    )
    return heatmaps.heavy_cells(store)


def stream_sliding_occupancy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each floor's occupancy over a 15-minute window that slides every 5 minutes."""
    store = _replay_stream(
        _read_pruned_frames(spark, data_dir),
        occupancy.start_sliding_occupancy,
        output_dir,
    )
    return store.read(occupancy.WINDOWS)


def stream_floor_activity_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group each floor's detections into activity sessions."""
    store = _replay_stream(
        _read_pruned_frames(spark, data_dir),
        occupancy.start_activity_sessions,
        output_dir,
    )
    return store.read(occupancy.SESSIONS)


def stream_crowd_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert staff when a camera detects a crowd in real time, ignoring late-arriving clips."""
    store = _replay_stream(
        _read_pruned_frames(spark, data_dir), crowds.start_crowd_alerts, output_dir
    )
    return store.read(crowds.CROWD_ALERTS)


def stream_silence_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise an alert when a camera sends no data for six hours, and close it when data resumes."""
    store = _replay_stream(
        _read_pruned_frames(spark, data_dir),
        monitoring.start_silence_alerts,
        output_dir,
    )
    return store.read(monitoring.ALERTS)


def stream_registry_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag frames in the floor streams that are inconsistent with the stored documents."""
    start_check = partial(
        monitoring.start_registry_check,
        floors=read_table(spark, data_dir, "stored_floors"),
        cameras=read_table(spark, data_dir, "stored_cameras"),
    )
    messages = read_table(spark, data_dir, "floor_messages")
    return (
        _replay_stream(messages, start_check, output_dir)
        .read(monitoring.FINDINGS)
        .drop("topic")
    )


def stream_feed_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor each camera server's volume, invalid messages and latency by arrival hour."""
    messages = read_table(spark, data_dir, "camera_messages")
    return _replay_stream(messages, monitoring.start_feed_health, output_dir).read(
        monitoring.FEED_HEALTH
    )


def stream_synchronise_cameras(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pair frames captured at the same time by different cameras on the same floor."""
    store = _replay_stream(
        _read_pruned_frames(spark, data_dir),
        synchronisation.start_synchronisation,
        output_dir,
    )
    return store.read(synchronisation.FRAME_PAIRS)


def _read_pruned_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the frame archive, pruning detection fields that no streaming job uses."""
    return select_detection_fields(
        read_table(spark, data_dir, "camera_frames"), "world_coordinates"
    )


def _replay_stream(
    source_df: DataFrame,
    start_job: Callable[[DataFrame, TableStore, str], StreamingQuery],
    output_dir: str | None,
) -> TableStore:
    output_dir = output_dir or new_scratch_path(source_df.sparkSession, "replay")
    store = TableStore(source_df.sparkSession, f"{output_dir}/store")
    replay = Replay(source_df, f"{output_dir}/arrivals")
    replay.run(lambda stream: start_job(stream, store, f"{output_dir}/checkpoint"))
    return store
