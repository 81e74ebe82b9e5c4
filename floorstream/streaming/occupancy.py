"""Sliding-window occupancy and activity sessions per floor, updated as late frames arrive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, when, window
from pyspark.sql.streaming import StreamingQuery

from floorstream.distributed.intervals import merge_intervals, time_slot
from floorstream.functions.times import (
    DAY,
    HOUR,
    SECOND,
    micros_between,
    period_number,
    shifted,
)
from floorstream.operators.frames import VIEW_KEY, timed_frames
from floorstream.storage.scratch import materialize
from floorstream.storage.store import (
    NULL_TIME_PARTITION,
    Table,
    TableStore,
    Transaction,
    by_day,
)
from floorstream.streaming.runner import commit_each_batch

WINDOW_LENGTH = "15 minutes"
WINDOW_SLIDE = "5 minutes"
MAX_SESSION_GAP = 30 * SECOND

_WINDOW_KEY = ("floor_id", "window_start", "window_end")
_WINDOW_COLUMNS = "floor_id string, window_start timestamp, window_end timestamp"
_SESSION_KEY = ("floor_id", "started_at", "ended_at")
_SESSION_COLUMNS = """
    floor_id string, started_at timestamp, ended_at timestamp, frames bigint, detections bigint"""


def _session_partition() -> Column:
    """Partition sessions by start day; the rare ones over a day long use the null-time partition."""
    is_long = micros_between("started_at", "ended_at") > DAY
    return when(is_long, NULL_TIME_PARTITION).otherwise(
        period_number("started_at", DAY)
    )


WINDOWS = Table(
    "windows",
    f"""{_WINDOW_COLUMNS},
        frames bigint, cameras bigint, detections bigint, peak_count int, mean_count double""",
    key=_WINDOW_KEY,
    partitioning=by_day("window_start"),
)
# Cameras already included in each window's distinct camera count.
WINDOW_CAMERAS = Table(
    "window_cameras",
    f"{_WINDOW_COLUMNS}, camera_id string",
    partitioning=by_day("window_start"),
)
SESSIONS = Table(
    "sessions",
    f"{_SESSION_COLUMNS}, cameras bigint",
    key=("floor_id", "started_at"),
    partitioning=_session_partition,
)
# Per-camera partial aggregates of each session, used to recompute totals when sessions merge.
SESSION_PARTS = Table(
    "session_parts",
    f"{_SESSION_COLUMNS}, camera_id string",
    key=(*_SESSION_KEY, "camera_id"),
    partitioning=_session_partition,
)


def start_sliding_occupancy(
    frames: DataFrame, store: TableStore, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain :data:`WINDOWS`: floor occupancy in 15-minute windows sliding every 5 minutes."""
    return commit_each_batch(frames, _update_windows, store, checkpoint, interval)


def start_activity_sessions(
    frames: DataFrame, store: TableStore, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain :data:`SESSIONS`: each floor's detections, sessionized by inactivity gap.

    A late frame can extend a session or merge two, in which case the superseded rows are deleted.
    """
    return commit_each_batch(frames, _update_sessions, store, checkpoint, interval)


def _update_windows(frames: DataFrame, changes: Transaction) -> None:
    join_keys = [*_WINDOW_KEY, "camera_id"]
    updates = materialize(
        timed_frames(frames)
        .groupBy(*VIEW_KEY, window("frame_time", WINDOW_LENGTH, WINDOW_SLIDE))
        .agg(
            count("*").alias("frames"),
            F.sum("object_count").alias("detections"),
            F.max("object_count").alias("peak_count"),
        )
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
        .drop("window")
    )
    seen_cameras = changes.read(WINDOW_CAMERAS, matching=updates.select(*join_keys))
    new_cameras = materialize(
        updates.select(*join_keys).join(seen_cameras, join_keys, "left_anti")
    )
    merged = (
        changes.read(WINDOWS, matching=updates.select(*_WINDOW_KEY))
        .unionByName(updates, allowMissingColumns=True)
        .unionByName(
            new_cameras.withColumn("cameras", lit(1)), allowMissingColumns=True
        )
        .groupBy(*_WINDOW_KEY)
        .agg(
            F.sum("frames").alias("frames"),
            F.sum("cameras").alias("cameras"),
            F.sum("detections").alias("detections"),
            F.max("peak_count").alias("peak_count"),
        )
        .withColumn("mean_count", col("detections") / col("frames"))
    )
    changes.append(WINDOW_CAMERAS, new_cameras)
    changes.upsert(WINDOWS, merged)


def _update_sessions(frames: DataFrame, changes: Transaction) -> None:
    agg_exprs = (
        F.sum("frames").alias("frames"),
        F.sum("detections").alias("detections"),
    )
    updates = materialize(
        timed_frames(frames)
        .filter("object_count > 0")
        .groupBy(*VIEW_KEY, time_slot("frame_time", MAX_SESSION_GAP))
        .agg(
            F.min("frame_time").alias("started_at"),
            F.max("frame_time").alias("ended_at"),
            count("*").alias("frames"),
            F.sum("object_count").alias("detections"),
        )
        .drop("slot")
    )
    adjacent = materialize(
        _find_adjacent_sessions(updates, changes).select(*_SESSION_KEY).distinct()
    )
    reopened = materialize(changes.read(SESSION_PARTS, matching=adjacent))
    intervals = updates.unionByName(reopened)
    session_parts = materialize(
        intervals.select(
            *VIEW_KEY, time_slot("started_at", MAX_SESSION_GAP), "frames", "detections"
        )
        .join(
            merge_intervals(intervals, "floor_id", MAX_SESSION_GAP),
            ["floor_id", "slot"],
        )
        .groupBy(*_SESSION_KEY, "camera_id")
        .agg(*agg_exprs)
    )
    sessions = session_parts.groupBy(*_SESSION_KEY).agg(
        *agg_exprs, count("*").alias("cameras")
    )
    changes.upsert(SESSION_PARTS, session_parts, replacing=reopened)
    changes.upsert(SESSIONS, sessions, replacing=adjacent)


def _find_adjacent_sessions(updates: DataFrame, changes: Transaction) -> DataFrame:
    """Return stored sessions within the session gap of an hour with new activity on their floor."""
    first_hour = period_number(shifted("started_at", -MAX_SESSION_GAP), HOUR)
    last_hour = period_number(shifted("ended_at", MAX_SESSION_GAP), HOUR)
    active_hours = updates.select(
        "floor_id", period_number("started_at", HOUR).alias("hour")
    ).distinct()
    first_day = period_number(shifted("started_at", -DAY - MAX_SESSION_GAP), DAY)
    last_day = period_number(shifted("ended_at", MAX_SESSION_GAP), DAY)
    days = updates.select(explode(sequence(first_day, last_day)))
    partitions = changes.partitions_among(SESSIONS, days) | {NULL_TIME_PARTITION}
    return (
        changes.read(SESSIONS, updates.select("floor_id").distinct(), partitions)
        .withColumn("hour", explode(sequence(first_hour, last_hour)))
        .join(active_hours, ["floor_id", "hour"], "left_semi")
    )
