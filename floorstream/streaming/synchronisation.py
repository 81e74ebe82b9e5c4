"""Incrementally pair simultaneous frames from different cameras on the same floor."""

import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from floorstream.distributed.proximity import proximity_join
from floorstream.functions.times import DAY, MILLISECOND, MINUTE, floor_div
from floorstream.operators.frames import timed_frames
from floorstream.storage.scratch import materialize
from floorstream.storage.store import Table, TableStore, Transaction
from floorstream.streaming.runner import commit_each_batch

MAX_OFFSET = 50 * MILLISECOND
MAX_WAIT = 10 * MINUTE

FRAME_PAIRS = Table(
    "frame_pairs",
    """record_id_a bigint, record_id_b bigint, floor_id string, camera_a string, camera_b string,
       count_a int, count_b int, offset_us bigint""",
)
# Per-frame join state for later batches. Both times are microseconds since the Unix epoch.
ARRIVALS = Table(
    "arrivals",
    """floor_id string, camera_id string, record_id bigint, object_count int,
       taken bigint, arrived bigint""",
    partitioning=lambda: floor_div(col("arrived"), DAY),
    order=("arrived",),
)


def start_synchronisation(
    frames: DataFrame, store: TableStore, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append to :data:`FRAME_PAIRS` the pairs captured within 50 ms and received within 10 minutes.

    Side ``a`` has the smaller camera id. Unlike a stream-stream join, this never compares frames
    from the same camera, where a frozen clock can give thousands of frames the same timestamp.
    """
    return commit_each_batch(frames, _update_frame_pairs, store, checkpoint, interval)


def _update_frame_pairs(frames: DataFrame, changes: Transaction) -> None:
    incoming = materialize(
        timed_frames(frames).select(
            "floor_id",
            "camera_id",
            "record_id",
            "object_count",
            unix_micros("frame_time").alias("taken"),
            unix_micros("received_at").alias("arrived"),
            lit(True).alias("is_fresh"),
        )
    )
    bounds = incoming.agg(
        F.min("arrived") - MAX_WAIT, F.max("arrived") + MAX_WAIT
    ).first()
    if None in bounds:
        return
    buffered = (
        changes.read(ARRIVALS, partitions=range(bounds[0] // DAY, bounds[1] // DAY + 1))
        .filter(col("arrived").between(*bounds))
        .withColumn("is_fresh", lit(False))
    )
    tolerances = {"taken": MAX_OFFSET, "arrived": MAX_WAIT}
    cross_camera = ("camera_id", operator.ne)
    pairs = (
        proximity_join(
            incoming,
            incoming.unionByName(buffered),
            ["floor_id"],
            tolerances,
            across=cross_camera,
        )
        .filter("a.camera_id < b.camera_id OR NOT b.is_fresh")
        .selectExpr("floor_id", "least(a, b) AS a", "greatest(a, b) AS b")
        .selectExpr(
            "a.record_id AS record_id_a",
            "b.record_id AS record_id_b",
            "floor_id",
            "a.camera_id AS camera_a",
            "b.camera_id AS camera_b",
            "a.object_count AS count_a",
            "b.object_count AS count_b",
            "b.taken - a.taken AS offset_us",
        )
    )
    changes.append(FRAME_PAIRS, pairs)
    changes.append(ARRIVALS, incoming)
