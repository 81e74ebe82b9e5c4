"""Incrementally updated heatmaps whose state does not grow over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from floorstream.distributed.lookups import top_n_per_key
from floorstream.functions.geometry import cell
from floorstream.functions.times import DAY, HOUR, micros_between, period_start
from floorstream.operators.frames import points, valid_messages
from floorstream.operators.heatmaps import CELL_KEY, cell_counts
from floorstream.storage.scratch import materialize
from floorstream.storage.store import Table, TableStore, Transaction, by_hash
from floorstream.streaming.runner import commit_each_batch

HALF_LIFE = HOUR
# With this many counters per floor, any undercount is less than 0.5% of the floor's points.
MAX_COUNTERS = 200

LIVE_HEATMAP = Table(
    "live_heatmap",
    """floor_id string, cell_x bigint, cell_y bigint,
       points bigint, last_seen timestamp, heat double""",
    key=CELL_KEY,
    partitioning=by_hash("floor_id"),
)
CELL_COUNTERS = Table(
    "cell_counters",
    """floor_id string, floor_points bigint,
       counters array<struct<cell_x: bigint, cell_y: bigint, points: bigint>>""",
    key=("floor_id",),
    partitioning=by_hash("floor_id"),
)


def start_live_heatmap(
    messages: DataFrame, store: TableStore, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain :data:`LIVE_HEATMAP`: exponentially decayed point counts per one-metre cell.

    ``heat`` is the decayed count as of the cell's own ``last_seen``, so a batch rewrites only the
    cells that it touches, and a late point is added with its decay already applied.
    """
    return commit_each_batch(messages, _update_heatmap, store, checkpoint, interval)


def start_heavy_cells(
    frames: DataFrame, store: TableStore, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain :data:`CELL_COUNTERS`, a Misra-Gries summary of each floor's one-metre cells."""
    return commit_each_batch(frames, _update_counters, store, checkpoint, interval)


def heavy_cells(store: TableStore) -> DataFrame:
    """Return the heavy-hitter cells with their estimated counts.

    The result includes every cell with at least 2% of its floor's points, and none with under 1%.
    """
    return (
        store.read(CELL_COUNTERS)
        .selectExpr("floor_id", "floor_points", "inline(counters)")
        .filter("100 * points >= floor_points")
        .selectExpr(*CELL_KEY, "floor_points", "points AS points_estimate")
    )


def _decay_factor(start_col: str, end_col: str) -> Column:
    return F.pow(0.5, micros_between(start_col, end_col) / HALF_LIFE)


def _update_heatmap(messages: DataFrame, changes: Transaction) -> None:
    # Weights relative to midnight can be summed before the shuffle, and can't overflow in a day.
    updates = materialize(
        points(valid_messages(messages).filter("frame_time IS NOT NULL"))
        .withColumn("as_of", period_start("frame_time", DAY))
        .groupBy("floor_id", *cell(1), "as_of")
        .agg(
            count("*").alias("points"),
            F.max("frame_time").alias("last_seen"),
            F.sum(_decay_factor("frame_time", "as_of")).alias("heat"),
        )
    )
    existing = changes.read(LIVE_HEATMAP, matching=updates.select(*CELL_KEY))
    merged = (
        updates.unionByName(existing.withColumn("as_of", col("last_seen")))
        .withColumn("newest", F.max("last_seen").over(Window.partitionBy(*CELL_KEY)))
        .groupBy(*CELL_KEY)
        .agg(
            F.sum("points").alias("points"),
            F.max("last_seen").alias("last_seen"),
            F.sum(col("heat") * _decay_factor("as_of", "newest")).alias("heat"),
        )
    )
    # Clamp heat to [1, points], since floating-point error could push it outside that range.
    clamped_heat = least(greatest("heat", lit(1)), "points")
    changes.upsert(LIVE_HEATMAP, merged.withColumn("heat", clamped_heat))


def _update_counters(frames: DataFrame, changes: Transaction) -> None:
    """Merge in the batch's counts, then subtract the largest evicted count from each counter."""
    updates = materialize(cell_counts(frames))
    batch_totals = updates.groupBy("floor_id").agg(
        F.sum("points").alias("floor_points")
    )
    existing = changes.read(CELL_COUNTERS, matching=batch_totals.select("floor_id"))
    totals = (
        batch_totals.unionByName(existing.drop("counters"))
        .groupBy("floor_id")
        .agg(F.sum("floor_points").alias("floor_points"))
    )
    counts = (
        updates.unionByName(existing.select("floor_id", inline("counters")))
        .groupBy(*CELL_KEY)
        .agg(F.sum("points").alias("points"))
    )
    decrement = F.max(when(col("place") > MAX_COUNTERS, col("points")).otherwise(0))
    counter = when(col("points") > 0, struct("cell_x", "cell_y", "points"))
    summaries = (
        top_n_per_key(
            counts, ["floor_id"], [desc("points"), "cell_x", "cell_y"], MAX_COUNTERS + 1
        )
        .withColumn(
            "points", col("points") - decrement.over(Window.partitionBy("floor_id"))
        )
        .groupBy("floor_id")
        .agg(collect_list(counter).alias("counters"))
    )
    changes.upsert(CELL_COUNTERS, summaries.join(totals, "floor_id"))
