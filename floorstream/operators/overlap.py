"""Camera coverage, footprint overlap and duplicate detections across cameras."""

import operator
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_count,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from floorstream.distributed.lookups import join_lookup, with_group_aggregates
from floorstream.distributed.moments import TimeJoinSplit, split_for_time_join
from floorstream.distributed.proximity import Comparison
from floorstream.functions.geometry import cell, distance
from floorstream.functions.times import MILLISECOND, floor_div
from floorstream.operators.frames import (
    POINT_KEY,
    VIEW_KEY,
    distinct_frames,
    points,
    valid_frames,
)
from floorstream.operators.heatmaps import CELL_KEY
from floorstream.storage.scratch import materialize

# Points from two cameras are treated as the same object if they are within both tolerances.
TIME_TOLERANCE = 100 * MILLISECOND
DISTANCE_TOLERANCE = 0.3
POINT_COLUMNS = ["micros", *VIEW_KEY, "x", "y"]

POSITIONS_PER_TASK = 200_000
CAMERAS_PER_TASK = 256

# Block side length in cells, chosen so that a block fits in one 64-bit mask.
_BLOCK_SIDE = 8
_COVERAGE_SCHEMA = """
    floor_id string, camera_id string, positions bigint, min_x double, max_x double,
    min_y double, max_y double, hull_area double, hull_perimeter double"""


def timed_points(frames: DataFrame) -> DataFrame:
    """Return the points of the deduplicated frames, with their epoch time in ``micros``."""
    points_df = points(distinct_frames(frames, "world_coordinates"))
    return points_df.withColumn("micros", unix_micros("frame_time"))


def bucket_by_floor_and_time(points_df: DataFrame) -> TimeJoinSplit:
    """Bucket points by ``floor_id`` and ``micros`` for a self-join within ``TIME_TOLERANCE``."""
    return split_for_time_join(points_df, ["floor_id"], TIME_TOLERANCE)


def join_coincident_points(buckets: TimeJoinSplit, comparison: Comparison) -> DataFrame:
    """Return same-floor point pairs ``a``, ``b`` that match in time and space, with their distance.

    Points must have ``camera_id``, ``micros``, ``x`` and ``y``. ``comparison`` filters on a pair's
    camera IDs: ``operator.ne`` returns each pair in both orders, ``operator.lt`` returns it once.
    """
    return (
        buckets.pairs(
            {"x": DISTANCE_TOLERANCE, "y": DISTANCE_TOLERANCE},
            ("camera_id", comparison),
            bucket_width=10,
        )
        .withColumn("distance", distance("a", "b"))
        .where(col("distance") <= DISTANCE_TOLERANCE)
    )


def cross_camera_matches(frames: DataFrame) -> DataFrame:
    """Return points also reported by another camera, with the candidate count and nearest match.

    A frozen camera can repeat one point indefinitely. To limit skew, identical points in hot time
    buckets are collapsed to at most one weighted row per task, joined once, then exploded back.
    """
    num_partitions = int(frames.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    point_ids = col("names")
    weight = F.size("names")
    buckets = bucket_by_floor_and_time(
        timed_points(frames).select(*POINT_COLUMNS, struct(*POINT_KEY).alias("name"))
    )
    dedup_key = [*POINT_COLUMNS, "chunk", "at_home"]
    weighted_points = materialize(
        buckets.crowd.groupBy(
            *dedup_key, pmod(xxhash64("name.record_id"), num_partitions)
        )
        .agg(collect_list("name").alias("names"))
        .select(*dedup_key, weight, array_min(point_ids), when(weight > 1, point_ids))
        .toDF(*dedup_key, "weight", "name", "names")
    )
    nearest = F.min(struct("distance", "b.name", "b.camera_id"))
    matched = (
        join_coincident_points(
            replace(buckets, crowd=weighted_points.drop("names")), operator.ne
        )
        .groupBy("a.name", "floor_id")
        .agg(F.sum("b.weight").alias("candidates"), nearest.alias("nearest"))
        .join(
            weighted_points.where("at_home AND weight > 1").select("name", "names"),
            "name",
            "left",
        )
        .withColumn("name", explode(coalesce("names", array("name"))))
    )
    return matched.selectExpr(
        "name.*",
        "floor_id",
        "candidates",
        "nearest.name.record_id AS match_record_id",
        "nearest.name.object_index AS match_object_index",
        "nearest.camera_id AS match_camera_id",
        "nearest.distance",
    )


def exclusive_coverage(frames: DataFrame, size: float = 1) -> DataFrame:
    """Count each view's cells and points, both in total and for cells no other camera covers.

    ``lost_share`` is the fraction of the floor's covered cells that is lost if the camera fails.
    """
    view_cells = materialize(
        points(valid_frames(frames, "world_coordinates"))
        .groupBy(*VIEW_KEY, *cell(size))
        .agg(count("*").alias("points"))
    )
    cells = view_cells.groupBy(*CELL_KEY).agg(
        when(count("*") == 1, F.min("camera_id")).alias("camera_id"),
        F.sum("points").alias("points"),
    )
    aggs = (count("*"), F.sum("points"))
    view_totals = (
        view_cells.groupBy(*VIEW_KEY).agg(*aggs).toDF(*VIEW_KEY, "cells", "points")
    )
    exclusive = (
        cells.groupBy(*VIEW_KEY).agg(*aggs).toDF(*VIEW_KEY, "sole_cells", "sole_points")
    )
    floor_totals = cells.groupBy("floor_id").agg(count("*").alias("floor_cells"))
    return (
        join_lookup(
            view_totals.join(exclusive, list(VIEW_KEY), "left").fillna(0),
            floor_totals,
            ["floor_id"],
        )
        .withColumn("lost_share", col("sole_cells") / col("floor_cells"))
        .drop("floor_cells")
    )


def footprint_overlap(frames: DataFrame, size: float = 1) -> DataFrame:
    """Compute overlap metrics for each pair of cameras on a floor with points in the same cells.

    Footprints are packed into one bitmask per 8x8 block of cells and joined on the block. Hot
    blocks shared by many cameras, such as the one at (0, 0), are salted.
    """
    block_key = ["floor_id", "block_x", "block_y"]
    num_salts = ceil(count("*") / CAMERAS_PER_TASK).alias("salts")
    masks = with_group_aggregates(_footprint_masks(frames, size), block_key, num_salts)
    camera_salt = pmod(xxhash64("camera_id"), "salts")
    all_salts = explode(sequence(lit(0), col("salts") - 1))
    salted = masks.select(*block_key, camera_salt, "camera_id", "mask")
    replicated = masks.select(*block_key, all_salts, "camera_id", "mask")
    join_key = [*block_key, "salt"]
    pairs = (
        salted.toDF(*join_key, "camera_a", "mask_a")
        .join(replicated.toDF(*join_key, "camera_b", "mask_b"), join_key)
        .withColumn("shared", bit_count(col("mask_a").bitwiseAND(col("mask_b"))))
        .where("camera_a < camera_b AND shared > 0")
        .groupBy("floor_id", "camera_a", "camera_b")
        .agg(F.sum("shared").alias("shared_cells"))
    )
    footprint_sizes = masks.groupBy(*VIEW_KEY).agg(F.sum(bit_count("mask")))
    return (
        pairs.join(
            footprint_sizes.toDF("floor_id", "camera_a", "cells_a"),
            ["floor_id", "camera_a"],
        )
        .join(
            footprint_sizes.toDF("floor_id", "camera_b", "cells_b"),
            ["floor_id", "camera_b"],
        )
        .selectExpr(
            "floor_id",
            "camera_a",
            "camera_b",
            "cells_a",
            "cells_b",
            "shared_cells",
            "shared_cells / (cells_a + cells_b - shared_cells) AS jaccard",
            "shared_cells / least(cells_a, cells_b) AS containment",
        )
    )


def coverage_areas(frames: DataFrame) -> DataFrame:
    """Compute the bounding box and convex hull metrics of local positions per floor and camera.

    The hull of a set equals the hull of its partial hulls. Large groups are therefore salted into
    subsets of bounded size, and only their hull vertices go into the final aggregation.
    """
    points_df = points(valid_frames(frames, "local_coordinates"), "local_coordinates")
    positions = points_df.select(*VIEW_KEY, "x", "y").distinct()
    with_counts = with_group_aggregates(
        positions, VIEW_KEY, count("*").alias("positions")
    )
    num_salts = ceil(col("positions") / POSITIONS_PER_TASK)
    partial_hulls = (
        with_counts.where(num_salts > 1)
        .groupBy(*VIEW_KEY, pmod(xxhash64("x", "y"), num_salts))
        .applyInPandas(_convex_hull_vertices, with_counts.schema)
    )
    hull_candidates = with_counts.where(num_salts == 1).unionByName(partial_hulls)
    return hull_candidates.groupBy(*VIEW_KEY).applyInPandas(
        _measure_hull, _COVERAGE_SCHEMA
    )


def _footprint_masks(frames: DataFrame, size: float) -> DataFrame:
    """Build a ``mask`` per view and block of cells, with one bit set for each occupied cell."""
    x, y = cell(size)
    bit_index = pmod(x, _BLOCK_SIDE) * _BLOCK_SIDE + pmod(y, _BLOCK_SIDE)
    mask = bit_or(
        call_function("shiftleft", lit(1).cast("bigint"), bit_index.cast("int"))
    )
    block_cols = (
        floor_div(x, _BLOCK_SIDE).alias("block_x"),
        floor_div(y, _BLOCK_SIDE).alias("block_y"),
    )
    points_df = points(valid_frames(frames, "world_coordinates"))
    return points_df.groupBy(*VIEW_KEY, *block_cols).agg(mask.alias("mask"))


def _convex_hull_vertices(positions: pd.DataFrame) -> pd.DataFrame:
    """Return the convex hull's vertex rows in anticlockwise order (Andrew's monotone chain)."""
    x = positions["x"].to_numpy()
    y = positions["y"].to_numpy()

    def build_half_hull(chain: np.ndarray) -> np.ndarray:
        while len(chain) > 2:
            a, b, c = chain[:-2], chain[1:-1], chain[2:]
            turns_left = (x[b] - x[a]) * (y[c] - y[a]) > (y[b] - y[a]) * (x[c] - x[a])
            if turns_left.all():
                break
            chain = chain[np.r_[True, turns_left, True]]
        return chain

    order = np.lexsort((y, x))
    return positions.iloc[
        np.r_[build_half_hull(order), build_half_hull(order[::-1])[1:-1]]
    ]


def _measure_hull(positions: pd.DataFrame) -> pd.DataFrame:
    hull = _convex_hull_vertices(positions)
    x, y = hull["x"].to_numpy(), hull["y"].to_numpy()
    next_x, next_y = np.roll(x, -1), np.roll(y, -1)
    # Use exact arithmetic: one outlier vertex causes catastrophic cancellation in the shoelace sum.
    shoelace_sum = sum(
        Fraction(x0) * Fraction(y1) - Fraction(x1) * Fraction(y0)
        for x0, y0, x1, y1 in zip(x, y, next_x, next_y, strict=True)
    )
    area = float(shoelace_sum / 2)
    perimeter = np.hypot(next_x - x, next_y - y).sum()
    view_values = (hull[name].iloc[0] for name in (*VIEW_KEY, "positions"))
    bounds = (x.min(), x.max(), y.min(), y.max())
    return pd.DataFrame(
        [(*view_values, *bounds, area if area >= 1e-9 else 0.0, perimeter)]
    )
