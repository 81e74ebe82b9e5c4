"""Find activity hotspots by running k-means on all floors in parallel.

Each floor's centres are initialized from a grid summary of bounded size, which takes one pass and
gets close to a good optimum. Lloyd's algorithm, implemented as joins and aggregations, then refines
them over all positions. A floor is excluded from further iterations once it converges.
"""

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asinh,
    col,
    collect_list,
    concat,
    count,
    get,
    greatest,
    least,
    lit,
    log1p,
    percentile_approx,
    sort_array,
    struct,
    width_bucket,
)

from floorstream.distributed.lookups import join_lookup
from floorstream.functions import struct_of
from floorstream.functions.geometry import distance, here, squared_distance
from floorstream.operators.frames import points, valid_frames
from floorstream.storage.scratch import materialize

NUM_HOTSPOTS = 4
MIN_POSITIONS = 20
# A floor has converged when every centre is within this many metres of its cluster mean.
TOLERANCE = 0.04
# Maximum cells per axis in the grid summary. Cells are smallest where most positions lie.
GRID_SIDE = 768

# Rounding can hide progress, so the error is only required to decrease after this many iterations.
_MAX_ITERATIONS = 100
_NUM_RESTARTS = 4
_SUMMARY_ITERATIONS = 100


def floor_hotspots(frames: DataFrame) -> DataFrame:
    """Cluster local positions into four hotspots on each floor with enough distinct positions.

    ``hotspot`` numbers the centres by x, then y. ``members`` and ``squared_error`` are exact.
    """
    positions = materialize(
        points(valid_frames(frames, "local_coordinates"), "local_coordinates")
        .groupBy("floor_id", "x", "y")
        .agg(count("*").alias("weight"))
    )
    centres = _init_centres(positions)
    converged = []
    prev_error = math.inf
    while True:
        floors = materialize(_lloyd_step(positions, centres))
        converged.append(floors.where("is_settled"))
        unconverged = floors.where("NOT is_settled")
        # Sum log errors so that large floors don't mask progress on small ones.
        (error,) = unconverged.agg(F.sum(log1p("floor_error"))).first()
        if error is None:
            break
        if error >= prev_error and len(converged) > _MAX_ITERATIONS:
            raise RuntimeError(
                "The hotspots of some floors keep moving without getting better."
            )
        centres = unconverged.selectExpr("floor_id", "next_centres AS centres")
        prev_error = error
    return reduce(DataFrame.unionByName, converged).selectExpr(
        "floor_id", "inline(clusters)", "floor_positions"
    )


def _init_centres(positions: DataFrame) -> DataFrame:
    """Initialize sorted ``centres`` from the grid summary of each floor with enough positions."""
    x, y = (percentile_approx(axis, [0.05, 0.5, 0.95]) for axis in "xy")
    floor_stats = (
        positions.groupBy("floor_id")
        .agg(
            count("*").alias("positions"),
            struct_of(x=x[1], y=y[1]).alias("middle"),
            (greatest(x[2] - x[0], y[2] - y[0], lit(1e-9)) / 2).alias("scale"),
        )
        .where(col("positions") >= MIN_POSITIONS)
    )

    def bucketize(axis: str) -> Column:
        scaled = asinh((col(axis) - col(f"middle.{axis}")) / col("scale"))
        return width_bucket(scaled, lit(-3), lit(3), GRID_SIDE - 2)

    return (
        join_lookup(positions, floor_stats, ["floor_id"])
        .groupBy("floor_id", bucketize("x"), bucketize("y"))
        .agg(_mean_position().alias("mean"), F.sum("weight").alias("weight"))
        .select("floor_id", "mean.*", "weight")
        .groupBy("floor_id")
        .applyInPandas(_cluster_summary, "floor_id string, x double, y double")
        .groupBy("floor_id")
        .agg(sort_array(collect_list(here())).alias("centres"))
    )


def _lloyd_step(positions: DataFrame, centres: DataFrame) -> DataFrame:
    """Run one iteration and return each floor's ``clusters``, convergence flag and next centres.

    Empty clusters are reseeded at the position farthest from its nearest centre.
    """
    candidates = (
        struct_of(error=squared_distance(here(), get("centres", i)), hotspot=lit(i))
        for i in range(NUM_HOTSPOTS)
    )
    clusters = (
        join_lookup(positions, centres, ["floor_id"])
        .withColumn("nearest", least(*candidates))
        .groupBy(
            "floor_id",
            "nearest.hotspot",
            get("centres", "nearest.hotspot").alias("centre"),
        )
        .agg(
            F.sum("weight").alias("members"),
            F.sum(col("nearest.error") * col("weight")).alias("squared_error"),
            _mean_position().alias("mean"),
            F.max(struct_of(error="nearest.error", position=here())).alias("worst"),
        )
        .withColumns({"centre_x": col("centre.x"), "centre_y": col("centre.y")})
    )
    cluster = struct("hotspot", "centre_x", "centre_y", "members", "squared_error")
    n_empty = (NUM_HOTSPOTS - count("*")).cast("int")
    reseeded = array_repeat(F.max("worst")["position"], n_empty)
    return clusters.groupBy("floor_id").agg(
        collect_list(cluster).alias("clusters"),
        F.sum("members").alias("floor_positions"),
        F.sum("squared_error").alias("floor_error"),
        ((n_empty == 0) & (F.max(distance("centre", "mean")) <= TOLERANCE)).alias(
            "is_settled"
        ),
        sort_array(concat(collect_list("mean"), reseeded)).alias("next_centres"),
    )


def _mean_position() -> Column:
    weight = col("weight")
    return struct_of(
        **{axis: F.sum(col(axis) * weight) / F.sum(weight) for axis in "xy"}
    )


def _cluster_summary(summary: pd.DataFrame) -> pd.DataFrame:
    """Return the lowest-error centres of several weighted k-means++ runs on a floor's summary."""
    summary = summary.sort_values(["x", "y"])
    positions = summary["x"].to_numpy() + 1j * summary["y"].to_numpy()
    weights = summary["weight"].to_numpy()
    runs = (
        _k_means(positions, weights, np.random.default_rng(seed))
        for seed in range(_NUM_RESTARTS)
    )
    _, centres = min(runs, key=lambda run: run[0])
    floor_id = summary["floor_id"].iloc[0]
    return pd.DataFrame({"floor_id": floor_id, "x": centres.real, "y": centres.imag})


def _k_means(
    positions: np.ndarray, weights: np.ndarray, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run k-means once and return the squared error and centres. Positions are complex numbers."""
    centres = rng.choice(positions, 1, p=weights / weights.sum())
    while len(centres) < NUM_HOTSPOTS:
        seed_weights = (
            weights * np.abs(positions[:, None] - centres).min(axis=1) ** 2 + 1e-300
        )
        centres = np.append(
            centres, rng.choice(positions, p=seed_weights / seed_weights.sum())
        )
    for _ in range(_SUMMARY_ITERATIONS):
        distances = np.abs(positions[:, None] - centres)
        membership = weights[:, None] * (
            distances.argmin(axis=1)[:, None] == np.arange(NUM_HOTSPOTS)
        )
        sizes = membership.sum(axis=0)
        means = np.where(
            sizes > 0,
            (positions[:, None] * membership).sum(axis=0) / sizes.clip(1),
            centres,
        )
        if np.array_equal(means, centres):
            break
        centres = means
    return (weights * distances.min(axis=1) ** 2).sum(), centres
