"""Cluster floors by their hourly traffic profiles."""

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    col,
    lit,
    sqrt,
    transform,
    zip_with,
)

from floorstream.operators.occupancy import hourly_detections
from floorstream.storage.scratch import materialize

MIN_DETECTIONS = 50
_MAX_ITERATIONS = 1_000
_MAX_ATTEMPTS = 20
_FLOORS_PER_TASK = 50_000


def cluster_hourly_profiles(frames: DataFrame, num_clusters: int = 3) -> DataFrame:
    """Cluster floors by their hourly profile, the share of their detections in each UTC hour.

    Produces ``num_clusters`` clusters unless there are fewer distinct profiles. Clusters are
    numbered in order of their smallest ``floor_id``. ``distance`` is from a floor to its centroid.
    """
    peak_hour = (array_position("by_hour", array_max("by_hour")) - 1).cast("int")
    profile = transform("by_hour", lambda count: count / col("detections"))
    floors = materialize(
        hourly_detections(frames, "floor_id")
        .filter(col("detections") >= MIN_DETECTIONS)
        .select(
            "floor_id",
            "detections",
            peak_hour.alias("peak_hour"),
            profile.alias("rhythm"),
        )
    )
    distances = array(*map(_distance_to, _fit_centroids(floors, num_clusters))).cast(
        "array<double>"
    )
    assigned = floors.withColumn("gaps", distances).withColumns(
        {
            "distance": array_min("gaps"),
            "centre": array_position("gaps", array_min("gaps")),
        }
    )
    # Collects only one row per cluster.
    min_floor_rows = (
        assigned.groupBy("centre").agg(F.min("floor_id").alias("floor_id")).collect()
    )
    centroid_order = [
        row.centre for row in sorted(min_floor_rows, key=lambda row: row.floor_id)
    ]
    cluster_id = (
        array_position(lit(centroid_order).cast("array<bigint>"), col("centre")) - 1
    )
    return assigned.select(
        "floor_id",
        "detections",
        "peak_hour",
        cluster_id.cast("int").alias("cluster_id"),
        "distance",
    )


def _distance_to(centre: np.ndarray) -> Column:
    squared_diffs = zip_with(
        "rhythm", lit(centre), lambda left, right: F.pow(left - right, 2)
    )
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _fit_centroids(floors: DataFrame, num_clusters: int) -> list[np.ndarray]:
    """Return the centroids of a converged k-means run with no empty clusters."""
    profiles = [
        np.array(row.rhythm)
        for row in floors.select("rhythm").distinct().take(num_clusters + 1)
    ]
    if len(profiles) <= num_clusters:
        return profiles
    # Initial centroids are sampled by position, so reproducibility needs fixed partitions and row order.
    num_partitions = math.ceil(floors.count() / _FLOORS_PER_TASK)
    sorted_floors = floors.repartition(num_partitions, "floor_id").sortWithinPartitions(
        "floor_id"
    )
    vectors = sorted_floors.select(array_to_vector("rhythm").alias("features"))
    for seed in range(_MAX_ATTEMPTS):
        model = KMeans(k=num_clusters, seed=seed, tol=0, maxIter=_MAX_ITERATIONS).fit(
            vectors
        )
        if all(model.summary.clusterSizes):
            return model.clusterCenters()
    raise RuntimeError(
        f"All {_MAX_ATTEMPTS} runs of k-means left a cluster of rhythms empty."
    )
