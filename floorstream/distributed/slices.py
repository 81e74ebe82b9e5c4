"""Assign rows to slices, contiguous ranges of a sort key, without shuffling them."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from floorstream.functions import ColumnOrName
from floorstream.storage.scratch import materialize

MIN_SLICE_ROWS = 32
# Slices vary in size, so each task gets several to balance the load.
SLICES_PER_TASK = 16
# Capped because the boundaries are sent to every task.
MAX_BOUNDARIES = 65_535


def with_slice(rows: DataFrame, place: Column) -> DataFrame:
    """Add ``_slice``, an index that is non-decreasing in the sort key ``place``."""
    return slice_by_boundaries(rows, place, sample_sort_keys(rows, place)).drop(
        "_boundary"
    )


def is_sampled(*columns: ColumnOrName) -> Column:
    """Build a predicate sampling one in :data:`MIN_SLICE_ROWS` values, regardless of row order."""
    return xxhash64(*columns) % MIN_SLICE_ROWS == 0


def sample_sort_keys(
    rows: DataFrame, place: Column, sample: Column | None = None
) -> DataFrame:
    """Sample the sort key ``place``. A ``sample`` predicate Spark can push down avoids most work."""
    sampled = rows.filter(is_sampled(place) if sample is None else sample)
    return materialize(sampled.select(place.alias("place")))


def slice_by_boundaries(
    rows: DataFrame, place: Column, candidates: DataFrame
) -> DataFrame:
    """Like :func:`with_slice`, using materialized boundary candidates with ``place`` as first column.

    Also adds ``_boundary``: the candidate at which the slice starts, null in the first slice.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_candidates = candidates.count()
    target_count = min(SLICES_PER_TASK * num_partitions, MAX_BOUNDARIES // 2)
    sample_hash = xxhash64("place", lit("boundary"))
    sampled = candidates.filter(
        sample_hash % max(math.ceil(num_candidates / target_count), 1) == 0
    )
    max_count = min(num_candidates, 2 * target_count - 1)
    boundary_array = sort_array(collect_list(struct("*")))
    boundaries = materialize(
        sampled.orderBy(sample_hash).limit(max_count).agg(boundary_array)
    ).scalar()

    sliced = rows.withColumns({"_place": place, "_slice": lit(0)})
    for bit in reversed(range(max_count.bit_length())):
        next_slice = col("_slice") + 2**bit
        should_advance = get(boundaries, next_slice - 1)["place"] <= col("_place")
        sliced = sliced.withColumn(
            "_slice", when(should_advance, next_slice).otherwise(col("_slice"))
        )
    return sliced.withColumn("_boundary", get(boundaries, col("_slice") - 1)).drop(
        "_place"
    )
