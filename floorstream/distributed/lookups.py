"""Many-to-one joins and rankings that tolerate heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnull,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from floorstream.functions import ColumnOrName
from floorstream.storage.scratch import materialize

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
# Keys with fewer rows than this are too small to cause straggler tasks.
MIN_HOT_ROWS = 10_000
MAX_HOT_KEYS = 1_000


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join (``inner`` or ``left``) rows to a lookup table that has one row per key.

    The lookup is measured first, and broadcast if it is small enough. Otherwise only its hot-key
    entries are broadcast, if they fit, and the remaining unskewed keys use a shuffle join.
    """
    keys = list(keys)
    lookup = materialize(lookup)
    if _is_broadcastable(lookup):
        return rows.join(broadcast(lookup), keys, how)

    key_counts = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    frequent_keys = materialize(key_counts.filter(col("_rows") >= MIN_HOT_ROWS))
    frequent_row_count = _collect_sum(frequent_keys, "_rows")
    if not frequent_row_count:
        return rows.join(lookup, keys, how)
    # At most MAX_HOT_KEYS keys can reach this threshold.
    hot_keys = broadcast(
        frequent_keys.filter(col("_rows") >= frequent_row_count / MAX_HOT_KEYS)
    )
    hot_entries = materialize(lookup.join(hot_keys, keys, "left_semi"))
    if not _is_broadcastable(hot_entries):
        return rows.join(lookup, keys, how)
    hot_rows = rows.join(hot_keys, keys, "left_semi").join(
        broadcast(hot_entries), keys, how
    )
    return hot_rows.unionByName(
        rows.join(hot_keys, keys, "left_anti").join(lookup, keys, how)
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window but without moving a group to one task."""
    rows = materialize(rows)
    return join_lookup(rows, rows.groupBy(*keys).agg(*aggregates), keys)


def split_by_group_size(
    rows: DataFrame, keys: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame]:
    """Separate groups of at most ``limit`` rows from larger groups. Reads the input three times.

    Groups are counted by key hash, so a collision may classify a small group as large.
    """
    hashed = rows.withColumn("_group", xxhash64(*keys))
    large_groups = materialize(
        hashed.groupBy("_group").count().filter(col("count") > limit)
    )
    if large_groups.isEmpty():
        return rows, rows.limit(0)
    with_size = join_lookup(
        hashed, large_groups.toDF("_group", "_size"), ["_group"], "left"
    )
    is_small = isnull("_size")
    return with_size.filter(is_small).select(rows.columns), with_size.filter(
        ~is_small
    ).select(rows.columns)


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Return the first ``count`` rows per key by ``order``, with their 1-based rank in ``place``.

    For counts below 1,000 Spark applies the limit before the shuffle as well, so a key receives
    at most ``count`` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= count)


def _is_broadcastable(rows: DataFrame) -> bool:
    return _collect_sum(rows, octet_length(to_json(struct("*")))) <= MAX_BROADCAST_BYTES


def _collect_sum(rows: DataFrame, value: ColumnOrName) -> int:
    return rows.agg(F.sum(value)).first()[0] or 0
