"""Join rows that are close in space or time, using an equi-join on grid buckets."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    isnotnull,
    sequence,
    struct,
    xxhash64,
)

from floorstream.distributed.lookups import join_lookup
from floorstream.distributed.salting import SALT_COLUMNS, repartition_with_salt
from floorstream.storage.scratch import materialize

Comparison = Callable[[Column, Column], Column]

# Approximate maximum number of right rows that a left row is compared with per join key.
ROWS_PER_SALT = 512

# Widens the probe range so floating-point error cannot drop a match at the tolerance boundary.
_RANGE_MARGIN_FACTOR = 1.01


def proximity_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tolerances: Mapping[str, float],
    across: tuple[str, Comparison] | None = None,
    bucket_width: int = 4,
) -> DataFrame:
    """Join rows that have equal keys and are within ``tolerances`` in each named column.

    Returns the keys, and the other columns of the two rows as structs ``a`` and ``b``. Bucket sizes
    are counted first, and hot buckets are salted according to the number of pairs they produce.

    ``across`` is a column and a comparison that must hold between its left and right values, such
    as ``("camera_id", operator.ne)``. Each left row is first checked against the bucket's distinct
    values, then joined only to rows whose value passes. A camera with a frozen clock can thus put
    any number of rows in one bucket without those rows ever being compared with each other.

    Each bucket spans ``bucket_width`` times the tolerance. Wider buckets suit sparse data: fewer
    left rows are replicated to adjacent buckets, but each is compared with more right rows.
    """
    probes = _pack_non_key_columns(left, keys, "a")
    targets = _pack_non_key_columns(right, keys, "b")
    bucket_cols = {axis: f"_bucket_{axis}" for axis in tolerances}
    for axis, bucket_col in bucket_cols.items():
        width, margin = (
            tolerances[axis] * bucket_width,
            tolerances[axis] * _RANGE_MARGIN_FACTOR,
        )
        centre = col(f"a.{axis}")
        bucket_range = sequence(
            *(floor((centre + offset) / width) for offset in (-margin, margin))
        )
        probes = probes.withColumn(bucket_col, explode(bucket_range))
        targets = targets.withColumn(bucket_col, floor(col(f"b.{axis}") / width))

    # Sorting is fastest when the first column has high cardinality.
    join_keys = [*bucket_cols.values(), *keys]
    if across is not None:
        column, comparison = across
        targets = targets.withColumn("_side", col(f"b.{column}"))
        bucket_values = targets.select(*join_keys, "_side").distinct()
        probes = probes.join(bucket_values, join_keys).filter(
            comparison(col(f"a.{column}"), col("_side"))
        )
        join_keys.append("_side")
    pairs = _join_buckets(probes, targets, join_keys)
    for axis, limit in tolerances.items():
        pairs = pairs.filter(F.abs(col(f"a.{axis}") - col(f"b.{axis}")) <= limit)
    return pairs.select(*keys, "a", "b")


def _join_buckets(
    probes: DataFrame, targets: DataFrame, join_keys: list[str]
) -> DataFrame:
    num_salts = ceil(count("*") / ROWS_PER_SALT)
    # Counting by hash is far cheaper than counting by key, and nearly always rules out skew.
    if (
        targets.groupBy(xxhash64(*join_keys))
        .count()
        .filter(col("count") > ROWS_PER_SALT)
        .isEmpty()
    ):
        return probes.join(targets, join_keys)
    hot_buckets = (
        targets.groupBy(*join_keys)
        .agg(num_salts.alias("salts_b"))
        .filter("salts_b > 1")
    )
    hot_probes = join_lookup(probes.select(*join_keys), hot_buckets, join_keys)
    salt_counts = materialize(
        hot_probes.groupBy(*join_keys, "salts_b").agg(num_salts.alias("salts_a"))
    )
    a, b = (
        join_lookup(rows, salt_counts, join_keys, "left") for rows in (probes, targets)
    )
    is_hot = isnotnull("salts_a")
    unsalted_pairs = a.filter(~is_hot).join(b.filter(~is_hot), join_keys)
    a = repartition_with_salt(a.filter(is_hot), "a", *join_keys)
    b = repartition_with_salt(b.filter(is_hot), "b", *join_keys)
    return unsalted_pairs.select(*join_keys, "a", "b").union(
        a.join(b, join_keys + SALT_COLUMNS).select(*join_keys, "a", "b")
    )


def _pack_non_key_columns(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    non_key_cols = (column for column in rows.columns if column not in keys)
    return rows.select(*keys, struct(*non_key_cols).alias(name))
