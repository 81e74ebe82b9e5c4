"""Compute prefix aggregates over ordered sequences without sending a long sequence to one task.

A window partitioned by camera sorts that camera's whole history in one task, and splitting it by
time fails as soon as a clock freezes. Here rows are range-partitioned on key *and* order into many
slices, regardless of which keys or timestamps are hot. An ordinary window runs within each slice,
and is the only full shuffle. The first and last rows of the slices then provide the state carried
into each slice. That is one row for each of a bounded number of slices, so it is safe to broadcast.

Keys must not be null, and the order must be unique within a key. Nulls sort first.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    nullif,
    sequence,
    struct,
    when,
    zeroifnull,
)

from floorstream.distributed.lookups import join_lookup
from floorstream.distributed.slices import slice_by_boundaries, sample_sort_keys
from floorstream.functions import ColumnOrName, as_column, is_true, struct_of
from floorstream.functions.times import floor_div
from floorstream.storage.scratch import materialize

Order = Sequence[ColumnOrName]
Sample = Column | DataFrame | None

# A sequence with fewer sampled sort keys than this has under 10,000 rows and needs no slicing.
MIN_DRAWN_PLACES = 300


@dataclass(frozen=True)
class PrefixAggregate:
    """An aggregate of ``value`` over all preceding rows in a sequence.

    ``aggregate`` is the aggregate function. ``merge`` combines the partial aggregates of an earlier
    and a later range, either of which may be null.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def last_before(value: Column) -> PrefixAggregate:
    """Build an aggregate for the last non-null preceding value."""
    last = partial(F.last, ignorenulls=True)
    return PrefixAggregate(value, last, lambda earlier, later: coalesce(later, earlier))


def previous_row(*columns: str) -> PrefixAggregate:
    """Build an aggregate for the previous row's ``columns`` as a struct; null for the first row."""
    return last_before(struct(*columns))


def max_before(value: ColumnOrName) -> PrefixAggregate:
    """Build an aggregate for the maximum preceding value."""
    return PrefixAggregate(as_column(value), F.max, greatest)


def sum_before(value: ColumnOrName) -> PrefixAggregate:
    """Build an aggregate for the sum of preceding values, or 0 if there are none."""
    return PrefixAggregate(
        as_column(value), F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b)
    )


def count_before() -> PrefixAggregate:
    """Build an aggregate for the row's 0-based index in its sequence."""
    return sum_before(lit(1))


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    sample: Sample = None,
    **folds: PrefixAggregate,
) -> DataFrame:
    """Add one column per prefix aggregate in ``folds``, computed per key in the given order.

    ``sample`` is either a cheaper predicate for sampling slice boundaries, or sort keys that the
    caller has already sampled; see ``slices.sample_sort_keys``.
    """
    sliced, is_sliced = _slice_sequences(rows, keys, order, sample)
    slices = materialize(_scan_within_slices(sliced, keys, order, folds))
    boundary_rows = _scan_across_slices(
        slices.filter(lit(is_sliced)), keys, order, folds
    )
    return _apply_carry(slices, boundary_rows, keys, folds)


def scan_short(
    rows: DataFrame, keys: Sequence[str], order: Order, **folds: PrefixAggregate
) -> DataFrame:
    """Like :func:`scan`, for sequences known to fit in a single task.

    Rows that are already partitioned by some of the keys are not shuffled again.
    """
    preceding = _ordered_window(keys, order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumns(
        {
            name: fold.merge(lit(None), fold.aggregate(fold.value).over(preceding))
            for name, fold in folds.items()
        }
    )


def label_runs(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    compared: Sequence[str],
    continues: Column,
    name: Column,
    sample: Column | None = None,
    **folds: PrefixAggregate,
) -> DataFrame:
    """Split each key's rows into consecutive runs, adding the ``run`` and ``previous`` columns.

    ``previous`` holds the previous row's ``compared`` columns, even across run boundaries. A row
    extends the current run if ``continues``, a predicate on the row and ``previous``, is true.
    ``run`` is the value of ``name`` in the run's first row, and must be unique within a key.
    Additional ``folds`` work as in :func:`scan` and are computed in the same pass.
    """
    folds = {"previous": previous_row(*compared), **folds}
    slice_window = _ordered_window([*keys, "_slice"], order)
    key_window = _ordered_window(keys, order)
    run = col("run")
    start = when(isnull("previous") | ~is_true(continues), name)
    sliced, is_sliced = _slice_sequences(rows, keys, order, sample)
    slices = materialize(
        _scan_within_slices(sliced, keys, order, folds).withColumn(
            "run", _last_non_null(start, slice_window)
        )
    )
    # Each slice assumed its first row starts a run; use the boundary rows to check and correct that.
    later_start = nullif(run, lag(run).over(key_window))
    boundary_rows = (
        _scan_across_slices(slices.filter(lit(is_sliced)), keys, order, folds)
        .withColumn("previous", col("_carry.previous"))
        .withColumn("_start", when(col("_first"), start).otherwise(later_start))
        .withColumns({"_assumed": run, "_actual": _last_non_null("_start", key_window)})
    )
    return (
        _apply_carry(slices, boundary_rows, keys, folds, "_assumed", "_actual")
        .withColumn("run", when(run == col("_assumed"), col("_actual")).otherwise(run))
        .drop("_assumed", "_actual")
    )


def lower_median(rows: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return the exact lower ``median`` of ``value`` and the row ``count`` for each key."""
    value_counts = rows.groupBy(*keys, value.alias("median")).agg(
        count("*").alias("weight")
    )
    ranked = scan(value_counts, keys, ["median"], smaller=sum_before("weight"))
    return (
        join_lookup(
            ranked, ranked.groupBy(*keys).agg(F.sum("weight").alias("count")), keys
        )
        .filter("2 * smaller < count AND count <= 2 * (smaller + weight)")
        .select(*keys, "median", "count")
    )


def assign_overlapping_chunks(
    rows: DataFrame, place: Column, size: int, look_back: int = 0, look_ahead: int = 0
) -> DataFrame:
    """Bucket rows by ``place`` into overlapping chunks of width ``size``, for bounded windows.

    Each row is replicated to every chunk whose own rows' window frames can include it. Add
    ``chunk`` to the window's partition keys, then filter on ``at_home`` to drop the replicas.
    """
    chunk_range = sequence(
        floor_div(place - look_ahead, size), floor_div(place + look_back, size)
    )
    chunked = rows.withColumn("chunk", explode(chunk_range))
    return chunked.withColumn("at_home", col("chunk") == floor_div(place, size))


def sequence_sort_key(keys: Sequence[str], order: Order) -> Column:
    """Build a struct that sorts rows by ``key``, then by ``order``."""
    return struct(struct(*keys).alias("key"), *order)


def has_long_sequence(sampled_keys: DataFrame) -> bool:
    """Return whether sampled :func:`sequence_sort_key` values indicate a key with many rows."""
    key_counts = sampled_keys.groupBy("place.key").count()
    return not key_counts.filter(col("count") >= MIN_DRAWN_PLACES).isEmpty()


def _slice_sequences(
    rows: DataFrame, keys: Sequence[str], order: Order, sample: Sample
) -> tuple[DataFrame, bool]:
    """Return the rows with a ``_slice`` column, and whether a sequence may span several slices."""
    sort_key = sequence_sort_key(keys, order)
    sampled_keys = (
        sample
        if isinstance(sample, DataFrame)
        else sample_sort_keys(rows, sort_key, sample)
    )
    if keys and not has_long_sequence(sampled_keys):
        return rows.withColumn("_slice", lit(0)), False
    return slice_by_boundaries(rows, sort_key, sampled_keys).drop("_boundary"), True


def _scan_within_slices(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Order,
    folds: Mapping[str, PrefixAggregate],
) -> DataFrame:
    """Compute prefix aggregates within each slice, and flag its first and last row for each key."""
    slice_window = _ordered_window([*keys, "_slice"], order)
    preceding = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    return sliced.withColumns(
        {
            **{
                name: fold.aggregate(fold.value).over(preceding)
                for name, fold in folds.items()
            },
            "_first": lag("_slice").over(slice_window).isNull(),
            "_last": lead("_slice").over(slice_window).isNull(),
        }
    )


def _scan_across_slices(
    slices: DataFrame,
    keys: Sequence[str],
    order: Order,
    folds: Mapping[str, PrefixAggregate],
) -> DataFrame:
    """Add ``_carry`` from all earlier slices to boundary rows (at most two per key and slice)."""
    key_window = _ordered_window(keys, order)
    preceding = key_window.rowsBetween(Window.unboundedPreceding, -1)
    carry = {}
    for name, fold in folds.items():
        slice_aggregate = when(col("_last"), fold.merge(col(name), fold.value))
        carry[name] = fold.aggregate(slice_aggregate).over(preceding)
    is_continuation = col("_first") & lag("_slice").over(key_window).isNotNull()
    boundary_rows = slices.filter("_first OR _last")
    return boundary_rows.withColumns(
        {"_carry": struct_of(**carry), "_resumes": is_continuation}
    )


def _apply_carry(
    slices: DataFrame,
    boundary_rows: DataFrame,
    keys: Sequence[str],
    folds: Mapping[str, PrefixAggregate],
    *extra_cols: str,
) -> DataFrame:
    """Merge in carried state: at most one row per slice, as only its first key can start earlier."""
    carries = boundary_rows.filter("_resumes").select(
        "_slice", *keys, "_carry", *extra_cols
    )
    merged = {
        name: fold.merge(col(f"_carry.{name}"), col(name))
        for name, fold in folds.items()
    }
    joined = slices.join(broadcast(carries), ["_slice", *keys], "left")
    return joined.withColumns(merged).drop("_slice", "_first", "_last", "_carry")


def _ordered_window(keys: Sequence[str], order: Order) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*order)


def _last_non_null(value: ColumnOrName, window: WindowSpec) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(value, ignorenulls=True).over(running_window)
