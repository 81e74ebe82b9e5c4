"""Self-join a table within a time tolerance, shuffling most rows only once.

Time is split into short chunks. A sparse chunk is collected into one row, including its overlap
with adjacent chunks, and exploded into pairs. Only dense chunks, such as those caused by a frozen
clock, use the grid join in :func:`proximity_join`, which shuffles each row several times.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    explode,
    lit,
    struct,
)

from floorstream.distributed.lookups import split_by_group_size
from floorstream.distributed.proximity import Comparison, proximity_join
from floorstream.distributed.sequences import assign_overlapping_chunks
from floorstream.functions.times import floor_div
from floorstream.storage.scratch import materialize

# Each row in a sparse chunk is compared with at most this many others.
MAX_SPARSE_ROWS = 1_024
# Chunk width as a multiple of the join's time tolerance.
_CHUNK_WIDTH_FACTOR = 10


@dataclass(frozen=True)
class TimeJoinSplit:
    """Rows with a ``micros`` timestamp and a ``weight``, split by :func:`split_for_time_join`.

    ``crowd`` holds the rows owned by each dense ``chunk`` (``at_home``) and its overlap rows.
    Rows in ``crowd`` may be replaced by a single row with their total weight.
    """

    keys: Sequence[str]
    tolerance: int
    sparse: DataFrame
    crowd: DataFrame

    def pairs(
        self,
        tolerances: Mapping[str, float],
        across: tuple[str, Comparison],
        bucket_width: int = 4,
    ) -> DataFrame:
        """Return pairs within the time tolerance, as :func:`proximity_join` would over all rows.

        The comparison must be false for equal values. Duplicate rows may be merged, so a pair's
        multiplicity is the product of its weights.
        """
        tolerances = {"micros": self.tolerance, **tolerances}
        chunk_keys = [*self.keys, "chunk"]
        fields = [
            name for name in self.sparse.columns if name not in (*chunk_keys, "at_home")
        ]
        grouped = self.crowd.groupBy(*self.crowd.drop("weight").columns)
        merged = materialize(grouped.agg(F.sum("weight").alias("weight")))
        left, right = (
            rows.select(*chunk_keys, *fields)
            for rows in (merged.filter("at_home"), merged)
        )
        dense_pairs = proximity_join(
            left, right, chunk_keys, tolerances, across, bucket_width
        ).drop("chunk")
        return self._sparse_pairs(fields, tolerances, across).unionByName(dense_pairs)

    def _sparse_pairs(
        self,
        fields: Sequence[str],
        tolerances: Mapping[str, float],
        across: tuple[str, Comparison],
    ) -> DataFrame:
        column, comparison = across
        pairs = (
            self.sparse.groupBy("chunk", *self.keys)
            .agg(collect_list(struct(*fields)).alias("rows"))
            .filter(array_min(f"rows.{column}") != array_max(f"rows.{column}"))
            .withColumn("a", explode("rows"))
            .filter(
                floor_div(col("a.micros"), _CHUNK_WIDTH_FACTOR * self.tolerance)
                == col("chunk")
            )
            .select(*self.keys, "a", explode("rows").alias("b"))
        )
        for axis, limit in tolerances.items():
            a, b = _pair_columns(axis)
            pairs = pairs.filter(F.abs(a - b) <= limit)
        return pairs.filter(comparison(*_pair_columns(column)))


def split_for_time_join(
    rows: DataFrame, keys: Sequence[str], tolerance: int
) -> TimeJoinSplit:
    """Split rows by chunk density for a self-join on ``keys`` and ``micros`` within ``tolerance``.

    Keys must not be null. Each row gets a ``weight`` of 1.
    """
    weighted = materialize(rows).withColumn("weight", lit(1).cast("bigint"))
    chunked = assign_overlapping_chunks(
        weighted, col("micros"), _CHUNK_WIDTH_FACTOR * tolerance, tolerance, tolerance
    )
    return TimeJoinSplit(
        keys,
        tolerance,
        *split_by_group_size(chunked, [*keys, "chunk"], MAX_SPARSE_ROWS),
    )


def _pair_columns(field: str) -> tuple[Column, Column]:
    return col(f"a.{field}"), col(f"b.{field}")
