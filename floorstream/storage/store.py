"""A Parquet table store with atomic multi-table commits.

A streaming batch writes to several tables and may fail midway or be replayed. Each change is
therefore written to a new directory (a *segment*), and a small commit file, published last, lists
the directories that make up each table::

    <root>/_commits/0000000007.json
    <root>/<table>/segment=<commit>-<write>-<random>[/partition=<number>]/...parquet

Readers see only what the latest commit lists. A store supports one writer at a time. Spark does
all reading, merging and writing of rows; this module only maintains the directory manifest.
"""

import json
import uuid
from collections.abc import Callable, Container, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from floorstream.functions.times import DAY, period_number
from floorstream.storage.files import Folder
from floorstream.storage.scratch import SMALL_ROW_GROUPS

# A table is compacted when its uncompacted segment count exceeds these limits. Keyed tables are
# read in every batch, so their limit is lower.
MAX_SMALL_SEGMENTS = 100
MAX_KEYED_SEGMENTS = 16

# Partition for rows with a null timestamp. Sorts after all day partitions.
NULL_TIME_PARTITION = 2**31 - 1

_COMPACTED_SUFFIX = "-merged"

Partitioning = Callable[[], Column]


def by_day(time: str) -> Partitioning:
    """Partition by the UTC epoch day of a timestamp column."""
    return lambda: coalesce(period_number(time, DAY), lit(NULL_TIME_PARTITION))


def by_hash(key: str, partitions: int = 16) -> Partitioning:
    """Partition by the hash of a key column, colocating rows with the same key."""
    return lambda: pmod(xxhash64(key), partitions)


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    A table with a ``key`` keeps one row per key: the one with the highest ``precedence``, with ties
    broken by the latest write. ``partitioning`` computes each row's partition number, and ``order``
    sorts rows within files to enable data skipping.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    precedence: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    order: tuple[str, ...] = ()

    @cached_property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return StructType.fromDDL(self.schema).fieldNames()

    def partition(self) -> Column:
        """Return the partition column expression, which is 0 for an unpartitioned table."""
        partition_expr = self.partitioning() if self.partitioning else lit(0)
        return partition_expr.cast("int").alias("partition")


class Snapshot:
    """A view of all tables as of one commit. ``progress`` is the last streaming batch included."""

    def __init__(self, spark: SparkSession, root: str, version: int, commit: dict):
        self.spark = spark
        self.root = root
        self.version = version
        self.segments: dict[str, list[str]] = commit.get("segments", {})
        self.progress: dict | None = commit.get("progress")

    def read(
        self,
        table: Table,
        matching: DataFrame | None = None,
        partitions: Container[int] | None = None,
    ) -> DataFrame:
        """Read a table, optionally filtered by a semi join on all columns of ``matching``.

        Only the given ``partitions`` are listed and scanned. By default they are derived from
        ``matching``, which must then include the columns used for partitioning. For a keyed table,
        ``matching`` must contain only key columns.
        """
        segment_dirs = self.segments.get(table.name, [])
        if table.partitioning and matching is not None and partitions is None:
            partitions = self.partitions_among(
                table, matching.select(table.partition())
            )
        if partitions is not None:
            segment_dirs = [
                folder
                for folder in segment_dirs
                if _parse_partition(folder) in partitions
            ]
        if not segment_dirs:
            # The always-false filter lets the optimizer eliminate joins against an empty table.
            return self.spark.createDataFrame([], table.schema).filter(lit(False))
        rows = self._scan(table, segment_dirs)
        if matching is not None:
            rows = rows.join(matching, matching.columns, "left_semi")
        if table.key and len(set(map(_parse_partition, segment_dirs))) < len(
            segment_dirs
        ):
            rows = _latest_per_key(rows, table)
        return (rows.filter("deleted IS NULL") if table.key else rows).select(
            *table.columns
        )

    def partitions_among(self, table: Table, numbers: DataFrame) -> set[int]:
        """Return the table's partitions that appear in the single-column DataFrame ``numbers``.

        The collected result is bounded by the table's directory count.
        """
        existing_partitions = np.unique(
            [_parse_partition(folder) for folder in self.segments.get(table.name, [])]
        )
        if not len(existing_partitions):
            return set()
        candidates = numbers.toDF("partition").distinct()
        matches = candidates.filter(
            array_contains(lit(existing_partitions), col("partition"))
        ).collect()
        return {row.partition for row in matches}

    def _scan(self, table: Table, segment_dirs: list[str]) -> DataFrame:
        read_schema = f"{table.schema}, deleted boolean, segment string, partition int"
        reader = self.spark.read.schema(read_schema).option(
            "basePath", f"{self.root}/{table.name}"
        )
        return reader.parquet(*(self._path(table, folder) for folder in segment_dirs))

    def _path(self, table: Table, folder: str) -> str:
        return f"{self.root}/{table.name}/segment={folder}"


class Transaction(Snapshot):
    """A writable snapshot whose changes are invisible to other readers until committed."""

    writes = 0

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to a table."""
        self._add(table, _to_storage_schema(rows, table))

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self.segments[table.name] = self._write(
            table, _to_storage_schema(rows, table), _COMPACTED_SUFFIX
        )

    def upsert(
        self, table: Table, rows: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Upsert rows with unique keys, and delete keys that appear only in ``replacing``.

        If a row moves to another partition, ``replacing`` must include its previous version.
        """
        rows = _to_storage_schema(rows, table)
        if replacing is not None:
            old_keys = replacing.select(*table.key, table.partition())
            tombstones = old_keys.join(rows, old_keys.columns, "left_anti").withColumn(
                "deleted", lit(True)
            )
            rows = rows.unionByName(tombstones, allowMissingColumns=True)
        self._add(table, rows)

    def compact(self, table: Table) -> None:
        """Compact a table's small segments into larger files to keep reads efficient.

        For keyed tables, the affected partitions are rewritten to drop superseded rows. For other
        tables, such as histories, each row is compacted only once.
        """
        segment_dirs = self.segments.get(table.name, [])
        if _count_uncompacted_segments(segment_dirs) < 2:
            return
        dirs_to_compact = set(filter(_is_uncompacted, segment_dirs))
        if table.key:
            affected_partitions = set(map(_parse_partition, dirs_to_compact))
            dirs_to_compact = {
                folder
                for folder in segment_dirs
                if _parse_partition(folder) in affected_partitions
            }
            rows = self.read(table, partitions=affected_partitions)
        else:
            rows = self._scan(table, sorted(dirs_to_compact))
        rows = _to_storage_schema(
            rows if table.partitioning else rows.hint("rebalance"), table
        )
        unchanged_dirs = [
            folder for folder in segment_dirs if folder not in dirs_to_compact
        ]
        self.segments[table.name] = unchanged_dirs + self._write(
            table, rows, _COMPACTED_SUFFIX
        )

    def _add(self, table: Table, rows: DataFrame) -> None:
        segment_dirs = self.segments.setdefault(table.name, [])
        segment_dirs += self._write(table, rows)
        if _count_uncompacted_segments(segment_dirs) > (
            MAX_KEYED_SEGMENTS if table.key else MAX_SMALL_SEGMENTS
        ):
            self.compact(table)

    def _write(self, table: Table, rows: DataFrame, suffix: str = "") -> list[str]:
        """Write a new segment and return its directories."""
        self.writes += 1
        segment = (
            f"{self.version:010d}-{self.writes:03d}-{uuid.uuid4().hex[:12]}{suffix}"
        )
        path = self._path(table, segment)
        if not table.partitioning:
            sorted_df = rows.sortWithinPartitions(*table.order) if table.order else rows
            sorted_df.drop("partition").write.options(**SMALL_ROW_GROUPS).parquet(path)
            return [segment]
        # Rebalance so small partitions get one file each and large ones are split across tasks.
        rebalanced_df = rows.hint("rebalance", "partition")
        sorted_df = rebalanced_df.sortWithinPartitions("partition", *table.order)
        sorted_df.write.options(**SMALL_ROW_GROUPS).partitionBy("partition").parquet(
            path
        )
        names = Folder(self.spark, path).names()
        return [f"{segment}/{name}" for name in names if name.startswith("partition=")]


class TableStore:
    """A transactional store for the tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits = Folder(spark, f"{self.root}/_commits")

    def read(self, table: Table) -> DataFrame:
        """Read a table as of the latest commit. Later commits don't affect the result."""
        return self.snapshot().read(table)

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all tables as of the latest commit."""
        return Snapshot(self.spark, self.root, *self._newest_commit())

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction and commit any writes when the block exits without error."""
        version, commit = self._newest_commit()
        txn = Transaction(self.spark, self.root, version + 1, commit)
        yield txn
        if txn.writes:
            commit_json = json.dumps(
                {"segments": txn.segments, "progress": txn.progress}
            )
            self._commits.publish(_commit_file_name(txn.version), commit_json)

    def _newest_commit(self) -> tuple[int, dict]:
        """Return the version and contents of the latest commit.

        Versions are contiguous, so an exponential search finds it without listing the directory.
        """
        version, step = 0, 1
        while step:
            if self._commits.has(_commit_file_name(version + step)):
                version += step
                step *= 2
            else:
                step //= 2
        if not version:
            return 0, {}
        return version, json.loads(self._commits.read(_commit_file_name(version)))


def _to_storage_schema(rows: DataFrame, table: Table) -> DataFrame:
    return rows.select(*table.columns, table.partition())


def _latest_per_key(rows: DataFrame, table: Table) -> DataFrame:
    """Deduplicate by key and partition, keeping the latest row by precedence, then segment.

    Each column is aggregated separately so Spark can prune unused columns.
    """
    group_cols = [*table.key, "partition"]
    value_cols = (name for name in rows.columns if name not in group_cols)
    agg_exprs = (
        max_by(name, struct(*table.precedence, "segment")).alias(name)
        for name in value_cols
    )
    return rows.groupBy(*group_cols).agg(*agg_exprs)


def _parse_partition(folder: str) -> int:
    return int(folder.partition("/partition=")[2] or 0)


def _is_uncompacted(folder: str) -> bool:
    return _COMPACTED_SUFFIX not in folder


def _count_uncompacted_segments(segment_dirs: list[str]) -> int:
    return len(
        {folder.partition("/")[0] for folder in segment_dirs if _is_uncompacted(folder)}
    )


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"
