"""Persist intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from floorstream.storage.files import hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Writer options for rows that contain full documents. Spark decodes up to 4,096 rows of a row group
# at once, so large row groups would use gigabytes of memory.
SMALL_ROW_GROUPS = {
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
}


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="floorstream-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to truncate its lineage and avoid recomputing it on reuse."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def materialize_iteration(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write to Parquet for use in iterative algorithms.

    A checkpoint inherits its plan's size estimate, which every self-join squares, until planning
    takes longer than execution. Reading back a written table resets the estimate to its real size.
    """
    return write_table(rows, new_scratch_path(rows.sparkSession, "iteration"))


class Workspace:
    """Context manager for a multi-phase job's intermediate tables, which are deleted on exit.

    Upstream shuffle files are cleaned up after each table is written, so disk usage is determined
    by the largest phase rather than the sum of all phases.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, prefix)

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        file_system, jvm_path = hadoop_path(self._spark, self._folder)
        file_system.delete(jvm_path, True)

    def table(self, rows: DataFrame) -> DataFrame:
        """Write rows to an intermediate table and return it for later phases to read."""
        previous_setting = self._spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
        self._spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        try:
            return write_table(
                rows, f"{self._folder}/{uuid.uuid4().hex}", **SMALL_ROW_GROUPS
            )
        finally:
            self._spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: int | str
) -> DataFrame:
    """Write a new Parquet table and read it back."""
    write_parquet(rows, path, partition_by, **options)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written_df.select(*rows.columns) if partition_by else written_df


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: int | str
) -> None:
    """Write a new Parquet directory, failing if the path exists.

    Rebalancing produces one file per small partition and splits large partitions across tasks.
    """
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    rows.write.options(**options).partitionBy(*partition_by).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame while it is written to multiple outputs, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
