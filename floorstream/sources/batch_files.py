"""Read and unpack uploaded camera JSON files of the form ``{"cameras": [frame, ...]}``."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    xxhash64,
)

# Spark runs one listing task per subdirectory, so uploads are grouped into hash buckets.
_MIN_BUCKETS = 64


def read_camera_batch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per file, with ``file_id``, ``file_name`` and the full ``file_text``.

    Files are read recursively and in parallel. The id comes from a ``file_id=<number>/`` directory
    if present, and otherwise from a hash of the path.
    """
    text_df = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    # Spark lists zero-byte files but returns no rows for them. This scan reads only metadata.
    nonempty_files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    listed_files = spark.createDataFrame(
        pa.table({"path": pa.array(text_df.inputFiles(), pa.string())})
    )
    empty_files = listed_files.select(_normalize_uri("path")).subtract(
        nonempty_files.select(_normalize_uri("_metadata.file_path"))
    )
    files = text_df.select(_normalize_uri("_metadata.file_path"), "value").union(
        empty_files.select("*", lit(""))
    )
    parsed_id = regexp_extract("file_name", r"/file_id=(-?\d+)/", 1).try_cast("bigint")
    return files.select(
        coalesce(parsed_id, xxhash64("file_name")).alias("file_id"),
        "file_name",
        col("value").alias("file_text"),
    )


def unpack_uploads(uploads: DataFrame, folder: str) -> None:
    """Write a table of uploads as individual files in a new directory.

    Paths use ``file_id`` because sender-supplied names may collide or allow path traversal.
    """
    num_partitions = uploads.sparkSession.sparkContext.defaultParallelism
    bucket = pmod(xxhash64("file_id"), max(num_partitions, _MIN_BUCKETS)).alias("shelf")
    text_df = uploads.select(bucket, "file_id", "file_text").repartition(
        num_partitions, "shelf"
    )
    text_df.write.partitionBy("shelf", "file_id").text(folder)


def _normalize_uri(uri_col: str) -> Column:
    """Normalize ``scheme:///`` to ``scheme:/``, since Spark uses both for URIs without a host."""
    return regexp_replace(uri_col, r"\A(\w+):///", "$1:/").alias("file_name")
