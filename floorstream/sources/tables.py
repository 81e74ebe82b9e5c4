"""Readers for recorded tables at ``<data_dir>/<name>.parquet`` (a Parquet file or directory)."""

import re

from pyspark.sql import DataFrame, SparkSession

from floorstream import schema
from floorstream.storage.files import Folder

CURATED_FRAMES = "curated_frames.parquet"

# Explicit schemas avoid a Spark job for schema inference.
SCHEMAS = {
    "camera_frames": schema.FRAME,
    "camera_messages": schema.MESSAGE,
    "floor_messages": schema.MESSAGE,
    "compact_messages": schema.MESSAGE,
    "camera_batch_files": """
        file_id bigint, file_name string, uploaded_at timestamp, file_text string""",
    "stored_floors": schema.FLOOR_DOCUMENT,
    "stored_cameras": schema.CAMERA_DOCUMENT,
    "floor_zones": schema.ZONE,
}
# Repartition key for each table of JSON text, which is far more expensive to parse than to read.
_JSON_TABLES = {
    "camera_messages": "message_id",
    "floor_messages": "message_id",
    "camera_batch_files": "file_id",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a recorded table by name."""
    return _repartition_if_needed(_scan(spark, data_dir, name), data_dir, name)


def read_frame_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all archived frames, the input to most reports."""
    return read_table(spark, data_dir, "camera_frames")


def curated_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of a previous curation run, for callers that need only curated frames."""
    # Spark writes the _SUCCESS marker last, so checking it prevents reading a partial write.
    if not Folder(spark, f"{folder}/{CURATED_FRAMES}").has("_SUCCESS"):
        raise FileNotFoundError(f"{folder} holds no finished {CURATED_FRAMES}.")
    return spark.read.schema(schema.CURATED_FRAME).parquet(
        _path(folder, CURATED_FRAMES)
    )


def stream_address(data_dir: str, name: str) -> str:
    """Return the streaming source address of a recorded table."""
    # The file stream source rejects a single file path but accepts a glob that matches it.
    return _path(data_dir, f"{{{name}.parquet}}")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a recorded table as a stream without copying it."""
    stream = spark.readStream.schema(SCHEMAS[name]).parquet(
        stream_address(data_dir, name)
    )
    return _repartition_if_needed(stream, data_dir, name)


def _scan(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(_path(data_dir, f"{name}.parquet"))


def _repartition_if_needed(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Repartition a JSON table if compression leaves it with fewer input splits than cores."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if (
        name in _JSON_TABLES
        and _scan(spark, data_dir, name).rdd.getNumPartitions() < num_cores
    ):
        return df.repartition(num_cores, _JSON_TABLES[name])
    return df


def _path(data_dir: str, pattern: str) -> str:
    """Join a directory and a glob pattern, escaping glob characters in the directory path."""
    escaped_dir = re.sub(r"([*?\[\]{}])", r"\\\1", str(data_dir))
    return f"{escaped_dir}/{pattern}"
