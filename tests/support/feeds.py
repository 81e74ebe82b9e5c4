"""Test harness for running a streaming job one batch at a time."""

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from floorstream.storage.store import TableStore


class StreamingJobHarness:
    """Manage a job's landing directory and checkpoint, restarting the job for each input batch."""

    def __init__(
        self, start_job: Callable[..., StreamingQuery], store: TableStore, folder: Path
    ):
        self.start_job = start_job
        self.store = store
        self.landing = str(folder / "landing")
        self.checkpoint = folder / "checkpoint"

    def send(self, df: DataFrame) -> None:
        """Append rows to the landing directory and process all available input."""
        df.coalesce(1).write.mode("append").parquet(self.landing)
        self.resume()

    def resume(self) -> None:
        """Resume the job from its checkpoint and process all available input."""
        spark = self.store.spark
        reader = spark.readStream.schema(spark.read.parquet(self.landing).schema)
        query = self.start_job(
            reader.parquet(self.landing), self.store, str(self.checkpoint)
        )
        query.awaitTermination()

    def forget(self, batch_id: int) -> None:
        """Delete a batch's checkpoint commit to simulate a crash just before it was recorded."""
        for name in (f"{batch_id}", f".{batch_id}.crc"):
            (self.checkpoint / "commits" / name).unlink()
