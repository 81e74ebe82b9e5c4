"""Replay recorded rows to a streaming job in arrival order.

Used to backfill a live table from history and to test job restarts on real traffic.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery


class Replay:
    """Writes recorded rows, unchanged, to a landing directory in batches by ``received_at``."""

    def __init__(self, recorded_df: DataFrame, folder: str):
        self._pending = recorded_df
        self._folder = folder

    def deliver(self, until: Column | None = None) -> None:
        """Write the pending rows received before ``until``, or all of them if it is omitted."""
        is_due = lit(True) if until is None else col("received_at") < until
        self._pending.filter(is_due).write.mode("append").parquet(self._folder)
        self._pending = self._pending.filter(~is_due)

    def stream(self) -> DataFrame:
        """Read the landing directory as a stream. Call :meth:`deliver` at least once first."""
        reader = self._pending.sparkSession.readStream
        return reader.schema(self._pending.schema).parquet(self._folder)

    def run(
        self, start_job: Callable[[DataFrame], StreamingQuery], num_batches: int = 2
    ) -> None:
        """Replay all pending rows in batches of roughly equal size.

        The job is started after each batch and must terminate once it has caught up.
        """
        percentiles = [i / num_batches for i in range(num_batches)]
        batch_starts = self._pending.agg(
            percentile_approx(unix_micros("received_at"), percentiles)
        )
        cutoffs = [
            timestamp_micros(lit(micros))
            for micros in (batch_starts.first()[0] or [])[1:]
        ]
        for until in (*cutoffs, None):
            self.deliver(until)
            start_job(self.stream()).awaitTermination()
