"""Simulate executor loss during a job in a local Spark session."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[list[int]]:
    """Drop the first map outputs of each new shuffle once, forcing those tasks to rerun.

    Yields a list that is populated with the IDs of the affected shuffles.
    """
    sc = spark.sparkContext._jsc.sc()
    statuses = sc.env().mapOutputTracker().shuffleStatuses()
    baseline_id = sc.newShuffleId()
    affected_ids = []
    stop_event = Event()

    def drop_map_outputs() -> None:
        while not stop_event.wait(0.005):
            shuffle_ids = map(int, statuses.keys().mkString(" ").split())
            for shuffle_id in (
                sid
                for sid in shuffle_ids
                if sid > baseline_id and sid not in affected_ids
            ):
                status = statuses.get(shuffle_id)
                if status.isDefined() and status.get().numAvailableMapOutputs():
                    status.get().removeOutputsOnExecutor(sc.env().executorId())
                    affected_ids.append(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_map_outputs)
        try:
            yield affected_ids
        finally:
            stop_event.set()
        future.result()
