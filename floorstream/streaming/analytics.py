"""Streaming analytics job that builds floor and camera documents from floor streams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from floorstream.operators.frames import check_messages, quarantine
from floorstream.operators.parsing import filter_accepted
from floorstream.sinks.documents import QUARANTINE, camera_upsert, floor_upsert
from floorstream.storage.scratch import cached
from floorstream.storage.store import TableStore, Transaction
from floorstream.streaming.runner import BatchUpdate, commit_each_batch


def start_analytics(
    messages: DataFrame,
    store: TableStore,
    checkpoint: str,
    interval: str | None = None,
    writers: Sequence[BatchUpdate] = (floor_upsert, camera_upsert),
) -> StreamingQuery:
    """Start a query that updates the document store from the messages of one or more floors.

    Each micro-batch is parsed once. Valid frames are passed to each of the ``writers`` in order,
    rejected messages are quarantined, and all writes are committed atomically.
    """

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        with cached(check_messages(batch_df).drop("value")) as checked_df:
            for writer in writers:
                writer(filter_accepted(checked_df), txn)
            txn.append(QUARANTINE, quarantine(checked_df))

    return commit_each_batch(messages, process_batch, store, checkpoint, interval)
