"""Start streaming queries and commit each micro-batch to a store exactly once."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from floorstream.storage.files import Folder
from floorstream.storage.store import TableStore, Transaction

BatchUpdate = Callable[[DataFrame, Transaction], None]


def start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or with ``availableNow`` if none is given."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def commit_each_batch(
    stream: DataFrame,
    update_fn: BatchUpdate,
    store: TableStore,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``update_fn`` on every micro-batch, in a transaction that also records the batch id.

    Spark replays a batch if the job stopped before checkpointing it, so the recorded id is used to
    skip batches that are already committed. Batch ids aren't comparable across checkpoints, so a
    store rejects any checkpoint other than the one it was first written from.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(Folder(store.spark, checkpoint).read("metadata"))["id"]
        last_commit = store.snapshot().progress or {
            "stream_id": stream_id,
            "batch_id": -1,
        }
        if last_commit["stream_id"] != stream_id:
            raise ValueError(
                f"{store.root} was filled from another checkpoint than {checkpoint}."
            )
        if batch_id <= last_commit["batch_id"]:
            return
        with store.transaction() as changes:
            update_fn(batch_df, changes)
            changes.progress = {"stream_id": stream_id, "batch_id": batch_id}

    return start(stream.writeStream.foreachBatch(process_batch), checkpoint, interval)
