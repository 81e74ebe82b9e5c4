"""Reprocess quarantined frames into the document store."""

from pyspark.sql import DataFrame

from floorstream.operators.parsing import filter_accepted, read_frames
from floorstream.operators.recovery import fill_gaps
from floorstream.sinks.documents import QUARANTINE, camera_upsert, floor_upsert
from floorstream.storage.scratch import materialize
from floorstream.storage.store import TableStore

_MESSAGE_KEY = ["topic", "message_id"]


def reprocess_quarantine(
    messages: DataFrame, floors: DataFrame, cameras: DataFrame, store: TableStore
) -> DataFrame:
    """Fill missing fields of quarantined frames from the documents and store those now valid.

    The quarantine has no payloads, so they are looked up in the recorded ``messages``. Frames are
    stored and removed from the quarantine in one commit, so reruns never create duplicates. Returns
    the parseable quarantined frames after filling, with a ``reason`` if they are still invalid.
    """
    with store.transaction() as txn:
        quarantined_df = txn.read(QUARANTINE)
        parsed_df = filter_accepted(
            read_frames(messages.join(quarantined_df, _MESSAGE_KEY, "left_semi"))
        )
        filled_df = materialize(
            fill_gaps(parsed_df.drop("key", "value"), floors, cameras)
        )
        recovered_df = filter_accepted(filled_df)
        if not recovered_df.isEmpty():
            floor_upsert(recovered_df, txn)
            camera_upsert(recovered_df, txn)
            recovered_keys = recovered_df.select("topic", "record_id").toDF(
                *_MESSAGE_KEY
            )
            txn.replace(
                QUARANTINE,
                quarantined_df.join(recovered_keys, _MESSAGE_KEY, "left_anti"),
            )
    return filled_df
