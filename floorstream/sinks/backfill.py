"""Load uploaded files and idempotently backfill camera history from them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from floorstream import schema
from floorstream.operators.documents import camera_events
from floorstream.operators.parsing import filter_accepted, filter_rejected
from floorstream.operators.uploads import missing_frames, read_uploaded_frames
from floorstream.sinks.documents import CAMERA_HISTORY
from floorstream.storage.scratch import cached, write_parquet, write_table
from floorstream.storage.store import Table, TableStore

HISTORY = Table("backfilled_history", f"{CAMERA_HISTORY.schema}, is_backfill boolean")


def load_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Parse uploads into the ``frames`` and ``unreadable_files`` tables and return ``frames``."""
    # Each task reads only a few small files, so rebalance to avoid writing small output files.
    parsed = read_uploaded_frames(files.hint("rebalance"))
    with cached(parsed.withColumnRenamed("record_id", "file_id")) as cached_df:
        rejected = filter_rejected(cached_df).select("file_id", "file_name", "reason")
        write_parquet(rejected, f"{output_dir}/unreadable_files")
        frames = filter_accepted(cached_df).select(
            "file_id", "frame_index", *schema.FRAME_COLUMNS
        )
        return write_table(frames, f"{output_dir}/frames")


def append_live_frames(valid_frames: DataFrame, store: TableStore) -> None:
    """Append valid frames from the live stream, including duplicates."""
    with store.transaction() as txn:
        txn.append(
            HISTORY, camera_events(valid_frames).withColumn("is_backfill", lit(False))
        )


def backfill_uploads(uploaded_frames: DataFrame, store: TableStore) -> None:
    """Append valid uploaded frames that are not already in the history table."""
    with store.transaction() as txn:
        missing = missing_frames(uploaded_frames, txn.read(HISTORY))
        txn.append(HISTORY, camera_events(missing).withColumn("is_backfill", lit(True)))
