"""Deduplicate the frame stream, regardless of how often or how late a frame is resent."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from floorstream import schema
from floorstream.operators.frames import (
    DEDUP_KEY,
    check_messages,
    first_copies,
    quarantine,
    require_dedup_key,
)
from floorstream.operators.parsing import filter_accepted
from floorstream.storage.scratch import cached
from floorstream.storage.store import Table, TableStore, Transaction, by_day
from floorstream.streaming.runner import commit_each_batch

UNIQUE_FRAMES = Table(
    "unique_frames",
    f"{schema.FRAME}, location_id string, floor_id string, camera_id string",
    partitioning=by_day("frame_time"),
)
REJECTED_MESSAGES = Table("set_aside", schema.QUARANTINE)


def start_deduplication(
    messages: DataFrame, store: TableStore, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append each new valid frame to :data:`UNIQUE_FRAMES`.

    That table also serves as the deduplication state: each batch is checked against the key columns
    of only the day partitions it touches, so no executor holds an unbounded key set. Invalid
    messages and frames without an id or timestamp go to :data:`REJECTED_MESSAGES`.
    """
    return commit_each_batch(messages, _deduplicate_batch, store, checkpoint, interval)


def _deduplicate_batch(messages: DataFrame, changes: Transaction) -> None:
    with cached(require_dedup_key(check_messages(messages)).drop("value")) as checked:
        frames = filter_accepted(checked)
        keys = frames.select(*DEDUP_KEY).distinct()
        existing = changes.read(UNIQUE_FRAMES, matching=keys)
        changes.append(
            UNIQUE_FRAMES,
            first_copies(frames).join(existing, keys.columns, "left_anti"),
        )
        changes.append(REJECTED_MESSAGES, quarantine(checked))
