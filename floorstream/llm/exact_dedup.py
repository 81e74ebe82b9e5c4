"""Exact document deduplication, ignoring whitespace, using Grace hash partitioning.

Records are partitioned into buckets by content hash, and each bucket is streamed through a
bounded open-addressing hash table that compares full contents. Records that don't fit spill to
the shared folder and are repartitioned with a new seed until none remain. Hash collisions
therefore never cause false matches.

The map tasks also deduplicate locally with the same kind of table before the first shuffle. This
limits skew: a text that makes up a third of the corpus is shuffled only about once per task.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from floorstream.functions import struct_of
from floorstream.llm.selection import apply_dedup_decisions, text_hash
from floorstream.llm.texts import iter_blocks, select_ids_and_texts
from floorstream.llm.words import ASCII_WHITE_SPACE
from floorstream.storage.scratch import Workspace, materialize

TABLE_BYTES = 64 * 1024 * 1024
# Memory overhead per hash table entry, excluding its content.
_ENTRY_BYTES = 200
# Use several buckets per task to balance the load.
_MIN_BUCKETS_PER_TASK = 16
_RECORD_SCHEMA = """
    doc_id bigint, text_hash bigint, record bigint, n_chars bigint, text_sha256 string,
    leader bigint, hash bigint, size bigint, content binary"""


def find_exact_duplicates(
    documents: DataFrame, table_bytes: int = TABLE_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are duplicates if they match after removing ASCII whitespace, and ``text_sha256`` is the
    digest of that normalized text. Null, empty and blank texts therefore form one group; long texts
    are compared in full. Exactly one row per group is ``kept``, even among identical rows: the one
    with the most code points, then the lowest id (nulls last). Other columns are ignored, and empty
    input produces an empty result.
    """
    return _compute_dedup_decisions(documents, table_bytes).drop("text_hash")


def drop_exact_duplicates(
    documents: DataFrame, table_bytes: int = TABLE_BYTES
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all columns unchanged."""
    return apply_dedup_decisions(
        documents, _compute_dedup_decisions(documents, table_bytes)
    )


def _compute_dedup_decisions(documents: DataFrame, table_bytes: int) -> DataFrame:
    record_id = monotonically_increasing_id().alias("record")
    indexed_documents = select_ids_and_texts(documents, text_hash(), record_id)
    with Workspace(documents.sparkSession, "exact-dedup") as workspace:
        records = workspace.table(
            indexed_documents.mapInArrow(
                partial(_read_records, table_bytes=table_bytes), _RECORD_SCHEMA
            )
        )
        leaders = records.filter("record = leader").select(
            "leader", "hash", "size", "content"
        )
        sort_key = struct_of(
            shorter=-col("n_chars"),
            unnamed=isnull("doc_id"),
            doc_id="doc_id",
            record="record",
        )
        leader_stats = records.groupBy("leader").agg(
            F.count("*").alias("n"), F.min(sort_key).alias("rank")
        )
        leader_groups = leader_stats.join(
            _group_by_content(leaders, table_bytes, workspace), "leader"
        )
        group_stats = leader_groups.groupBy("group").agg(
            F.sum("n").alias("group_size"), F.min("rank").alias("best")
        )
        decisions = leader_groups.select("leader", "group").join(group_stats, "group")
        return materialize(
            records.join(decisions, "leader").select(
                "doc_id",
                col("best.doc_id").alias("keep_id"),
                "group_size",
                (col("record") == col("best.record")).alias("kept"),
                "text_sha256",
                "text_hash",
            )
        )


class ContentHashTable:
    """Open-addressing hash table with linear probing that maps content to its first record id."""

    def __init__(self, max_bytes: int = TABLE_BYTES):
        self._free_bytes = max_bytes
        self._slots: list[tuple[int, bytes, int] | None] = [None] * 16
        self._entries = 0

    def first_with(
        self, content_hash: int, content: bytes, record_id: int
    ) -> int | None:
        """Return the first record id seen with this content, inserting the content if it is new.

        Returns ``None`` if the content is new and the table is full. Entries are never evicted, so
        records with the same content are either all resolved or all rejected.
        """
        slot = self._slot(content_hash, content)
        if entry := self._slots[slot]:
            return entry[2]
        if self._entries and self._free_bytes <= 0:
            return None
        self._slots[slot] = (content_hash, content, record_id)
        self._free_bytes -= len(content) + _ENTRY_BYTES
        self._entries += 1
        if 2 * self._entries > len(self._slots):
            old_slots, self._slots = self._slots, [None] * (2 * len(self._slots))
            for entry in filter(None, old_slots):
                self._slots[self._slot(*entry[:2])] = entry
        return record_id

    def _slot(self, content_hash: int, content: bytes) -> int:
        slot = content_hash % len(self._slots)
        while (entry := self._slots[slot]) and entry[:2] != (content_hash, content):
            slot = (slot + 1) % len(self._slots)
        return slot


def _read_records(
    batches: Iterator[pa.RecordBatch], table_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Assign each record a ``leader`` for map-side deduplication.

    The leader is the first record with the same content since the task's hash table last filled
    up and was reset.
    """
    table = ContentHashTable(table_bytes)

    def assign_leader(content_hash: int, content: bytes, record_id: int) -> int:
        nonlocal table
        while (leader_id := table.first_with(content_hash, content, record_id)) is None:
            table = ContentHashTable(table_bytes)
        return leader_id

    return (_build_record_batch(block, assign_leader) for block in iter_blocks(batches))


def _build_record_batch(
    block: pa.RecordBatch, assign_leader: Callable[[int, bytes, int], int]
) -> pa.RecordBatch:
    """Normalize and hash a block's texts and assign leaders. Non-leaders get null ``content``."""
    texts = block["text"].cast(pa.large_binary()).to_pylist()
    contents = [text.translate(None, ASCII_WHITE_SPACE) for text in texts]
    hashes = [xxhash.xxh3_64_intdigest(content) >> 1 for content in contents]
    leaders = pa.array(map(assign_leader, hashes, contents, block["record"].tolist()))
    columns = {
        **{name: block[name] for name in ("doc_id", "text_hash", "record")},
        "n_chars": pc.utf8_length(block["text"]).cast(pa.int64()),
        "text_sha256": [hashlib.sha256(content).hexdigest() for content in contents],
        "leader": leaders,
        "hash": hashes,
        "size": [len(content) + _ENTRY_BYTES for content in contents],
        "content": pc.if_else(
            pc.equal(leaders, block["record"]), pa.array(contents), None
        ),
    }
    return pa.record_batch(columns)


def _group_by_content(
    pending: DataFrame, table_bytes: int, workspace: Workspace
) -> DataFrame:
    """Map each ``leader`` to a ``group``: a representative leader with the same content."""
    num_partitions = int(pending.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    assignments = [pending.limit(0).select("leader", col("leader").alias("group"))]
    schema = "leader bigint, hash bigint, size bigint, content binary, group bigint"
    for seed in count():
        pending_bytes = pending.agg(F.sum("size")).first()[0]
        if pending_bytes is None:
            return reduce(DataFrame.union, assignments)
        num_buckets = max(
            2 * pending_bytes // table_bytes, _MIN_BUCKETS_PER_TASK * num_partitions
        )
        probed = workspace.table(
            pending.withColumn("bucket", pmod(xxhash64("hash", lit(seed)), num_buckets))
            .repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(partial(_probe_buckets, table_bytes=table_bytes), schema)
        )
        assignments.append(probed.filter(isnotnull("group")).select("leader", "group"))
        pending = probed.filter(isnull("group")).drop("group")


def _probe_buckets(
    batches: Iterator[pa.RecordBatch], table_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Assign each record a ``group``, or spill it with its content if it doesn't fit the table."""
    current_bucket, table = None, None
    for batch in batches:
        group_ids = []
        key_rows = np.column_stack(
            [batch[name] for name in ("bucket", "hash", "leader")]
        ).tolist()
        for (bucket, content_hash, leader_id), content in zip(
            key_rows, batch["content"]
        ):
            if bucket != current_bucket:
                current_bucket = bucket
                table = ContentHashTable(table_bytes)
            group_ids.append(table.first_with(content_hash, content.as_py(), leader_id))
        group_col = pa.array(group_ids, pa.int64())
        spilled_content = pc.if_else(group_col.is_null(), batch["content"], None)
        projected = batch.select(["leader", "hash", "size"])
        yield projected.append_column("content", spilled_content).append_column(
            "group", group_col
        )
