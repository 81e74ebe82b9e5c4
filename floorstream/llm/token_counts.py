"""Compute exact token counts with a map-side, two-tier lookup of pre-tokens.

The first tier is a broadcast hash table with the token counts of frequent pre-tokens. Misses fall
back to each worker's caching encoder. Pre-tokens are never shuffled.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from floorstream.llm.arrays import to_byte_buffers, mix64, segment_sums
from floorstream.llm.texts import (
    WorkerSingleton,
    iter_blocks,
    apply_blockwise,
    select_ids_and_texts,
)
from floorstream.llm.tokenizing import ID_TYPE, CachingEncoder, read_tokenizer_json

# A key packs a pre-token's raw bytes and its length into two 64-bit words.
_KEY_BYTES = 15
_SAMPLE_TASKS = 4


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    table_size: int = 65_536,
    sample_rows: int = 5_000,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes`` in UTF-8 and ``n_tokens``.

    Counts match the tokenizers library without added special tokens; null or empty text counts as
    0. Every row is counted in full and independently, regardless of its id, and other columns are
    ignored. The lookup table holds up to ``table_size`` pre-tokens from about ``sample_rows``
    documents. These two settings only affect which tier resolves a pre-token, never the counts.
    """
    spark = documents.sparkSession
    texts = select_ids_and_texts(documents)
    encoder = WorkerSingleton(
        spark, CachingEncoder, read_tokenizer_json(tokenizer_path)
    )
    frequent_entries = _sample_frequent_pieces(texts, encoder, table_size, sample_rows)
    table = spark.sparkContext.broadcast(build_count_table(*frequent_entries))

    def count_block_tokens(block: pa.Array) -> pa.Array:
        pieces, offsets = encoder.get().cutter.cut(block)
        counts = lookup_token_counts(table.value, pieces)
        misses = np.flatnonzero(counts < 0)
        counts[misses] = _count_piece_tokens(encoder.get(), pieces.take(misses))
        return pa.array(segment_sums(counts, offsets))

    return texts.select(
        "doc_id",
        octet_length("text").cast("bigint").alias("n_bytes"),
        apply_blockwise(count_block_tokens, col("text"), "bigint").alias("n_tokens"),
    )


def build_count_table(
    pieces: pa.Array, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a linear-probing hash table (keys, counts) of short pieces. Empty slots count -1."""
    keys = _pack_keys(pieces)
    capacity = 4 << len(pieces).bit_length()
    table_keys = np.zeros((2, capacity), np.uint64)
    table_counts = np.full(capacity, -1, np.int16)
    slots = _home_slots(keys, capacity)
    pending = np.arange(len(pieces))
    while len(pending):
        target_slots, first_indices = np.unique(slots[pending], return_index=True)
        insertable = first_indices[table_counts[target_slots] < 0]
        inserted = pending[insertable]
        pending = np.delete(pending, insertable)
        table_keys[:, slots[inserted]], table_counts[slots[inserted]] = (
            keys[:, inserted],
            counts[inserted],
        )
        slots[pending] = (slots[pending] + 1) % capacity
    return table_keys, table_counts


def lookup_token_counts(
    table: tuple[np.ndarray, np.ndarray], pieces: pa.Array
) -> np.ndarray:
    """Return each piece's token count, or -1 if it is not in the table."""
    (table_low, table_high), table_counts = table
    low, high = keys = _pack_keys(pieces)
    slots = _home_slots(keys, len(table_counts))
    pending = np.arange(len(pieces))
    counts = np.empty(len(pieces), np.int64)
    while len(pending):
        counts[pending] = slot_counts = table_counts[slots]
        is_mismatch = (table_low[slots] != low[pending]) | (
            table_high[slots] != high[pending]
        )
        is_collision = is_mismatch & (slot_counts >= 0)
        pending = pending[is_collision]
        slots = (slots[is_collision] + 1) % len(table_counts)
    return counts


def _sample_frequent_pieces(
    texts: DataFrame, encoder: WorkerSingleton, limit: int, sample_rows: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the most frequent short pieces in a sample, and their token counts.

    Each of the ``_SAMPLE_TASKS`` tasks sends at most ``limit`` pieces to the driver.
    """

    def find_top_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter()
        for block in iter_blocks(batches):
            pieces = encoder.get().cutter.cut(block["text"])[0]
            short_pieces = pieces.filter(
                pc.less_equal(pc.binary_length(pieces), _KEY_BYTES)
            )
            counter.update(
                dict(
                    zip(
                        *(
                            field.to_pylist()
                            for field in short_pieces.value_counts().flatten()
                        )
                    )
                )
            )
            if len(counter) > 4 * limit:
                counter = Counter(dict(counter.most_common(2 * limit)))
        top = dict(counter.most_common(limit))
        pieces = pa.array(top.keys(), pa.string())
        frequencies = pa.array(top.values(), pa.int64())
        n_tokens = _count_piece_tokens(encoder.get(), pieces)
        yield pa.record_batch(
            {"piece": pieces, "n_tokens": n_tokens, "times": frequencies}
        )

    sample = texts.select("text").sample(
        min(1.0, sample_rows / max(texts.count(), 1)), seed=0
    )
    schema = "piece string, n_tokens bigint, times bigint"
    partial_counts = (
        sample.repartition(_SAMPLE_TASKS).mapInArrow(find_top_pieces, schema).toArrow()
    )
    totals = partial_counts.group_by(["piece", "n_tokens"]).aggregate(
        [("times", "sum")]
    )
    top = totals.sort_by([("times_sum", "descending")])[:limit]
    return top["piece"].combine_chunks(), top["n_tokens"].to_numpy()


def _count_piece_tokens(encoder: CachingEncoder, pieces: pa.Array) -> np.ndarray:
    return (
        pc.binary_length(encoder.encode_pieces(pieces)).to_numpy() // ID_TYPE.itemsize
    )


def _pack_keys(pieces: pa.Array) -> np.ndarray:
    """Pack pieces into keys, returned as two rows of 64-bit words (low and high).

    An oversized piece gets a sentinel length that matches no stored key.
    """
    data, offsets = to_byte_buffers(pieces)
    starts = offsets[:-1]
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES + 1)
    word_view = np.ndarray(len(data) + 9, "<u8", np.pad(data, (0, 16)), strides=1)
    prefix_masks = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)
    low = word_view[starts] & prefix_masks[np.minimum(lengths, 8)]
    high = word_view[starts + 8] & prefix_masks[np.clip(lengths - 8, 0, 7)]
    return np.stack([low, high | lengths.astype(np.uint64) << 56])


def _home_slots(keys: np.ndarray, capacity: int) -> np.ndarray:
    return (mix64(keys[0] + mix64(keys[1])) & (capacity - 1)).astype(np.int64)
