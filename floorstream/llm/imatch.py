"""I-Match fingerprints with randomised lexicons (Chowdhury et al. 2002, Kolcz et al. 2004).

The *lexicon* contains the terms whose inverse document frequency (IDF) is within a given range,
which excludes both stop words and typos. A *signature* is the hash of a text's sorted, distinct
terms in a random subset of the lexicon, so edits to other terms don't change it. A *fingerprint*
is a list of signatures: the first uses the full lexicon and the rest use progressively smaller
subsets, so that some still match after larger edits. The smallest subset has about one term in
700, so an edit that changes thousands of lexicon terms changes almost every signature.
"""

import math
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    zip_with,
)

from floorstream.functions import ColumnOrName
from floorstream.llm.arrays import (
    mix64,
    lengths_to_offsets,
    parent_indices,
    sorted_distinct,
    batch_slices,
    segment_sums,
)
from floorstream.llm.texts import (
    BLOCK_BYTES,
    apply_blockwise,
    map_blocks,
    iter_value_blocks,
    sanitize_text,
)
from floorstream.llm.words import terms
from floorstream.storage.scratch import Workspace, materialize

MAX_BROADCAST_TERMS = 4_000_000
NUM_SIGNATURES = 48
# Number of signatures after which the subset size halves.
_HALVING_INTERVAL = 5
# Texts with fewer lexicon terms use all their terms, to avoid false matches between short texts.
MIN_TERMS = 5


def build_lexicon(
    documents: DataFrame,
    min_idf: float = math.log(10),
    max_idf: float = math.log(10_000),
) -> DataFrame:
    """Return the hash of each ``term`` whose IDF is between ``min_idf`` and ``max_idf``.

    IDF is ``ln(texts / texts with the term)``. Each distinct text, including the empty one, counts
    once, so duplicates can't turn a text's terms into stop words. The defaults keep terms found in
    0.01% to 10% of the texts, which caps the lexicon at 10,000 times the average terms per text.
    """
    texts = documents.select(sanitize_text().alias("text"))
    # Count distinct digests to avoid shuffling the texts a second time.
    n_texts = texts.select(unhex(sha2("text", 256))).distinct().count()
    counts = map_blocks(texts.distinct(), _count_terms, "term bigint, rows bigint")
    term_idfs = counts.groupBy("term").agg(
        log(lit(n_texts) / F.sum("rows")).alias("idf")
    )
    lexicon = term_idfs.filter(col("idf").between(min_idf, max_idf)).select("term")
    with Workspace(documents.sparkSession, "lexicon") as workspace:
        return materialize(workspace.table(lexicon))


def fingerprint_documents(
    documents: DataFrame, lexicon: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for each row.

    By default, the lexicon is built from the documents. Identical texts have identical fingerprints
    regardless of id, and long texts are not truncated. A text that is null or has no terms gets
    all-null signatures. Other columns are ignored, and empty input produces empty output.
    """
    lexicon = build_lexicon(documents) if lexicon is None else lexicon
    texts = documents.select("doc_id", "text")
    return with_fingerprints(texts, lexicon, {"fingerprint": "text"}).drop("text")


def with_fingerprints(
    rows: DataFrame, lexicon: DataFrame, texts: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Add or replace a fingerprint column for each output name and text column in ``texts``.

    A fingerprint is an array of 64-bit signatures, null where the text has no term in the subset.
    The lexicon is counted eagerly; it is broadcast if small, and otherwise joined on ``term``.
    """
    if lexicon.count() > MAX_BROADCAST_TERMS:
        for name, text in texts.items():
            rows = _fingerprint_by_join(rows, lexicon, name, sanitize_text(text))
        return rows
    lexicon_bc = rows.sparkSession.sparkContext.broadcast(
        np.sort(lexicon.toArrow()["term"].to_numpy())
    )

    def fingerprint_block(block: pa.Array) -> pa.Array:
        hashes, offsets = _distinct_terms(block)
        in_lexicon = np.zeros(len(hashes), bool)
        if len(lexicon_bc.value):
            in_lexicon = (
                lexicon_bc.value.take(
                    lexicon_bc.value.searchsorted(hashes), mode="clip"
                )
                == hashes
            )
        return _compute_signatures(hashes, in_lexicon, offsets)

    # Unlike iterator UDFs, multiple scalar UDFs share one Python worker.
    @arrow_udf("array<bigint>")
    def fingerprint_udf(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([*map(fingerprint_block, iter_value_blocks(batch))])

    return rows.withColumns(
        {name: fingerprint_udf(sanitize_text(text)) for name, text in texts.items()}
    )


def fingerprint_similarity(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the fraction of matching signatures, ignoring those null in both; 1 if all are null."""
    comparisons = zip_with(
        a, b, lambda x, y: when(x.isNotNull() | y.isNotNull(), x.eqNullSafe(y))
    )
    matches = F.filter(comparisons, lambda is_match: is_match)
    non_null = array_compact(comparisons)
    return coalesce(try_divide(size(matches), size(non_null)), lit(1.0))


def format_fingerprint(fingerprint: ColumnOrName) -> Column:
    """Format the signatures as a colon-separated hexadecimal string."""
    return lower(
        array_join(transform(fingerprint, lambda value: F.hex(value)), ":", "")
    )


def _fingerprint_by_join(
    rows: DataFrame, lexicon: DataFrame, name: str, text: Column
) -> DataFrame:
    """Add a fingerprint column by joining each text's terms with the lexicon.

    Both join inputs come directly from a shuffle, so Spark splits partitions skewed by common terms.
    """

    def extract_terms(block: pa.Array) -> pa.Array:
        hashes, offsets = _distinct_terms(block)
        return pa.ListArray.from_arrays(offsets, hashes)

    @arrow_udf("array<bigint>")
    def fingerprint_udf(term_lists: pa.Array) -> pa.Array:
        lengths = term_lists.value_lengths().fill_null(0).to_numpy()
        fingerprints = []
        for batch_slice in batch_slices(lengths, BLOCK_BYTES // 8):
            hashes, in_lexicon = map(
                np.asarray, term_lists[batch_slice].flatten().flatten()
            )
            fingerprints.append(
                _compute_signatures(
                    hashes, in_lexicon, lengths_to_offsets(lengths[batch_slice])
                )
            )
        return pa.concat_arrays(fingerprints)

    row_id = monotonically_increasing_id().alias("number")
    term_hashes = apply_blockwise(extract_terms, text, "array<bigint>").alias("terms")
    rows_with_ids = materialize(
        rows.select(row_id, struct("*").alias("row"), term_hashes)
    )
    terms_by_row = (
        rows_with_ids.select("number", explode("terms").alias("term"))
        .join(lexicon.withColumn("known", lit(True)), "term", "left")
        .groupBy("number")
        .agg(
            sort_array(collect_list(struct("term", isnotnull("known")))).alias("listed")
        )
    )
    output_row = col("row").withField(name, fingerprint_udf("listed")).alias("row")
    return (
        rows_with_ids.join(terms_by_row, "number", "left")
        .select(output_row)
        .select("row.*")
    )


def _distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct term hashes as a flat array with per-text offsets."""
    words = terms(texts)
    term_lists = [
        sorted_distinct(words.hashes[start:stop])
        for start, stop in pairwise(words.offsets)
    ]
    return np.concatenate(term_lists), lengths_to_offsets(
        [len(hashes) for hashes in term_lists]
    )


def _count_terms(block: pa.RecordBatch) -> pa.RecordBatch:
    hashes, counts = np.unique(_distinct_terms(block["text"])[0], return_counts=True)
    return pa.record_batch({"term": hashes, "rows": counts})


def _compute_signatures(
    hashes: np.ndarray, in_lexicon: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    is_used = (
        in_lexicon
        | (segment_sums(in_lexicon, offsets) < MIN_TERMS)[parent_indices(offsets)]
    )
    hashes = hashes[is_used].astype("<u8")
    offsets = lengths_to_offsets(is_used)[offsets]
    signatures = np.zeros((len(offsets) - 1, NUM_SIGNATURES), np.uint64)
    for subset, seed in enumerate(mix64(np.arange(NUM_SIGNATURES, dtype=np.uint64))):
        fraction = 0.5 ** (subset / _HALVING_INTERVAL)
        members = np.flatnonzero(mix64(hashes ^ seed) >> 32 < int(fraction * 2**32))
        data, byte_offsets = hashes[members].tobytes(), 8 * members.searchsorted(
            offsets
        )
        signatures[:, subset] = [
            xxhash.xxh3_64_intdigest(data[start:stop], subset) if start < stop else 0
            for start, stop in pairwise(byte_offsets.tolist())
        ]
    values = signatures.view(np.int64).ravel()
    list_offsets = np.arange(0, len(values) + 1, NUM_SIGNATURES)
    return pa.ListArray.from_arrays(list_offsets, pa.array(values, mask=values == 0))
