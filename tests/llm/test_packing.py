"""Test best-fit packing against a list-based reference and by reconstructing documents."""

import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from floorstream.llm import packing, queries
from floorstream.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import documents, reference_token_ids, unpacked


def reference_best_fit(lengths, capacity, max_open):
    """Return the bin loads in the order the bins are closed."""
    open_loads, closed_loads = [], []
    for length in lengths:
        best_load = max(
            (load for load in open_loads if load + length <= capacity), default=0
        )
        if best_load:
            open_loads.remove(best_load)
        open_loads = sorted([*open_loads, best_load + length])
        if open_loads[-1] == capacity or len(open_loads) > max_open:
            closed_loads.append(open_loads.pop())
    return closed_loads + open_loads[::-1]


@settings(deadline=None, database=None)
@given(lengths=st.lists(st.integers(1, 20), max_size=60), max_open=st.integers(1, 5))
def test_bitset_best_fit_matches_linear_search(lengths, max_open):
    pieces = [packing.Piece(i, 0, 0, length, b"") for i, length in enumerate(lengths)]
    bins = list(packing.pack_best_fit(pieces, 20, max_open))
    assert sorted(piece for contents in bins for piece in contents) == pieces
    loads = [sum(piece.length for piece in contents) for contents in bins]
    assert loads == reference_best_fit(lengths, 20, max_open)


def test_every_token_is_packed_exactly_once(odd_documents, rows):
    tokenizer_path = resolve_tokenizer_path(queries.WORD_VOCABULARY)
    sequences_df = packing.pack_documents(
        odd_documents, tokenizer_path, 1, capacity=500, open_sequences=2
    )
    pieces = (
        packing.unpack_pieces(sequences_df).orderBy("sequence_id", "offset").collect()
    )

    expected = Counter()
    for (doc_id, _), doc_tokens in zip(
        rows, reference_token_ids(queries.WORD_VOCABULARY, [row[1] for row in rows])
    ):
        ids = (*doc_tokens, 1)
        expected.update(
            (doc_id, start // 500, start, ids[start : start + 500])
            for start in range(0, len(ids), 500)
        )
    assert (
        Counter((p.doc_id, p.piece, p.start, tuple(unpacked(p.ids))) for p in pieces)
        == expected
    )
    sequence_lengths = Counter()
    for piece in pieces:
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 500


@pytest.mark.parametrize("words, lengths", [(4095, [4096]), (4096, [4096, 1])])
def test_splits_only_documents_exceeding_capacity(spark, words, lengths):
    pieces_df = queries.piece_layout(
        queries.build_training_sequences(documents(spark, [(1, "a " * words)]))
    )
    assert [row.length for row in pieces_df.orderBy("piece").collect()] == lengths


def test_sequence_count_is_near_optimal(spark, corpus_dir):
    pieces_df = queries.packed_pieces(spark, corpus_dir)
    num_tokens, num_sequences = pieces_df.agg(
        F.sum("length"), count_distinct("sequence_id")
    ).first()
    assert num_sequences <= math.ceil(1.01 * num_tokens / queries.SEQUENCE_TOKENS)
