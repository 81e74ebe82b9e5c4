"""Round-trip tests for token streams stored as compressed bit or byte planes."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import zstandard

from floorstream.llm import token_files
from floorstream.llm.queries import WORD_VOCABULARY
from floorstream.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import reference_token_ids, unpacked


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_token_files_round_trip(
    spark, odd_documents, rows, tmp_path, many_tasks, plane_bits
):
    folder = str(tmp_path / "tokens")
    tokenizer_path = resolve_tokenizer_path(WORD_VOCABULARY)
    token_files.write_token_files(
        odd_documents, folder, tokenizer_path, 2, 1000, plane_bits
    )

    stored_rows = token_files.read_token_files(spark, folder).orderBy("start").collect()
    ids = reference_token_ids(WORD_VOCABULARY, [text for _, text in rows])
    expected = Counter(
        (doc_id, (*doc_tokens, 2)) for (doc_id, _), doc_tokens in zip(rows, ids)
    )
    assert (
        Counter((row.doc_id, tuple(unpacked(row.ids))) for row in stored_rows)
        == expected
    )
    non_null_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [None, None, *non_null_doc_ids]
    end_offsets = list(accumulate(row.n_tokens for row in stored_rows))
    assert [row.start for row in stored_rows] == [0, *end_offsets[:-1]]

    stream = unpacked(b"".join(row.ids for row in stored_rows))
    for start, stop in [(3, 7321), (len(stream) - 1, len(stream) + 9), (10**9, 10**10)]:
        parts = (
            token_files.read_token_range(spark, folder, start, stop)
            .orderBy("start")
            .collect()
        )
        assert unpacked(b"".join(part.ids for part in parts)) == stream[start:stop]


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_chunks_round_trip_ids_of_any_bit_width(plane_bits):
    ids = np.array([0, 0, 0, 1, 255, 7, 2**32 - 1, 65_536, 5, 300], "<u4")
    chunks, compressed = token_files.compress_chunks(ids, 3, plane_bits)
    assert [chunk["n_ids"] for chunk in chunks] == [3, 3, 3, 1]
    assert [len(chunk["plane_sizes"]) * plane_bits for chunk in chunks[:3]] == [
        0,
        8,
        32,
    ]
    assert token_files.decompress_chunks(chunks, compressed).tolist() == ids.tolist()
    assert (
        token_files.decompress_chunks(chunks[2:3], compressed).tolist()
        == ids[6:9].tolist()
    )


def test_each_byte_plane_is_a_separate_zstd_frame():
    (chunk,), compressed = token_files.compress_chunks(
        np.array([0x0102, 0x0304], "<u4"), 8, 8
    )
    first_plane_size = chunk["plane_sizes"][0]
    assert zstandard.decompress(compressed[:first_plane_size]) == bytes([2, 4])
    assert zstandard.decompress(compressed[first_plane_size:]) == bytes([1, 3])
