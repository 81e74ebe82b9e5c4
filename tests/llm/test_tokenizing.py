"""Test cached encoding, byte-pair encoding and token counts against the tokenizers library."""

import json
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from floorstream.llm import bpe, token_counts, tokenizing
from floorstream.llm.tokenizing import (
    CachingEncoder,
    read_tokenizer_json,
    resolve_tokenizer_path,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VOCABULARIES,
    reference_token_ids,
    reference_tokenizer,
    random_text,
    unpacked,
)

FRAGMENTS = [*" \n\t\x01'.|<=_sé1İΣ̸́  漢😀", "re", "The", "  ", "<|endoftext|>"]
TEXTS = st.lists(st.one_of(st.sampled_from(FRAGMENTS), st.text(max_size=2))).map(
    "".join
)


@pytest.fixture(scope="module", params=VOCABULARIES)
def definition(request):
    return read_tokenizer_json(resolve_tokenizer_path(request.param))


@pytest.fixture(scope="module", params=[CachingEncoder, bpe.RankArrayEncoder])
def encoder(request, definition):
    return request.param(definition)


def assert_matches_reference_tokenizer(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected


@settings(max_examples=150, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=8))
def test_piecewise_encoding_matches_full_text_encoding(encoder, texts):
    assert_matches_reference_tokenizer(encoder, texts)


def test_splitting_preserves_tokens_across_unicode_characters(encoder):
    characters = map(chr, [*range(0x3100), *range(0x10000, 0x13100, 7)])
    assert_matches_reference_tokenizer(
        encoder, [f"a{c}.{c}  {c}'s{c}\n" for c in characters]
    )


def test_cache_overflow_does_not_change_results(definition, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHED_PIECES", 50)
    encoder = CachingEncoder(definition)
    for seed in range(3):
        assert_matches_reference_tokenizer(encoder, [random_text(seed, 500)])


def test_unknown_normalizer_falls_back_to_full_text_encoding(definition):
    config = {
        **json.loads(definition),
        "normalizer": {"type": "Prepend", "prepend": "x"},
    }
    assert_matches_reference_tokenizer(
        CachingEncoder(json.dumps(config)), EDGE_CASE_TEXTS[1:]
    )


def test_heap_based_merging_matches_reference(definition, monkeypatch):
    monkeypatch.setattr(bpe, "MAX_SHORT_WORD", 0)
    texts = [*EDGE_CASE_TEXTS[1:], random_text(1, 300)]
    assert_matches_reference_tokenizer(bpe.RankArrayEncoder(definition), texts)


def test_equal_ranks_merge_left_to_right():
    merges = bpe.MergeTable({"a": 0, "aa": 1}, [["a", "a"]])
    tokens, offsets = merges.apply(np.zeros(5, np.int64), np.array([0, 3, 3, 5]))
    assert (tokens.tolist(), offsets.tolist()) == ([1, 0, 1], [0, 2, 2, 3])


@pytest.mark.parametrize("name", VOCABULARIES)
def test_codec_matches_reference(spark, odd_documents, name):
    codec = bpe.BytePairCodec(spark, resolve_tokenizer_path(name))
    encoded_df = odd_documents.withColumn("ids", codec.encode("text"))
    texts, ids, decoded = zip(
        *encoded_df.select("text", "ids", codec.decode("ids")).collect()
    )
    expected = reference_token_ids(name, texts)
    assert list(map(unpacked, ids)) == expected
    assert [*decoded] == reference_tokenizer(name).decode_batch(
        expected, skip_special_tokens=False
    )


@pytest.mark.parametrize("name", VOCABULARIES)
def test_decode_handles_nulls_unknown_ids_and_invalid_utf8(spark, name):
    ids = [158, 70_000, 300, 2**32 - 1, 127]
    ids_df = spark.createDataFrame(
        [(np.array(ids, "<u4").tobytes(),), (None,)], "ids binary"
    )
    decoded = ids_df.select(
        bpe.BytePairCodec(spark, resolve_tokenizer_path(name)).decode("ids")
    ).collect()
    assert [row[0] for row in decoded] == [reference_tokenizer(name).decode(ids), ""]


def test_rejects_unsupported_model(spark, definition, tmp_path):
    config = json.loads(definition)
    config["model"]["byte_fallback"] = True
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte_fallback"):
        bpe.BytePairCodec(spark, str(tmp_path / "tokenizer.json"))


@pytest.mark.parametrize(
    "name, table_size", [*zip(VOCABULARIES, (4096, 40)), (VOCABULARIES[1], 0)]
)
def test_token_counts_match_reference_for_any_table_size(
    odd_documents, rows, name, table_size
):
    counts_df = token_counts.count_tokens(
        odd_documents, resolve_tokenizer_path(name), table_size
    )
    ids = reference_token_ids(name, [text for _, text in rows])
    expected = [
        (doc_id, len((text or "").encode()), len(doc_tokens))
        for (doc_id, text), doc_tokens in zip(rows, ids)
    ]
    assert Counter(map(tuple, counts_df.collect())) == Counter(expected)


def test_count_lookup_requires_exact_key_match():
    keys = [*map(str, range(3000)), "a", "a\x00", "abcdefghi", "abcdefghijklmno"]
    missing_keys = [
        "3000",
        "a\x00\x00",
        "abcdefghj",
        "abcdefghijklmnop",
        "abcdefghijklmnopq" * 16,
    ]
    table = token_counts.build_count_table(pa.array(keys), np.arange(len(keys)))
    actual = token_counts.lookup_token_counts(table, pa.array(keys + missing_keys))
    assert actual.tolist() == [*range(len(keys)), *[-1] * len(missing_keys)]
