"""Tests for I-Match fingerprints."""

import math
from collections import Counter

from pyspark.sql.functions import lit

from floorstream.llm import imatch
from tests.llm.support import documents, random_text


def compute_fingerprints(docs_df, lexicon):
    return dict(imatch.fingerprint_documents(docs_df, lexicon).collect())


def test_lexicon_contains_only_terms_in_idf_range(spark):
    corpus = [(n, random_text(n, 60)) for n in range(100)]
    doc_freq = Counter(term for _, text in corpus for term in set(text.split()))
    expected = {term for term, count in doc_freq.items() if 2 <= count <= 10}
    lexicon = imatch.build_lexicon(
        documents(spark, corpus), math.log(9.9), math.log(50.1)
    )
    assert lexicon.count() == len(expected)

    base_terms = sorted(expected)[:20]
    probes = [
        " ".join(base_terms),
        *(" ".join([*base_terms, term]) for term in sorted(doc_freq)),
    ]
    actual = compute_fingerprints(documents(spark, list(enumerate(probes))), lexicon)
    detected_terms = {
        term
        for n, term in enumerate(sorted(doc_freq), 1)
        if actual[n][0] != actual[0][0]
    }
    assert detected_terms == expected - set(base_terms)


def test_duplicates_do_not_change_lexicon(spark):
    corpus = [(n, random_text(n, 60)) for n in range(100)]
    duplicates = [(100 + n, corpus[0][1]) for n in range(50)]
    expected_df, actual_df = (
        imatch.build_lexicon(documents(spark, r)) for r in (corpus, corpus + duplicates)
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_similarity_decreases_with_edit_size(spark):
    words = [f"term{i}" for i in range(400)]
    texts = [
        " ".join(words),
        ", ".join(word.upper() for word in words[::-1] * 2),
        " ".join(words[1:]),
        " ".join(words[100:]),
        " ".join(f"other{i}" for i in range(400)),
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    fingerprints_df = imatch.fingerprint_documents(
        docs_df, imatch.build_lexicon(docs_df, 0)
    )
    original = lit(fingerprints_df.filter("doc_id = 0").first().fingerprint)
    similarity_df = fingerprints_df.orderBy("doc_id").select(
        imatch.fingerprint_similarity("fingerprint", original)
    )
    identical, reordered, small_edit, large_edit, unrelated = (
        row[0] for row in similarity_df.collect()
    )
    assert identical == reordered == 1 > small_edit > large_edit > unrelated == 0


def test_short_and_empty_texts(spark):
    docs_df = documents(spark, [(0, None), (1, ""), (2, "?!"), (3, "one"), (4, "two")])
    actual = compute_fingerprints(docs_df, imatch.build_lexicon(docs_df))
    assert actual[0] == actual[1] == actual[2] == [None] * imatch.NUM_SIGNATURES
    assert None is not actual[3][0] != actual[4][0]
    null_signatures = lit(actual[0]).cast("array<bigint>")
    assert (
        spark.range(1)
        .select(imatch.fingerprint_similarity(null_signatures, null_signatures))
        .first()[0]
        == 1
    )


def test_long_text_is_not_truncated(spark, rows):
    docs_df = documents(
        spark, [(0, rows[-1][1]), (1, rows[-1][1]), (2, rows[-1][1] + " finis")]
    )
    actual = compute_fingerprints(docs_df, imatch.build_lexicon(docs_df, 0))
    assert actual[0] == actual[1] != actual[2]


def test_large_lexicon_fallback_matches_broadcast(odd_documents, rows, monkeypatch):
    def collect_fingerprints():
        fingerprints_df = imatch.fingerprint_documents(odd_documents, lexicon)
        return Counter(
            fingerprints_df.select(
                "doc_id", imatch.format_fingerprint("fingerprint")
            ).collect()
        )

    lexicon = imatch.build_lexicon(odd_documents, math.log(4), math.log(20))
    broadcast_result = collect_fingerprints()
    monkeypatch.setattr(imatch, "MAX_BROADCAST_TERMS", 0)
    assert collect_fingerprints() == broadcast_result
    assert broadcast_result.total() == len(rows)
