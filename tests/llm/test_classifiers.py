"""Test the language and toxicity classifiers against reference calculations and held-out data."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col

from floorstream.llm import language, queries, toxicity
from tests.llm.support import documents, random_text

# Made-up placeholders for real insults.
INSULTS = ["blargh", "snurk", "gribble"]


def reference_ngrams(text):
    padded = [f" {word} " for word in text.lower().split()]
    ngrams = (
        w[i : i + n] for w in padded for n in range(1, 5) for i in range(len(w) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def make_labelled_df(spark, examples):
    return spark.createDataFrame(examples, "lang string, text string")


def test_scores_match_naive_bayes_on_unhashed_ngrams(spark):
    examples = [
        ("x", "abba cab"),
        ("x", "Bab"),
        ("y", "ñaña cab"),
        (None, "ab"),
        ("y", None),
    ]
    model = language.train_language_model(
        make_labelled_df(spark, [*examples, ("x", "Bab")])
    )
    joint = {}
    for lang, texts, num_examples in [("x", "abba cab bab", 3), ("y", "ñaña cab", 2)]:
        counts = reference_ngrams(texts)
        likelihoods = [
            (counts[g] + 0.1) / (counts.total() + 0.1 * 2**18)
            for g in reference_ngrams("ñab")
        ]
        joint[lang] = num_examples * math.prod(likelihoods) ** (1 / 4)
    actual = language.identify_languages(
        documents(spark, [(1, "12 Ñab!")]), model
    ).first()
    assert actual.lang_pred == max(joint, key=joint.get)
    assert actual.score == pytest.approx(
        max(joint.values()) / sum(joint.values()), abs=1e-5
    )


def test_ngrams_are_counted_across_windows():
    texts = [random_text(1, 20_000), "", random_text(2, 50)]
    totals = np.zeros(3, np.int64)
    for row_indices, _, counts in language.ngram_counts(pa.array(texts), 1000):
        np.add.at(totals, row_indices, counts)
    assert totals.tolist() == [reference_ngrams(text).total() for text in texts]


def test_handles_edge_case_rows_and_tied_languages(spark, odd_documents, rows):
    model = language.train_language_model(
        make_labelled_df(spark, [("b", "same"), ("a", "same")])
    )
    has_letter = [any(map(str.isalpha, text or "")) for _, text in rows]
    predictions = [
        ("a", 0.5) if is_identifiable else ("und", 0) for is_identifiable in has_letter
    ]
    expected = [
        (doc_id, *prediction) for (doc_id, _), prediction in zip(rows, predictions)
    ]
    actual = language.identify_languages(odd_documents, model).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)
    assert language.keep_languages(odd_documents, model).isEmpty()
    assert language.keep_languages(odd_documents, model, ["b"], 0.5).isEmpty()
    assert language.keep_languages(odd_documents, model, ["a"], 0.5).count() == sum(
        has_letter
    )


def test_language_is_undetermined_without_labelled_examples(spark):
    model = language.train_language_model(make_labelled_df(spark, [(None, "text")]))
    corpus = documents(spark, [(1, "text"), (2, "42")])
    actual = language.identify_languages(corpus, model).collect()
    assert {row.lang_pred for row in actual} == {"und"}
    assert [row.doc_id for row in language.keep_languages(corpus, model).collect()] == [
        1
    ]


def test_learns_rare_language_among_many_classes(spark):
    alphabets = {
        f"l{n}": [chr(0x4E00 + 3 * n + k) for k in range(3)] for n in range(300)
    }
    examples = [
        (lang, random_text(0, 30, letters)) for lang, letters in alphabets.items()
    ]
    examples += [("l0", random_text(n, 30, alphabets["l0"])) for n in range(500)]
    model = language.train_language_model(
        make_labelled_df(spark, examples), examples_per_language=50
    )
    corpus = documents(spark, [(1, random_text(9, 20, alphabets["l299"]))], 1)
    assert language.identify_languages(corpus, model).first().lang_pred == "l299"


def test_duplicate_examples_do_not_skew_language_model(spark):
    examples = [("x", "aaa aaa aaa")] * 20_000 + [("x", "bcd bcd"), ("y", "bdc efg")]
    model = language.train_language_model(
        make_labelled_df(spark, examples), 10, buckets=1024
    )
    assert (
        language.identify_languages(documents(spark, [(1, "bcd")]), model).first()[1]
        == "x"
    )


def test_language_accuracy_on_held_out_documents(spark, corpus_dir):
    predictions = queries.predicted_languages(spark, corpus_dir).filter("held_out")
    joined = predictions.join(queries.read_documents(spark, corpus_dir), "doc_id")
    assert (
        joined.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0] > 0.98
    )


def reference_maximal_segments(scores, offset=0):
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = [
        (a, b) for b in range(len(scores) + 1) for a in range(b) if sum(scores[a:b]) > 0
    ]
    if not spans:
        return []
    a, b = max(spans, key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]))
    best = (offset + a, offset + b - 1, sum(scores[a:b]))
    left_segments = reference_maximal_segments(scores[:a], offset)
    return [*left_segments, best, *reference_maximal_segments(scores[b:], offset + b)]


@settings(max_examples=300, deadline=None, database=None)
@given(scores=st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_reference(scores):
    actual = list(zip(*toxicity.maximal_segments(np.array(scores, float))))
    assert actual == reference_maximal_segments(scores)


def test_extreme_value_p_values_are_calibrated_on_noise():
    noise = np.random.default_rng(0).normal(-1, 1.5, (400, 300))
    scores = [toxicity.maximal_segments(sample)[2] for sample in noise]
    tail_scores = np.concatenate([s[s >= 2.5] for s in scores[:200]])
    distribution = toxicity.ExtremeValueLaw.fit(tail_scores, 200 * 300)
    p_values = np.exp(
        -distribution.surprise(np.array([s.max() for s in scores[200:]]), 300)
    )
    assert np.quantile(p_values, [0.1, 0.5]) == pytest.approx([0.1, 0.5], abs=0.1)


def make_toxic_text(seed, num_words):
    words = random_text(seed, num_words).split()
    rng = random.Random(seed)
    for _ in range(3):
        words.insert(rng.randrange(num_words), rng.choice(INSULTS))
    return " ".join(words)


def train_model(spark, corpus, labels):
    labels_df = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    return toxicity.train_toxicity_model(documents(spark, corpus), labels_df)


@pytest.fixture(scope="module")
def model(spark):
    corpus = [
        (n, make_toxic_text(n, 80) if n % 8 == 0 else random_text(n, 80))
        for n in range(400)
    ]
    labels = [(n, int(n % 8 == 0)) for n in range(402)]
    edge_case_labels = [(None, 1), (1, None), (8, 0), (8, 1)]
    return train_model(
        spark, [*corpus, (400, None), (None, "x")], labels + edge_case_labels
    )


def test_finds_all_toxic_passages_in_long_text(spark, model, rows):
    first = "Snurk, né gribble blargh snurk"
    second = "blargh BLARGH gribble-snurk gribble"
    text = f"😀 {random_text(1, 900)} {first} {rows[-1][1]} {second}."
    actual = toxicity.score_toxicity(documents(spark, [(1, text)]), model).first()
    assert [text[passage.start : passage.end] for passage in actual.passages] == [
        first,
        second,
    ]
    assert actual.score > 0.9


def test_keeps_clean_and_edge_case_texts(odd_documents, rows, model):
    scored = toxicity.score_toxicity(odd_documents, model).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(0 <= row.score < 0.3 and not row.passages for row in scored)
    assert toxicity.drop_toxic(odd_documents, model).count() == len(rows)


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 1), (2, 1)]])
def test_drops_nothing_unless_trained_on_both_classes(spark, labels):
    corpus = [(1, make_toxic_text(1, 20)), (2, random_text(2, 20))]
    model = train_model(spark, corpus, labels)
    assert toxicity.drop_toxic(documents(spark, corpus), model).count() == 2


def test_drops_unseen_texts_with_known_insults(spark, model):
    corpus = [
        (n, make_toxic_text(n, 150) if n % 2 else random_text(n, 150))
        for n in range(1000, 1400)
    ]
    clean_rows = toxicity.drop_toxic(documents(spark, corpus), model).collect()
    assert sorted(row.doc_id for row in clean_rows) == list(range(1000, 1400, 2))


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, recordings
):
    """Insults in the rarer languages occur only a few times each in the 300 toxic examples."""
    dataset_dir = str(recordings / "sf0.1")
    predictions = queries.toxicity_scores(spark, dataset_dir).filter("held_out")
    joined = predictions.join(
        spark.read.parquet(f"{dataset_dir}/labels.parquet"), "doc_id"
    )
    positive_rates = dict(joined.groupBy("toxic").agg(avg("predicted")).collect())
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01
