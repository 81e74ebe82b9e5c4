"""Tests for the corpus pipeline and the input contract shared by all operators and stages."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from floorstream.llm import imatch, queries
from floorstream.storage.scratch import shared_folder
from tests.llm.support import EDGE_CASE_TEXTS, random_text

CONFLICTING_COLUMNS = "score found key row place ids size set text_hash record chunk piece terms _slice a.b"
REPORTS = [
    queries.stored_token_stream,
    queries.packed_pieces,
    queries.byte_pair_round_trip,
    queries.texts_without_repeated_lines,
    queries.exact_duplicate_groups,
    queries.toxicity_scores,
    queries.near_duplicate_components,
    queries.document_token_counts,
    queries.predicted_languages,
]
CLEAN_IDS = range(1, 200)


def fingerprints(spark, folder):
    return imatch.fingerprint_documents(queries.read_documents(spark, folder))


def write_corpus(spark, folder, rows, labels):
    docs_df = spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string"
    )
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS.split()}
    docs_df.withColumns(extra_columns).coalesce(2).write.parquet(
        f"{folder}/documents.parquet"
    )
    labels_df = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    labels_df.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty"), [], [])


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    rows = [
        (n % 9 or None, text, ["xx", None][n % 2], None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return write_corpus(
        spark, tmp_path_factory.mktemp("odd"), rows, [(4, 1), (5, 0), (None, None)]
    )


@pytest.fixture(scope="module")
def planted_corpus(spark, tmp_path_factory):
    """Write clean documents plus documents to drop, using one block of 1000 IDs per stage."""
    texts = {n: random_text(n, 400_000 if n == 9 else 80) for n in CLEAN_IDS}
    texts |= {1000: None, 1001: "", 1002: "12 + 34"}
    # The toxic terms are synthetic.
    texts |= {
        n: f"{random_text(n, 40)} snurk blargh {random_text(-n, 40)} snurk"
        for n in range(2000, 2030)
    }
    texts |= {3000: texts[1], 3001: texts[2].replace(" ", "\n"), 3002: texts[9]}
    texts |= {4000: f"{texts[3]} and more", 4001: texts[4][5:], None: f"{texts[5]} x"}
    rows = [
        (doc_id, text, None if doc_id == 6 else "xx", None)
        for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, int(doc_id >= 2000))
        for doc_id in [*CLEAN_IDS[10:], *range(2000, 2025)]
    ]
    return write_corpus(
        spark, tmp_path_factory.mktemp("planted"), [*rows, rows[6]], labels
    )


@pytest.mark.parametrize(
    "report", [*REPORTS, fingerprints], ids=lambda report: report.__name__
)
def test_handles_empty_tables_and_conflicting_columns(
    spark, odd_corpus, empty_corpus, report
):
    populated_df = report(spark, odd_corpus)
    empty_df = report(spark, empty_corpus)
    assert empty_df.dtypes == populated_df.dtypes
    assert empty_df.collect() == []
    rows = populated_df.collect()
    assert len(rows) == len(EDGE_CASE_TEXTS)
    assert not any("extra" in tuple(row) for row in rows)


def test_each_stage_drops_expected_documents(spark, planted_corpus, tmp_path):
    docs_df = original_df = queries.read_documents(spark, planted_corpus)
    expected_drops = [
        range(1000, 1003),
        range(2000, 2030),
        [7, 3000, 3001, 3002],
        [4000, 4001, None],
    ]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, expected_drops):
        stage(spark, docs_df, planted_corpus).write.parquet(str(tmp_path / name))
        before, docs_df = Counter(docs_df.collect()), spark.read.parquet(
            str(tmp_path / name)
        )
        after = Counter(docs_df.collect())
        assert docs_df.dtypes == original_df.dtypes
        assert after <= before
        assert Counter(row.doc_id for row in (before - after).elements()) == Counter(
            dropped_ids
        )


def test_drops_texts_in_unknown_languages(spark, tmp_path):
    rows = [(n, random_text(n, 80), "xx", None) for n in CLEAN_IDS] + [
        (500, random_text(500, 2), None, None)
    ]
    # The gibberish and foreign words are synthetic.
    unknown_texts = [
        random_text(1, 80, list("abcdefghijklmnopqrstuvwxyz")),
        random_text(2, 20, ["да", "ми", "ро"]),
    ]
    rows += [
        (doc_id, text, None, None) for doc_id, text in enumerate(unknown_texts, 1000)
    ]
    folder = write_corpus(spark, tmp_path, rows, [])
    filtered_df = corpus_pipeline.filter_languages(
        spark, queries.read_documents(spark, folder), folder
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [*CLEAN_IDS, 500]


def test_run_packs_exactly_the_clean_documents(spark, planted_corpus):
    pieces_df = corpus_pipeline.run(spark, planted_corpus).filter("piece = 0")
    assert sorted(row.doc_id for row in pieces_df.collect()) == list(CLEAN_IDS)


def test_run_retains_only_current_stage_input(spark, odd_corpus, monkeypatch):
    table_counts = []

    def count_tables(spark, docs_df, _):
        table_counts.append(len(list(Path(shared_folder(spark)).glob("corpus-*/*"))))
        return docs_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("count", count_tables)] * 5)
    result_df = count_tables(spark, corpus_pipeline.run(spark, odd_corpus), odd_corpus)
    assert table_counts == [0, 1, 1, 1, 1, 0]
    assert (
        result_df.count()
        == queries.read_documents(spark, odd_corpus).count()
        == len(EDGE_CASE_TEXTS)
    )


def test_run_handles_empty_corpus(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
