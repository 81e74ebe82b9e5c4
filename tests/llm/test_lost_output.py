"""Test that results are unchanged when tasks are retried after losing shuffle output."""

from collections import Counter

import pytest

from floorstream.llm import imatch, jaccard_join, queries
from tests.support.failures import losing_shuffle_output


def fingerprints(spark, folder):
    fingerprints_df = imatch.fingerprint_documents(
        queries.read_documents(spark, folder)
    )
    return fingerprints_df.select("doc_id", imatch.format_fingerprint("fingerprint"))


def without_near_copies(spark, folder):
    return jaccard_join.drop_near_duplicates(queries.read_documents(spark, folder))


JOBS = [
    queries.stored_token_stream,
    queries.texts_without_repeated_lines,
    queries.exact_duplicate_groups,
    queries.near_duplicate_components,
    queries.document_token_counts,
    queries.predicted_languages,
    fingerprints,
    without_near_copies,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_results_unchanged_after_shuffle_output_loss(
    spark, many_tasks, corpus_dir, job
):
    expected = Counter(job(spark, corpus_dir).collect())
    with losing_shuffle_output(spark) as affected_shuffle_ids:
        actual = Counter(job(spark, corpus_dir).collect())
    assert affected_shuffle_ids
    assert actual == expected
