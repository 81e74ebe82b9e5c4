"""Test Grace hash deduplication against in-memory and SQL reference implementations."""

import hashlib
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from floorstream.llm import exact_dedup, queries
from tests.llm.support import documents, random_text


def reference_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    results = Counter()
    for content, members in groups.items():
        members.sort(key=lambda member: (*member[:2], member[2] or 0))
        digest = hashlib.sha256(content.encode()).hexdigest()
        for rank, member in enumerate(members):
            results[member[2], members[0][2], len(members), rank == 0, digest] += 1
    return results


def test_edge_case_rows_match_reference(spark, rows):
    whitespace_cases = [
        (90, "a b"),
        (91, "ab"),
        (92, "a\tb"),
        (None, "ab "),
        (93, "a b"),
        (94, "AB"),
    ]
    length_cases = [
        (95, "é é"),
        (96, "é\n é"),
        (2**62, rows[-1][1] + "."),
        (2**61, rows[-1][1]),
    ]
    corpus = [*rows, *whitespace_cases, *length_cases]
    actual = exact_dedup.find_exact_duplicates(documents(spark, corpus)).collect()
    assert Counter(map(tuple, actual)) == reference_groups(corpus)


@pytest.mark.parametrize("table_bytes", [exact_dedup.TABLE_BYTES, 300])
def test_handles_bucket_overflow_and_skewed_group(spark, many_tasks, table_bytes):
    corpus = [
        (n, random_text(0 if n % 3 == 0 else n % 700, 12) + " " * (n % 5))
        for n in range(3000)
    ]
    actual = exact_dedup.find_exact_duplicates(
        documents(spark, corpus, 7), table_bytes
    ).collect()
    assert Counter(map(tuple, actual)) == reference_groups(corpus)


def test_hash_collisions_are_not_treated_as_duplicates():
    table = exact_dedup.ContentHashTable()
    contents = [str(number % 40).encode() for number in range(100)]
    first_ids = [
        table.first_with(7, content, record) for record, content in enumerate(contents)
    ]
    assert first_ids == [number % 40 for number in range(100)]


def test_full_hash_table_still_finds_existing_entries():
    table = exact_dedup.ContentHashTable(max_bytes=1)
    first_ids = [
        table.first_with(0, letter.encode(), n) for n, letter in enumerate("abab")
    ]
    assert first_ids == [0, None, 0, None]


def test_keeps_one_row_per_duplicate_group(spark):
    corpus = [
        (1, "x y"),
        (1, "x y"),
        (1, "z"),
        (2, "z "),
        (None, "w"),
        (None, "xy"),
        (3, None),
    ]
    actual = exact_dedup.drop_exact_duplicates(
        documents(spark, [*corpus, (4, "")])
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        [(1, "x y"), (2, "z "), (None, "w"), (3, None)]
    )


def test_duplicate_groups_match_reference_sql(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.execute(queries.EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    actual = queries.exact_duplicate_groups(spark, corpus_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
