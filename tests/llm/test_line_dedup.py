"""Test line-level deduplication against a sequential reference implementation."""

import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import length

from floorstream.llm import line_dedup
from floorstream.llm.line_dedup import remove_repeated_chunks
from tests.llm.support import documents, random_text

SPARK_HASH_SEED = 42


def to_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def reference_chunks(text, min_lines):
    lines = text.split("\n")
    non_blank_indices = [i for i, line in enumerate(lines) if line.strip(" \t\r\v\f")]
    spans = zip(non_blank_indices, non_blank_indices[min_lines - 1 :])
    return [(first, tuple(lines[first : last + 1])) for first, last in spans]


def reference_dedup(rows, min_lines=2, keep_first=True):
    def sort_key(row):
        text_hash = to_int64(xxhash.xxh64_intdigest(row[1].encode(), SPARK_HASH_SEED))
        return row[0] is not None, row[0] or 0, text_hash

    rows = [(doc_id, text or "") for doc_id, text in rows]
    chunks_by_row = {
        row: reference_chunks(row[1], min_lines) for row in sorted(rows, key=sort_key)
    }
    counts = Counter(c for row_chunks in chunks_by_row.values() for _, c in row_chunks)
    seen = set()
    results = {}
    for (doc_id, text), chunks in chunks_by_row.items():
        removed = set()
        for first, chunk in chunks:
            if chunk in seen or not keep_first and counts[chunk] > 1:
                removed.update(range(first, first + len(chunk)))
            seen.add(chunk)
        kept_lines = [
            line for i, line in enumerate(text.split("\n")) if i not in removed
        ]
        n_lines = text.count("\n") + 1
        results[doc_id, text] = (
            doc_id,
            "\n".join(kept_lines),
            n_lines,
            n_lines - len(kept_lines),
        )
    return Counter(results[row] for row in rows)


def random_lines(seed, count):
    return [random_text(1000 * seed + i, 6) for i in range(count)]


@pytest.mark.parametrize("options", [{}, {"keep_first": False}, {"min_lines": 3}])
def test_matches_reference_implementation(spark, rows, options):
    rng = random.Random(0)
    passages = [random_lines(seed, 9) for seed in range(5)] + [["", " ", ""]]
    mixed_rows = [
        (
            100 + n,
            "\n".join(
                random_lines(50 + n, n % 4) + sum(rng.choices(passages, k=3), [])
            ),
        )
        for n in range(30)
    ]
    corpus = [
        *rows,
        *mixed_rows,
        mixed_rows[0],
        (None, mixed_rows[5][1]),
        (101, mixed_rows[9][1]),
    ]
    cleaned = remove_repeated_chunks(documents(spark, corpus), **options).collect()
    assert sum(row.removed_lines for row in cleaned) > 100
    assert Counter(map(tuple, cleaned)) == reference_dedup(corpus, **options)


def test_detects_repeated_passage_at_any_line_offset(spark):
    corpus = [
        (
            n,
            "\n".join(
                random_lines(10 + n, n) + random_lines(1, 60) + random_lines(20 + n, 2)
            ),
        )
        for n in range(6)
    ]
    first, *rest = (
        remove_repeated_chunks(documents(spark, corpus)).orderBy("doc_id").collect()
    )
    assert first.text == corpus[0][1]
    for row in rest:
        assert row.removed_lines == 60
        assert set(random_lines(10 + row.doc_id, row.doc_id)) <= set(
            row.text.split("\n")
        )


def test_removes_short_repeated_passages_and_keeps_surrounding_lines(spark):
    corpus, expected = [], {}
    for doc_id in range(90):
        size, copy_index = 2 + doc_id // 10, doc_id % 10
        prefix = random_lines(100 + doc_id, doc_id % 4)
        suffix = random_lines(200 + doc_id, doc_id % 3)
        corpus.append((doc_id, "\n".join(prefix + random_lines(size, size) + suffix)))
        expected[doc_id] = "\n".join(prefix + suffix) if copy_index else corpus[-1][1]
    cleaned_df = remove_repeated_chunks(documents(spark, corpus))
    assert dict(cleaned_df.select("doc_id", "text").collect()) == expected


def test_removes_all_lines_from_duplicate_documents(spark):
    texts = [
        sep.join(random_lines(n, 2 + n % 5))
        for n, sep in enumerate(["\n", "\n\n"] * 10)
    ]
    docs_df = documents(spark, list(enumerate(texts * 3)))
    cleaned = remove_repeated_chunks(docs_df).orderBy("doc_id").collect()
    assert [row.text for row in cleaned] == texts + [""] * 40


def test_hash_collisions_do_not_remove_lines(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_chunk_hash", length)
    docs_df = documents(spark, [(1, "a\nb"), (2, "c\nd"), (3, "e\na\nb")])
    cleaned_df = remove_repeated_chunks(docs_df).select("doc_id", "text")
    assert dict(cleaned_df.collect()) == {1: "a\nb", 2: "c\nd", 3: "e"}


def test_long_document_is_processed_in_linear_time(spark):
    corpus = [(1, "\n".join(f"line {number % 70_000}" for number in range(200_000)))]
    cleaned = remove_repeated_chunks(documents(spark, corpus)).collect()
    assert Counter(map(tuple, cleaned)) == reference_dedup(corpus)


def test_plan_has_no_python_udfs(odd_documents, capsys):
    remove_repeated_chunks(odd_documents).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas"))
