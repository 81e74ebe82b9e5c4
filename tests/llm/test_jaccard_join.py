"""Test the Jaccard similarity join and set index against a brute-force pairwise comparison."""

import random
from collections import Counter

import duckdb
import numpy as np
import pytest

from floorstream.llm import jaccard_join, queries
from floorstream.llm.arrays import lengths_to_offsets
from floorstream.llm.set_index import SetIndex
from tests.llm.support import documents, random_text


def is_similar(a, b, percent):
    return bool(a and b) and 100 * len(a & b) >= percent * (
        len(a) + len(b) - len(a & b)
    )


def reference_join(rows, percent=75, width=5):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    nodes = range(len(rows))
    adjacency = [
        {
            b
            for b in nodes
            if a != b and is_similar(shingle_sets[a], shingle_sets[b], percent)
        }
        for a in nodes
    ]
    results = Counter()
    for node, (doc_id, _) in enumerate(rows):
        visited = frontier = {node}
        while (
            frontier := set().union(*(adjacency[other] for other in frontier)) - visited
        ):
            visited = visited | frontier
        component_id = min({rows[other][0] for other in visited} - {None}, default=None)
        results[
            doc_id, len(shingle_sets[node]), component_id, len(adjacency[node])
        ] += 1
    return results


def apply_random_edits(words, rng, num_edits, make_word):
    """Return a copy of ``words`` with random replacements, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 2)] = [
            make_word() for _ in range(rng.randint(0, 2))
        ]
    return words


def make_near_duplicate_groups(seed):
    """Generate star-shaped, chained and templated near-duplicate groups, some sharing a passage."""
    rng, texts = random.Random(seed), []

    def make_word():
        return f"w{rng.randrange(30)}"

    for group in range(16):
        base = random_text(100 + group, rng.choice([6, 20, 60, 150])).split()
        base += random_text(99, 40).split() if group % 4 == 0 else []
        for _ in range(rng.choice([1, 3, 25])):
            variant = apply_random_edits(base, rng, rng.randint(0, 3), make_word)
            texts.append(" ".join(variant))
            base = variant if group % 2 else base
    for num_words in (12, 80):
        texts += [
            f"{random_text(num_words, num_words)} n{n // 2} {random_text(7, 8)}"
            for n in range(20)
        ]
    rng.shuffle(texts)
    return list(enumerate(texts, 1000))


@pytest.mark.parametrize("percent", [30, 75, 90, 100])
def test_set_index_matches_brute_force(percent):
    rng, sets = random.Random(percent), []
    for _ in range(25):
        base = rng.sample(range(150), rng.randint(1, 60))
        for _ in range(12):
            variant = apply_random_edits(
                base, rng, rng.randint(0, 6), lambda: rng.randrange(170)
            )
            sets.append(set(variant))
    sets = [tokens for tokens in sets if tokens]
    indexed = sets[::2]
    sizes = np.array([len(tokens) for tokens in indexed])
    index = SetIndex(
        sizes,
        np.concatenate(list(map(sorted, indexed))),
        lengths_to_offsets(sizes),
        percent,
    )
    results = index.answers((len(tokens), np.array(sorted(tokens))) for tokens in sets)
    for probe, actual in zip(sets, results, strict=True):
        match_mask = [
            len(other) <= len(probe) and is_similar(probe, other, percent)
            for other in indexed
        ]
        assert actual.tolist() == np.flatnonzero(match_mask).tolist()


def test_edge_case_rows_and_threshold_boundary(spark, rows):
    words = random_text(60, 104).split()
    boundary_rows = [
        (60, " ".join(words)),
        (61, " ".join(words[:79])),
        (62, " ".join(words[26:])),
    ]
    short_rows = [
        (70, "A b\tC"),
        (71, "a B c"),
        (None, "a b c"),
        (72, "a b"),
        (73, "É b"),
        (74, "é b"),
    ]
    corpus = [
        *rows,
        *boundary_rows,
        *short_rows,
        (75, rows[-1][1][1000:]),
        *make_near_duplicate_groups(1),
    ]
    actual = jaccard_join.find_near_duplicates(documents(spark, corpus)).collect()
    assert Counter(map(tuple, actual)) == reference_join(corpus)
    components = {row.doc_id: row.component_id for row in actual}
    assert (components[61], components[62], components[2**62 + 1]) == (60, 62, 75)


@pytest.mark.parametrize("percent, width", [(75, 5), (50, 2)])
def test_groups_that_span_many_tiles(spark, many_tasks, monkeypatch, percent, width):
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 2000)
    corpus = make_near_duplicate_groups(2)
    actual = jaccard_join.find_near_duplicates(
        documents(spark, corpus), percent, width
    ).collect()
    assert Counter(map(tuple, actual)) == reference_join(corpus, percent, width)


def test_linking_large_groups_to_centres_preserves_components(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 2000)
    monkeypatch.setattr(jaccard_join, "CROWD_NODES", 3)
    corpus = make_near_duplicate_groups(3)
    deduplicated = jaccard_join.drop_near_duplicates(documents(spark, corpus)).collect()
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        {row[2] for row in reference_join(corpus)}
    )


def test_keeps_smallest_id_per_component(spark):
    text = random_text(1, 60)
    other_text = random_text(2, 60)
    unique_text = random_text(3, 600)
    expected = [
        (3, f"{text} more"),
        (5, other_text),
        (6, None),
        (7, ""),
        (8, unique_text),
        (None, random_text(4, 9)),
    ]
    duplicates = [
        (5, text),
        (None, text),
        (3, f"{text} more"),
        (9, other_text.upper().swapcase()),
    ]
    deduplicated = jaccard_join.drop_near_duplicates(
        documents(spark, expected + duplicates)
    ).collect()
    assert Counter(map(tuple, deduplicated)) == Counter(expected)


def test_report_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
        expected = conn.execute(queries.NEAR_DUPLICATE_COMPONENTS_SQL).fetchall()
    actual = queries.near_duplicate_components(spark, corpus_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
