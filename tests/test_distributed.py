"""Check skew-handling operations against plain Python, with low thresholds to cover every code path."""

import operator
from itertools import pairwise, product
from random import Random
from statistics import median_low

import pytest
from pyspark.sql.functions import col, floor, spark_partition_id, struct

from floorstream.distributed import components, lookups, matching, proximity, sequences
from floorstream.distributed.proximity import proximity_join
from tests.support import brute_force
from tests.support.builders import table
from tests.support.comparison import assert_same_rows, group_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with one hot key that has long runs of repeated or null values."""
    rng = Random(0)
    values = [None] * 90 + [3] * 130 + rng.choices([None, 1, 2, 2, 7], k=180)
    rows = [
        {"key": rng.choice(["hot"] * 12 + [*"abz"]), "place": index, "value": value}
        for index, value in enumerate(values)
    ]
    rng.shuffle(rows)
    return table(spark, rows, "key string, place int, value int")


def sorted_groups(df) -> list[list]:
    return list(
        group_rows(sorted(df.collect(), key=lambda row: row.place), "key").values()
    )


def test_scan_aggregates_all_preceding_rows_per_key(skewed):
    expected = []
    for rows in sorted_groups(skewed):
        for count, row in enumerate(rows):
            values = [
                earlier.value for earlier in rows[:count] if earlier.value is not None
            ]
            last = values[-1] if values else None
            expected.append((*row, count, sum(values), max(values, default=None), last))
    scanned_df = sequences.scan(
        skewed,
        ["key"],
        ["place"],
        count=sequences.count_before(),
        total=sequences.sum_before("value"),
        greatest=sequences.max_before("value"),
        last=sequences.last_before(col("value")),
    )
    columns = (*skewed.columns, "count", "total", "greatest", "last")
    assert_same_rows(scanned_df.select(*columns), expected)


def test_single_key_with_constant_timestamp_is_spread_across_partitions(spark):
    df = spark.range(20_000).selectExpr("'hot' AS key", "0 AS time", "id")
    scanned_df = sequences.scan(
        df, ["key"], ["time", "id"], place=sequences.count_before()
    )
    partitions = (
        scanned_df.filter("place = id").groupBy(spark_partition_id()).count().collect()
    )
    sizes = [partition["count"] for partition in partitions]
    assert sum(sizes) == 20_000 and max(sizes) < 10_000


def test_runs_continue_across_partitions(skewed):
    expected = []
    for rows in sorted_groups(skewed):
        for previous, row in pairwise([None, *rows]):
            if previous is None or row.value is None or row.value != previous.value:
                run_id = row.place
            expected.append((row.place, run_id))
    continues_run = col("value") == col("previous.value")
    runs_df = sequences.label_runs(
        skewed, ["key"], ["place"], ["value"], continues_run, col("place")
    )
    assert_same_rows(runs_df.select("place", "run"), expected)


def test_lower_median_is_exact(skewed):
    expected = [
        (rows[0].key, median_low(row.place // 3 for row in rows), len(rows))
        for rows in sorted_groups(skewed)
    ]
    assert_same_rows(
        sequences.lower_median(skewed, ["key"], floor(col("place") / 3)), expected
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("min_hot_rows, limit", [(100, 30), (100, 0), (1_000, 0)])
def test_large_lookup_join_matches_plain_join(
    spark, skewed, monkeypatch, how, min_hot_rows, limit
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", limit)
    monkeypatch.setattr(lookups, "MIN_HOT_ROWS", min_hot_rows)
    lookup_df = spark.range(2, 5).selectExpr("int(id) AS value", "string(id) AS name")
    joined_df = lookups.join_lookup(skewed, lookup_df, ["value"], how)
    assert_same_rows(joined_df, skewed.join(lookup_df, "value", how))


@pytest.mark.parametrize("comparison", [None, operator.ne, operator.lt])
@pytest.mark.parametrize("rows_per_salt", [proximity.ROWS_PER_SALT, 3])
def test_proximity_join_returns_all_pairs_within_tolerance(
    spark, monkeypatch, comparison, rows_per_salt
):
    monkeypatch.setattr(proximity, "ROWS_PER_SALT", rows_per_salt)
    rng = Random(1)
    grid = [step / 4 for step in range(-24, 25)]
    rows = [
        {"n": n, "key": n % 2, "side": n % 3, "x": rng.choice(grid), "y": n % 7 - 3.0}
        for n in range(300)
    ]
    expected = [
        (a["n"], b["n"])
        for a, b in product(rows, repeat=2)
        if a["key"] == b["key"]
        and abs(a["x"] - b["x"]) <= 0.5
        and abs(a["y"] - b["y"]) <= 1
        if comparison is None or comparison(a["side"], b["side"])
    ]
    points_df = table(spark, rows, "n int, key int, side int, x double, y double")
    side_condition = comparison and ("side", comparison)
    pairs_df = proximity_join(
        points_df, points_df, ["key"], {"x": 0.5, "y": 1}, side_condition
    )
    assert_same_rows(pairs_df.select("a.n", "b.n"), expected)


def test_components_span_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(components, "BLOCK_EDGES", 30)
    node_ids = Random(2).sample(range(300), 300)
    chain = list(pairwise(node_ids[:120]))
    star = [(node_ids[120], n) for n in node_ids[120:280]]
    edges_df = table(
        spark,
        ({"a": {"n": a}, "b": {"n": b}} for a, b in chain + star + chain[:9]),
        "a struct<n: bigint>, b struct<n: bigint>",
    )
    nodes_df = spark.range(300).select(struct(col("id").alias("n")).alias("node"))
    groups = group_rows(
        components.with_connected_components(nodes_df, edges_df).collect(), "component"
    ).values()
    labels = {
        row.node.n: min(other.node.n for other in rows)
        for rows in groups
        for row in rows
    }
    assert labels == brute_force.connected_components(range(300), chain + star)


@pytest.mark.parametrize("options_per_task", [matching.OPTIONS_PER_TASK, 4])
def test_greedy_matching_iterates_until_no_candidates_remain(
    spark, monkeypatch, options_per_task
):
    monkeypatch.setattr(matching, "OPTIONS_PER_TASK", options_per_task)
    # Costs increase along this path, so only one edge at a time is cheapest for both endpoints.
    path = [(0, (step + 1) // 2, step // 2, step) for step in range(9)]
    tied = [(1, a, b, 7) for a in (11, 10) for b in (10, 11)]
    candidates = [
        {"group": g, "a": {"n": a}, "b": {"n": b}, "cost": c}
        for g, a, b, c in path + tied
    ]
    schema = "group int, a struct<n: int>, b struct<n: int>, cost int"
    matches_df = matching.match_greedily(table(spark, candidates, schema))
    assert_same_rows(
        matches_df.select("a.n", "b.n"), [(n, n) for n in (*range(5), 10, 11)]
    )
