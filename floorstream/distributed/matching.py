"""Greedy bipartite matching: repeatedly select the lowest-cost pair of unmatched endpoints."""

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by, struct

from floorstream.distributed.lookups import join_lookup
from floorstream.storage.scratch import materialize, materialize_iteration

OPTIONS_PER_TASK = 500_000


def match_greedily(options: DataFrame) -> DataFrame:
    """Select matches from candidates with a ``group``, endpoints ``a`` and ``b``, and a ``cost``.

    Each endpoint is a numeric struct that occurs in only one group; ties go to smaller endpoints.
    A small group is matched in one task. A large group is reduced until it is small by selecting
    all mutual best pairs in each iteration, which produces the same matching.
    """
    options = materialize(options.select("group", "a", "b", "cost"))
    matches = []
    while True:
        large_groups = (
            options.groupBy("group").count().where(col("count") > OPTIONS_PER_TASK)
        )
        if large_groups.isEmpty():
            return reduce(DataFrame.union, matches, _match_sequentially(options))
        with_size = join_lookup(options, large_groups, ["group"], "left")
        options = with_size.where("count IS NOT NULL").drop("count")
        best_pairs = materialize(_find_mutual_best_pairs(options))
        matches += [_match_sequentially(with_size.where("count IS NULL")), best_pairs]
        remaining = options.join(best_pairs, "a", "left_anti").join(
            best_pairs, "b", "left_anti"
        )
        options = materialize_iteration(remaining)


def _find_mutual_best_pairs(options: DataFrame) -> DataFrame:
    forward = options.groupBy("a").agg(min_by("b", struct("cost", "b")).alias("b"))
    backward = options.groupBy("b").agg(min_by("a", struct("cost", "a")).alias("a"))
    return forward.join(backward, ["a", "b"], "left_semi")


def _match_sequentially(options: DataFrame) -> DataFrame:
    return options.groupBy("group").applyInPandas(
        _select_lowest_cost_pairs, options.select("a", "b").schema
    )


def _select_lowest_cost_pairs(options: pd.DataFrame) -> pd.DataFrame:
    a, b = ([tuple(endpoint.values()) for endpoint in options[side]] for side in "ab")
    matched_a = set()
    matched_b = set()
    selected_indices = []
    for _, left, right, index in sorted(
        zip(options["cost"], a, b, options.index, strict=True)
    ):
        if left not in matched_a and right not in matched_b:
            matched_a.add(left)
            matched_b.add(right)
            selected_indices.append(index)
    return options.loc[selected_indices, ["a", "b"]]
