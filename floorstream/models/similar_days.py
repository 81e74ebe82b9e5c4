"""For each floor and day, find the days on other floors with the most similar hourly traffic.

This is an inverted-file (IVF) search. Each day's 24-hour vector is indexed under its nearest
*pivot*, drawn from a bounded sample of the vectors, and probes the lists of several nearby pivots.
Lists are compared in bounded blocks, so a skewed list produces more tasks rather than larger ones.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    floor,
    get,
    least,
    lit,
    pandas_udf,
    pmod,
    posexplode,
    sequence,
    sqrt,
    transform,
    when,
    xxhash64,
    zip_with,
)

from floorstream.distributed.lookups import top_n_per_key, with_group_aggregates
from floorstream.functions import ColumnOrName
from floorstream.operators.occupancy import hourly_detections
from floorstream.storage.scratch import materialize

NUM_NEIGHBOURS = 5
MAX_PIVOTS = 4_096
NUM_PROBES = 12
BLOCK_ROWS = 2_048

_DAY_KEY = ("floor_id", "frame_day")
_OTHER_DAY_KEY = ("other_floor_id", "other_day")
_PAIRS_SCHEMA = "floor_id string, frame_day date, other_floor_id string, other_day date, similarity double"


def similar_floor_days(frames: DataFrame) -> DataFrame:
    """Find similar days by cosine similarity of hourly detections; see :func:`find_nearest_days`."""
    days = hourly_detections(frames, "floor_id", "frame_day")
    return find_nearest_days(days.where("detections > 0"))


def find_nearest_days(days: DataFrame) -> DataFrame:
    """Find five neighbours on other floors, with similarity above 0, for each ``by_hour`` vector.

    The search is approximate and may miss a true neighbour, but every ``similarity`` is exact, and
    a day gets fewer than five rows only if it has no more candidates.
    """
    vectors = materialize(
        days.withColumn("length", sqrt(_dot("by_hour", "by_hour")))
        .withColumn("unit", transform("by_hour", lambda count: count / col("length")))
        .select(*_DAY_KEY, "unit")
    )
    candidates = (
        _search_inverted_lists(vectors)
        .unionByName(_search_top_vectors_by_hour(vectors))
        .groupBy(*_DAY_KEY, *_OTHER_DAY_KEY)
        .agg(least(F.max("similarity"), lit(1)).alias("similarity"))
    )
    neighbours = top_n_per_key(
        candidates, _DAY_KEY, [desc("similarity"), *_OTHER_DAY_KEY], NUM_NEIGHBOURS
    )
    return neighbours.selectExpr(
        *_DAY_KEY, *_OTHER_DAY_KEY, "place AS neighbour_rank", "similarity"
    )


def _dot(a: str, b: str) -> Column:
    products = zip_with(a, b, lambda left, right: left.cast("double") * right)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _top_candidates_per_key(
    rows: DataFrame, key: str, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep enough top rows per key that the top five remain after excluding any one floor."""
    per_floor = top_n_per_key(rows, [key, "floor_id"], order, NUM_NEIGHBOURS).drop(
        "place"
    )
    return top_n_per_key(per_floor, [key], order, 2 * NUM_NEIGHBOURS).drop("place")


def _search_top_vectors_by_hour(vectors: DataFrame) -> DataFrame:
    """Compare each vector with the top-weighted vectors of its non-zero hours, at most 240 in total.

    Any vector that shares a non-zero hour is a candidate, so this guarantees enough candidates.
    """
    hourly_weights = vectors.select(
        "*", posexplode("unit").alias("hour", "weight")
    ).where("weight > 0")
    top_vectors = _top_candidates_per_key(
        hourly_weights, "hour", [desc("weight"), *_DAY_KEY]
    ).selectExpr(
        "hour", "floor_id AS other_floor_id", "frame_day AS other_day", "unit AS other"
    )
    return (
        hourly_weights.join(broadcast(top_vectors), "hour")
        .where("floor_id != other_floor_id")
        .select(*_DAY_KEY, *_OTHER_DAY_KEY, _dot("unit", "other").alias("similarity"))
    )


def _search_inverted_lists(vectors: DataFrame) -> DataFrame:
    num_pivots = min(math.isqrt(vectors.count()), MAX_PIVOTS)
    sample = (
        vectors.select("unit").distinct().orderBy(xxhash64("unit")).take(num_pivots)
    )
    pivots = np.array([row.unit for row in sample])

    @pandas_udf("array<int>")
    def find_nearest_pivots(unit_vectors: pd.Series) -> pd.Series:
        batches = np.array_split(
            np.stack(unit_vectors), math.ceil(len(unit_vectors) / BLOCK_ROWS)
        )
        ranked = (np.argsort(-(batch @ pivots.T), kind="stable") for batch in batches)
        return pd.Series(
            [nearest for batch in ranked for nearest in batch[:, :NUM_PROBES].tolist()]
        )

    with_pivots = materialize(vectors.withColumn("pivots", find_nearest_pivots("unit")))
    # Identical vectors are interchangeable as neighbours, so only a few of each need indexing.
    indexed = _top_candidates_per_key(with_pivots, "unit", _DAY_KEY).withColumn(
        "list", get("pivots", 0)
    )
    queries = with_pivots.withColumn("list", explode("pivots"))
    entries = indexed.withColumn("asks", lit(False)).union(
        queries.withColumn("asks", lit(True))
    )
    side_filters = {"asking_block": col("asks"), "filed_block": ~col("asks")}
    last_blocks = (
        floor(count_if(is_own_side) / BLOCK_ROWS).alias(f"last_{block}")
        for block, is_own_side in side_filters.items()
    )
    blocks = with_group_aggregates(entries.drop("pivots"), ["list"], *last_blocks)
    # Hash each row to one block of its own side and replicate it to every block of the other side.
    for block, is_own_side in side_filters.items():
        last_id = col(f"last_{block}")
        own_id = array(pmod(xxhash64(*_DAY_KEY), last_id + 1))
        all_ids = sequence(lit(0), last_id)
        blocks = blocks.withColumn(
            block, explode(when(is_own_side, own_id).otherwise(all_ids))
        )
    return blocks.groupBy("list", *side_filters).applyInPandas(
        _top_similar_pairs, _PAIRS_SCHEMA
    )


def _top_similar_pairs(block: pd.DataFrame) -> pd.DataFrame:
    queries = block[block["asks"]]
    indexed = block[~block["asks"]].sort_values(list(_DAY_KEY))
    if queries.empty or indexed.empty:
        return pd.DataFrame()
    similarities = np.stack(queries["unit"]) @ np.stack(indexed["unit"]).T
    floor_codes = pd.Series(block["floor_id"].factorize()[0], block.index)
    similarities[
        floor_codes[queries.index].to_numpy()[:, None]
        == floor_codes[indexed.index].to_numpy()
    ] = 0
    top_indices = np.argsort(-similarities, axis=1, kind="stable")[:, :NUM_NEIGHBOURS]
    rows = np.indices(top_indices.shape)[0].ravel()
    columns = top_indices.ravel()
    pairs = pd.DataFrame(
        {
            "floor_id": queries["floor_id"].to_numpy()[rows],
            "frame_day": queries["frame_day"].to_numpy()[rows],
            "other_floor_id": indexed["floor_id"].to_numpy()[columns],
            "other_day": indexed["frame_day"].to_numpy()[columns],
            "similarity": similarities[rows, columns],
        }
    )
    return pairs[pairs["similarity"] > 0]
