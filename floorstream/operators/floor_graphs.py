"""Graph algorithms on a floor's grid cells: connected regions, shortest paths and traffic PageRank."""

import heapq
import math
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    hypot,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from floorstream.distributed.components import with_connected_components
from floorstream.distributed.lookups import join_lookup, with_group_aggregates
from floorstream.functions import is_true, struct_of
from floorstream.functions.times import floor_div
from floorstream.operators.heatmaps import CELL_KEY, explode_offsets
from floorstream.operators.tracks import MOVE_KEY
from floorstream.storage.scratch import materialize, materialize_iteration

# Tile side length in cells. One task searches at most TILE_SIDE**2 cells.
TILE_SIDE = 512
# Floors with more distinct moves than this are ranked with distributed joins instead of in one task.
MOVES_PER_TASK = 1_000_000

_STEP_COSTS = {
    step: math.hypot(*step) for step in product((-1, 0, 1), repeat=2) if any(step)
}
_TILE_KEY = ["floor_id", "tile_x", "tile_y"]
_PAGERANK_SCHEMA = "floor_id string, cell_x long, cell_y long, moves_in long, moves_out long, score double"


def hot_regions(cells: DataFrame, factor: int = 2) -> DataFrame:
    """Group cells with at least ``factor`` times their floor's mean point count into regions.

    Hot cells that share a side or corner are connected. A region is identified by its smallest cell key.
    """
    hot_cells = (
        with_group_aggregates(cells, ["floor_id"], avg("points").alias("mean"))
        .where(col("points") >= factor * col("mean"))
        .select(*CELL_KEY, "points", struct(*CELL_KEY).alias("node"))
    )
    forward_offsets = [step for step in _STEP_COSTS if step > (0, 0)]
    neighbours = explode_offsets(
        hot_cells.withColumnRenamed("node", "a"), forward_offsets
    )
    edges = neighbours.join(hot_cells.withColumnRenamed("node", "b"), list(CELL_KEY))
    regions = with_group_aggregates(
        with_connected_components(hot_cells, edges),
        ["component"],
        F.min(struct_of(region_x="cell_x", region_y="cell_y")).alias("name"),
        count("*").alias("region_cells"),
        F.sum("points").alias("region_points"),
    )
    return regions.select(
        *CELL_KEY, "points", "name.*", "region_cells", "region_points"
    )


def walking_distances(cells: DataFrame) -> DataFrame:
    """Compute shortest-path distances over occupied cells from each floor's busiest cell.

    Unreachable cells get a null distance. Dijkstra's algorithm runs within tiles of bounded size,
    and improved distances propagate between tiles until convergence. A floor with no more cells
    than a tile is processed as a single tile.
    """
    busiest_first = struct(-col("points"), "cell_x", "cell_y")
    hub = min_by(struct_of(hub_x="cell_x", hub_y="cell_y"), busiest_first).alias("hub")
    tile_columns = {
        f"tile_{axis}": when(col("is_tiled"), floor_div(col(f"cell_{axis}"), TILE_SIDE))
        for axis in "xy"
    }
    is_hub = (col("cell_x") == col("hub_x")) & (col("cell_y") == col("hub_y"))
    state = (
        with_group_aggregates(
            cells, ["floor_id"], hub, (count("*") > TILE_SIDE**2).alias("is_tiled")
        )
        .select(*CELL_KEY, "hub.*", "is_tiled")
        .withColumns(
            {**tile_columns, "is_improved": is_hub, "distance": when(is_hub, 0.0)}
        )
        .fillna(0, list(tile_columns))
    )
    while True:
        state = _relax_cross_tile_edges(materialize_iteration(_search_tiles(state)))
        if state.where("is_improved").isEmpty():
            return state.select(*CELL_KEY, "hub_x", "hub_y", "distance")


def compute_pagerank(
    moves: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute PageRank for each floor's cells, using move counts as edge weights.

    Dangling cells (no outgoing moves) distribute their score across the whole floor. Graph sizes are
    checked first so that a small graph can be ranked in one task, avoiding a shuffle per iteration.
    """
    is_large = (count("*") > MOVES_PER_TASK).alias("is_large")
    flagged_moves = with_group_aggregates(
        moves.select(*MOVE_KEY, "moves"), ["floor_id"], is_large
    )
    small_floors = flagged_moves.where("NOT is_large").groupBy("floor_id")
    large_floors = flagged_moves.where("is_large")
    ranks = small_floors.applyInPandas(
        lambda floor: _pagerank_local(floor, damping, iterations), _PAGERANK_SCHEMA
    )
    if large_floors.isEmpty():
        return ranks
    return ranks.unionByName(_pagerank_distributed(large_floors, damping, iterations))


def _search_tiles(state: DataFrame) -> DataFrame:
    """Run Dijkstra's algorithm on tiles with an improved distance, leaving other tiles unchanged."""
    active_tile_keys = state.where("is_improved").select(*_TILE_KEY).distinct()
    active_tiles = state.join(active_tile_keys, _TILE_KEY, "left_semi").groupBy(
        *_TILE_KEY
    )
    updated = active_tiles.applyInPandas(_search_tile, state.schema.toNullable())
    return updated.unionByName(state.join(active_tile_keys, _TILE_KEY, "left_anti"))


def _relax_cross_tile_edges(state: DataFrame) -> DataFrame:
    """Relax the edges of every improved cell; only cross-tile edges can still reduce a distance."""
    candidate_distances = (
        explode_offsets(state.where("is_tiled AND is_improved"), list(_STEP_COSTS))
        .groupBy(*CELL_KEY)
        .agg(F.min(col("distance") + hypot("dx", "dy")).alias("offer"))
    )
    is_improved = is_true(col("offer") < coalesce("distance", lit(math.inf)))
    return (
        state.join(candidate_distances, list(CELL_KEY), "left")
        .withColumns(
            {"is_improved": is_improved, "distance": least("distance", "offer")}
        )
        .drop("offer")
    )


def _search_tile(tile: pd.DataFrame) -> pd.DataFrame:
    """Propagate improved distances within a tile and flag every cell whose distance decreases."""
    cells = list(zip(tile["cell_x"].tolist(), tile["cell_y"].tolist(), strict=True))
    old_distances = tile["distance"].fillna(math.inf).to_numpy()
    distances = dict(zip(cells, old_distances.tolist(), strict=True))
    queue = sorted(
        (old_distances[row], cells[row]) for row in np.flatnonzero(tile["is_improved"])
    )
    while queue:
        distance, (x, y) = heapq.heappop(queue)
        for (dx, dy), cost in _STEP_COSTS.items():
            if distance + cost < distances.get((x + dx, y + dy), 0):
                distances[x + dx, y + dy] = distance + cost
                heapq.heappush(queue, (distance + cost, (x + dx, y + dy)))
    new_distances = np.array(list(distances.values()))
    return tile.assign(
        is_improved=tile["is_improved"] | (new_distances < old_distances),
        distance=np.where(np.isfinite(new_distances), new_distances, np.nan),
    )


def _pagerank_local(
    floor: pd.DataFrame, damping: float, iterations: int
) -> pd.DataFrame:
    endpoints = np.concatenate([floor[["from_x", "from_y"]], floor[["to_x", "to_y"]]])
    cells, cell_indices = np.unique(endpoints, axis=0, return_inverse=True)
    source, target = np.split(cell_indices, 2)
    cell_count = len(cells)
    moves = floor["moves"].to_numpy()
    moves_out = np.bincount(source, moves, cell_count)
    moves_in = np.bincount(target, moves, cell_count)
    score = np.full(cell_count, 1 / cell_count)
    for _ in range(iterations):
        contributions = np.bincount(
            target, score[source] * moves / moves_out[source], cell_count
        )
        dangling_mass = score[moves_out == 0].sum()
        score = (1 - damping) / cell_count + damping * (
            contributions + dangling_mass / cell_count
        )
    return pd.DataFrame(
        {
            "floor_id": floor["floor_id"].iloc[0],
            "cell_x": cells[:, 0],
            "cell_y": cells[:, 1],
            "moves_in": moves_in.astype("int64"),
            "moves_out": moves_out.astype("int64"),
            "score": score,
        }
    )


def _pagerank_distributed(
    moves: DataFrame, damping: float, iterations: int
) -> DataFrame:
    endpoints = array(
        struct_of(cell_x="from_x", cell_y="from_y", entering=lit(0), leaving="moves"),
        struct_of(cell_x="to_x", cell_y="to_y", entering="moves", leaving=lit(0)),
    )
    cells = (
        moves.select("floor_id", inline(endpoints))
        .groupBy(*CELL_KEY)
        .agg(F.sum("entering").alias("moves_in"), F.sum("leaving").alias("moves_out"))
    )
    out_edges = materialize(
        moves.withColumnsRenamed({"from_x": "cell_x", "from_y": "cell_y"})
    )
    score, cell_count = col("score"), col("cells")
    contribution_sum = F.sum(score * col("moves") / col("moves_out"))
    dangling_sum = F.sum(when(col("moves_out") == 0, score).otherwise(0))
    incoming_score = zeroifnull("received") + col("stranded") / cell_count
    next_score = (1 - damping) / cell_count + damping * incoming_score

    cells_with_count = with_group_aggregates(
        cells, ["floor_id"], count("*").alias("cells")
    )
    state = cells_with_count.withColumn("score", 1 / cell_count)
    for _ in range(iterations):
        contributions = (
            out_edges.join(state, list(CELL_KEY))
            .groupBy(
                "floor_id", col("to_x").alias("cell_x"), col("to_y").alias("cell_y")
            )
            .agg(contribution_sum.alias("received"))
        )
        dangling_mass = state.groupBy("floor_id").agg(dangling_sum.alias("stranded"))
        state = materialize_iteration(
            join_lookup(state, dangling_mass, ["floor_id"])
            .join(contributions, list(CELL_KEY), "left")
            .select(
                *CELL_KEY, "moves_in", "moves_out", "cells", next_score.alias("score")
            )
        )
    return state.drop("cells")
