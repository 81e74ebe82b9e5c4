"""Exact DBSCAN clustering of each floor's points per minute.

Implements the grid method of Gunawan (2013) and Gan and Tao (2015). Cells are small enough that all
points in a cell are neighbours. A dense cell therefore contains only core points and needs no
distance checks, and clusters are connected components of cells instead of points. A crowd, or a
frozen camera clock, adds points but very few candidate pairs.

A *scene* is one floor in one minute. Its points are deduplicated by position, and ``weight`` is the
number of points at each distinct position.
"""

import math
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sqrt,
    struct,
    when,
)

from floorstream.distributed.components import with_connected_components
from floorstream.distributed.lookups import join_lookup, with_group_aggregates
from floorstream.distributed.proximity import proximity_join
from floorstream.distributed.salting import SALT_COLUMNS, repartition_with_salt
from floorstream.functions import struct_of
from floorstream.functions.geometry import cell, distance, here
from floorstream.functions.times import MINUTE, period_start
from floorstream.operators.frames import POINT_KEY, distinct_frames, points
from floorstream.operators.heatmaps import explode_offsets
from floorstream.storage.scratch import materialize

POINTS_PER_TASK = 100_000
# Two point sets with at most this many pairs are compared by brute force.
MAX_BRUTE_FORCE_PAIRS = 4_096

_SCENE_KEY = ("minute_start", "floor_id")
_CELL_KEY = [*_SCENE_KEY, "cell_x", "cell_y"]
_EXTENT_COLUMNS = ("min_x", "max_x", "min_y", "max_y")
# Neighbours are at most two cells apart; by symmetry, only half of the offsets are needed.
_NEIGHBOUR_OFFSETS = [
    offset for offset in product(range(-2, 3), repeat=2) if offset > (0, 0)
]
# Corner pairs that can face each other between a cell and a cell at one of those offsets.
_FACING_CORNERS = (("ne", "nw"), ("ne", "sw"), ("ne", "se"), ("se", "nw"))


def density_clusters(
    frames: DataFrame, radius: float = 0.5, min_neighbours: int = 10
) -> DataFrame:
    """Return the size and extent of each cluster, using its smallest core point key as its id.

    A core point has at least ``min_neighbours`` points within ``radius``, including itself. Any other
    point is assigned to the lowest-id cluster with a core point within ``radius``, if there is one.
    """
    positions = _flag_core_points(frames, radius, min_neighbours)
    core_points = positions.where("is_core")
    cells = materialize(_core_cells(core_points))
    components = with_connected_components(
        cells.drop("outline"), _find_connected_cells(cells, core_points, radius)
    )
    cells = with_group_aggregates(
        components, ["component"], F.min("name").alias("cluster")
    )
    border_points = (
        _join_neighbours(positions.where("NOT is_core"), core_points, radius)
        .select(*_SCENE_KEY, "a", "b.cell_x", "b.cell_y")
        .distinct()
        .join(cells.select(*_CELL_KEY, "cluster"), _CELL_KEY)
        .groupBy(*_SCENE_KEY, "a")
        .agg(F.min("cluster").alias("cluster"))
        .select(
            "cluster", *_SCENE_KEY, "a.weight", _extent_of(col("a")).alias("extent")
        )
    )
    return (
        cells.select(
            "cluster", *_SCENE_KEY, "weight", "extent", col("weight").alias("cores")
        )
        .unionByName(border_points, allowMissingColumns=True)
        .groupBy(
            "cluster.record_id", "cluster.object_index", "floor_id", "minute_start"
        )
        .agg(
            F.sum("cores").alias("core_points"),
            F.sum("weight").alias("points"),
            *_merge_extents(col("extent")),
        )
    )


def _flag_core_points(
    frames: DataFrame, radius: float, min_neighbours: int
) -> DataFrame:
    """Return each scene's distinct positions with their ``weight``, grid cell and ``is_core`` flag."""
    positions = materialize(
        points(distinct_frames(frames, "world_coordinates"))
        .groupBy(
            period_start("frame_time", MINUTE).alias("minute_start"),
            "floor_id",
            "x",
            "y",
        )
        .agg(count("*").alias("weight"), F.min(struct(*POINT_KEY)).alias("name"))
        .select("*", *cell(0.99 * radius / math.sqrt(2)))
    )
    cells = positions.groupBy(*_CELL_KEY).agg(
        (F.sum("weight") >= min_neighbours).alias("is_core")
    )
    flagged = join_lookup(positions, cells.where("is_core"), _CELL_KEY, "left")
    sparse_flagged = (
        _join_neighbours(
            flagged.where("is_core IS NULL").drop("is_core"), positions, radius
        )
        .groupBy(*_SCENE_KEY, "a")
        .agg((F.sum("b.weight") >= min_neighbours).alias("is_core"))
        .select(*_SCENE_KEY, "a.*", "is_core")
    )
    return materialize(flagged.where("is_core").unionByName(sparse_flagged))


def _join_neighbours(
    sparse_points: DataFrame, candidates: DataFrame, radius: float
) -> DataFrame:
    """Join positions in sparse cells to their neighbours. Sparsity bounds the fan-out per candidate."""
    pairs = proximity_join(
        sparse_points, candidates.drop("name"), _SCENE_KEY, {"x": radius, "y": radius}
    )
    return pairs.where(distance("a", "b") <= radius)


def _core_cells(core_points: DataFrame) -> DataFrame:
    """Aggregate core points by cell. ``outline`` holds the point nearest to each cell corner."""
    position = here()
    diagonal = col("x") + col("y")
    antidiagonal = col("x") - col("y")
    outline = struct_of(
        ne=max_by(position, diagonal),
        sw=min_by(position, diagonal),
        se=max_by(position, antidiagonal),
        nw=min_by(position, antidiagonal),
    )
    cells = core_points.groupBy(*_CELL_KEY).agg(
        count("*").alias("spots"),
        F.sum("weight").alias("weight"),
        F.min("name").alias("name"),
        struct(*_merge_extents(_extent_of(position))).alias("extent"),
        outline.alias("outline"),
    )
    return cells.withColumn("node", struct(*_CELL_KEY))


def _find_connected_cells(
    cells: DataFrame, core_points: DataFrame, radius: float
) -> DataFrame:
    """Return the cell pairs connected by at least one pair of neighbouring core points.

    Extent checks prune most pairs, and outline checks confirm most of the others. For the rest, only
    points within ``radius`` of the other cell's extent are compared: by brute force for small sets,
    and otherwise by recursively splitting them and rechecking their extents.
    """
    summary = struct("node", "extent", "outline", "spots")
    outline_distance = least(
        *(distance(f"a.outline.{p}", f"b.outline.{q}") for p, q in _FACING_CORNERS)
    )
    pairs = materialize(
        explode_offsets(
            cells.select(*_CELL_KEY, summary.alias("a")), _NEIGHBOUR_OFFSETS
        )
        .join(cells.select(*_CELL_KEY, summary.alias("b")), _CELL_KEY)
        .where(_extent_distance(col("a.extent"), col("b.extent")) <= radius)
        .select(
            monotonically_increasing_id().alias("pair"),
            col("a.node").alias("a"),
            col("b.node").alias("b"),
            when(
                outline_distance > radius, struct_of(a="a.extent", b="b.extent")
            ).alias("doubt"),
            (col("a.spots") > MAX_BRUTE_FORCE_PAIRS / col("b.spots")).alias("is_large"),
            *(
                ceil(col(f"{side}.spots") / POINTS_PER_TASK).alias(f"salts_{side}")
                for side in "ab"
            ),
        )
    )

    def get_candidate_points(side: str, other_side: str, is_large: bool) -> DataFrame:
        unresolved_pairs = pairs.where(
            isnotnull("doubt") & (col("is_large") == is_large)
        )
        return (
            core_points.select(
                struct(*_CELL_KEY).alias(side), here().alias(f"in_{side}")
            )
            .join(unresolved_pairs, side)
            .where(
                _extent_distance(
                    _extent_of(col(f"in_{side}")), col(f"doubt.{other_side}")
                )
                <= radius
            )
        )

    def get_salted_candidates(side: str, other_side: str) -> DataFrame:
        candidates = get_candidate_points(side, other_side, is_large=True)
        columns = (
            "pair",
            "salts_a",
            "salts_b",
            f"in_{side}.*",
            lit(side).alias("side"),
        )
        return repartition_with_salt(candidates.select(*columns), side, "pair")

    def emit_pair_if_connected(group: pd.DataFrame) -> pd.DataFrame:
        a, b = (
            group.loc[group["side"] == side, ["x", "y"]].to_numpy() for side in "ab"
        )
        return group[["pair"]].head(int(_any_within(a, b, radius)))

    point_pairs = get_candidate_points("a", "b", is_large=False).join(
        get_candidate_points("b", "a", is_large=False), "pair"
    )
    confirmed_ids = point_pairs.where(distance("in_a", "in_b") <= radius).select("pair")
    if not pairs.where("doubt IS NOT NULL AND is_large").isEmpty():
        groups = (
            get_salted_candidates("a", "b")
            .unionByName(get_salted_candidates("b", "a"))
            .groupBy("pair", *SALT_COLUMNS)
        )
        confirmed_ids = confirmed_ids.union(
            groups.applyInPandas(emit_pair_if_connected, "pair bigint")
        )
    confirmed_pairs = pairs.join(confirmed_ids.distinct(), "pair", "left_semi")
    return pairs.where("doubt IS NULL").unionByName(confirmed_pairs).select("a", "b")


def _any_within(a: np.ndarray, b: np.ndarray, radius: float) -> bool:
    """Return whether any point in ``a`` is within ``radius`` of any point in ``b``."""
    if not len(a) or not len(b):
        return False
    gap = np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0)).clip(
        0
    )
    if np.sqrt((gap * gap).sum()) > radius:
        return False
    if len(a) * len(b) <= MAX_BRUTE_FORCE_PAIRS:
        return bool((np.sqrt(((a[:, None] - b) ** 2).sum(axis=2)) <= radius).any())
    smaller, larger = sorted((a, b), key=len)
    split_coords = larger[:, np.ptp(larger, axis=0).argmax()]
    halves = np.array_split(larger[split_coords.argpartition(len(larger) // 2)], 2)
    return any(_any_within(half, smaller, radius) for half in halves)


def _extent_of(position: Column) -> Column:
    x, y = position["x"], position["y"]
    return struct_of(min_x=x, max_x=x, min_y=y, max_y=y)


def _merge_extents(extent: Column) -> list[Column]:
    """Return aggregate expressions for the bounding box of a group of extents."""
    aggregations = zip(_EXTENT_COLUMNS, (F.min, F.max, F.min, F.max), strict=True)
    return [agg_func(extent[name]).alias(name) for name, agg_func in aggregations]


def _extent_distance(a: Column, b: Column) -> Column:
    """Return the minimum distance between two extents."""
    dx = greatest(b["min_x"] - a["max_x"], a["min_x"] - b["max_x"], lit(0))
    dy = greatest(b["min_y"] - a["max_y"], a["min_y"] - b["max_y"], lit(0))
    return sqrt(dx * dx + dy * dy)
