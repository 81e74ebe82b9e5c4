"""Heatmaps of object positions per floor, aggregated on square grids.

Points are pre-aggregated to cell counts before the shuffle, and the cell is part of the shuffle
key, so a high-traffic floor does not cause skew.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrays_zip,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    trunc,
    when,
    xxhash64,
)

from floorstream.distributed.lookups import top_n_per_key, with_group_aggregates
from floorstream.functions import struct_of
from floorstream.functions.geometry import (
    cell,
    here,
    is_valid_measurement,
    is_valid_position,
)
from floorstream.functions.times import utc_date, utc_hour
from floorstream.operators.frames import (
    POINT_KEY,
    distinct_frames,
    points,
    timed_frames,
    valid_frames,
)

CELL_KEY = ("floor_id", "cell_x", "cell_y")

FINEST_ZOOM = 5
FINEST_CELL_SIZE = 0.25
TILE_CELLS = 16
# Binomial approximation of a Gaussian kernel, for offsets -2 to 2.
BLUR_WEIGHTS = [1, 4, 6, 4, 1]
NUM_SECTORS = 8
# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14


def cell_counts(frames: DataFrame, size: float = 1) -> DataFrame:
    """Count the ``points`` in each occupied cell across all valid frames."""
    points_df = points(valid_frames(frames, "world_coordinates"))
    return points_df.groupBy("floor_id", *cell(size)).agg(F.count("*").alias("points"))


def explode_offsets(cells: DataFrame, offsets: Sequence[tuple[int, int]]) -> DataFrame:
    """Replicate each row once per offset, shifting its cell by that ``dx`` and ``dy``."""
    dx, dy = (lit(list(values)) for values in zip(*offsets, strict=True))
    return cells.select("*", inline(arrays_zip(dx, dy)).alias("dx", "dy")).withColumns(
        {"cell_x": col("cell_x") + col("dx"), "cell_y": col("cell_y") + col("dy")}
    )


def full_heatmap(frames: DataFrame, floors: DataFrame, size: float = 1) -> DataFrame:
    """Build each floor's heatmap from the points in its valid frames and its stored document.

    ``share`` is the cell count divided by the floor's total, and ``intensity`` is the cell count
    divided by the floor's maximum cell count.
    """
    frame_points = points(valid_frames(frames, "world_coordinates")).select(
        "floor_id", "x", "y"
    )
    stored_points = (
        floors.select(
            "floor_id", explode("heatmap_datapoints.coordinates").alias("entry")
        )
        .select("floor_id", inline("entry"), lit(True).alias("is_stored"))
        .filter(is_valid_position(here()))
    )
    cells = (
        frame_points.unionByName(stored_points, allowMissingColumns=True)
        .groupBy("floor_id", *cell(size))
        .agg(F.count("*").alias("points"), F.count("is_stored").alias("stored_points"))
    )
    floor_aggs = (F.sum("points").alias("total"), F.max("points").alias("fullest"))
    return with_group_aggregates(cells, ["floor_id"], *floor_aggs).selectExpr(
        *CELL_KEY,
        "points",
        "stored_points",
        "points / total AS share",
        "points / fullest AS intensity",
    )


def zoom_levels(frames: DataFrame) -> DataFrame:
    """Return point and camera counts per cell, with its map tile, at zooms 0 (8 m) to 5 (0.25 m).

    Points are counted once, at the finest zoom; each coarser zoom halves the cell indices.
    """
    scale = F.pow(2, FINEST_ZOOM - col("zoom"))
    cell_cols = (
        floor(col(f"cell_{axis}") / scale).alias(f"cell_{axis}") for axis in "xy"
    )
    tile_cols = (
        floor(col(f"cell_{axis}") / TILE_CELLS).alias(f"tile_{axis}") for axis in "xy"
    )
    return (
        points(valid_frames(frames, "world_coordinates"))
        .groupBy("floor_id", "camera_id", *cell(FINEST_CELL_SIZE))
        .agg(F.count("*").alias("points"))
        .withColumn("zoom", explode(sequence(lit(0), lit(FINEST_ZOOM))))
        .groupBy("floor_id", "zoom", *cell_cols)
        .agg(
            F.sum("points").alias("points"),
            count_distinct("camera_id").alias("cameras"),
        )
        .select("floor_id", "zoom", "cell_x", "cell_y", *tile_cols, "points", "cameras")
    )


def blur(cells: DataFrame) -> DataFrame:
    """Compute each cell's ``density`` by convolving ``points`` with a 5x5 blur kernel."""
    radius = len(BLUR_WEIGHTS) // 2
    dx = col("dx")
    dy = col("dy")
    weights = lit(BLUR_WEIGHTS)
    center_points = when((dx == 0) & (dy == 0), col("points")).otherwise(0)
    weighted_points = (
        col("points") * get(weights, dx + radius) * get(weights, dy + radius)
    )
    density = F.sum(weighted_points) / sum(BLUR_WEIGHTS) ** 2
    exploded = explode_offsets(
        cells, list(product(range(-radius, radius + 1), repeat=2))
    )
    return exploded.groupBy(*CELL_KEY).agg(
        F.sum(center_points).alias("points"), density.alias("density")
    )


def daily_top_cells(frames: DataFrame, size: float = 2, count: int = 5) -> DataFrame:
    """Return the busiest cells per floor and UTC day, with their daily share and peak hour."""
    day_key = ("floor_id", "frame_day")
    peak_hour = min_by("hour", struct(-col("in_hour"), "hour"))
    daily_counts = (
        points(distinct_frames(frames, "world_coordinates"))
        .withColumns(
            {"frame_day": utc_date("frame_time"), "hour": utc_hour("frame_time")}
        )
        .groupBy(*day_key, *cell(size), "hour")
        .agg(F.count("*").alias("in_hour"))
        .groupBy(*CELL_KEY, "frame_day")
        .agg(F.sum("in_hour").alias("points"), peak_hour.alias("peak_hour"))
    )
    with_totals = with_group_aggregates(
        daily_counts, day_key, F.sum("points").alias("total")
    )
    return top_n_per_key(
        with_totals, day_key, [desc("points"), "cell_x", "cell_y"], count
    ).selectExpr(
        *day_key,
        "place AS cell_rank",
        "cell_x",
        "cell_y",
        "points",
        "points / total AS share",
        "peak_hour",
    )


def weekly_change(frames: DataFrame, size: float = 2) -> DataFrame:
    """Compare each cell's share of its floor's points with the previous calendar week.

    Weeks start on Monday. A floor is compared only when it has points in both weeks.
    """
    # Emit each count as both the current and the previous week to avoid an outer self-join.
    comparison_rows = array(
        struct_of(week_start="monday", now="seen", before=lit(0)),
        struct_of(week_start=date_add("monday", 7), now=lit(0), before="seen"),
    )
    weekly_counts = (
        points(distinct_frames(frames, "world_coordinates"))
        .groupBy(
            "floor_id",
            *cell(size),
            trunc(utc_date("frame_time"), "week").alias("monday"),
        )
        .agg(F.count("*").alias("seen"))
        .select(*CELL_KEY, inline(comparison_rows))
        .groupBy("floor_id", "week_start", "cell_x", "cell_y")
        .agg(F.sum("now").alias("points"), F.sum("before").alias("previous_points"))
    )
    totals = (
        F.sum("points").alias("total"),
        F.sum("previous_points").alias("previous_total"),
    )
    share = col("points") / col("total")
    previous_share = col("previous_points") / col("previous_total")
    trend = (
        when(share > previous_share, "up")
        .when(share < previous_share, "down")
        .otherwise("same")
    )
    return (
        with_group_aggregates(weekly_counts, ["floor_id", "week_start"], *totals)
        .filter("total > 0 AND previous_total > 0")
        .withColumns({"share": share, "previous_share": previous_share, "trend": trend})
        .drop("total", "previous_total")
    )


def direction_field(frames: DataFrame, size: float = 2) -> DataFrame:
    """Return each cell's dominant 45-degree heading sector, its share and the opposite sector's."""
    width = 360 / NUM_SECTORS
    sector_counts = array(*(count_if(col("sector") == i) for i in range(NUM_SECTORS)))
    main_sector = (array_position("tally", array_max("tally")) - 1).cast("int")
    opposite_sector = (main_sector + NUM_SECTORS // 2) % NUM_SECTORS
    return (
        points(valid_frames(frames, "world_coordinates", "direction"))
        .filter(is_valid_measurement("direction"))
        .withColumn(
            "sector", pmod(floor((col("direction") + width / 2) / width), NUM_SECTORS)
        )
        .groupBy("floor_id", *cell(size))
        .agg(F.count("*").alias("points"), sector_counts.alias("tally"))
        .select(
            *CELL_KEY,
            "points",
            main_sector.alias("main_sector"),
            (get("tally", main_sector) / col("points")).alias("main_share"),
            (get("tally", opposite_sector) / col("points")).alias("counter_share"),
        )
    )


def sample_points(frames: DataFrame, sample_size: int = 500) -> DataFrame:
    """Sample each floor's points uniformly without replacement, with its total as ``floor_points``.

    The points with the lowest key hashes are selected, so the sample is deterministic.
    """
    points_df = points(valid_frames(frames, "world_coordinates"))
    totals = points_df.groupBy("floor_id").agg(F.count("*").alias("floor_points"))
    sampled = top_n_per_key(
        points_df, ["floor_id"], [xxhash64(*POINT_KEY), *POINT_KEY], sample_size
    )
    return sampled.join(totals, "floor_id").select(
        *POINT_KEY, "floor_id", "x", "y", "floor_points"
    )


def daily_coverage_sketches(frames: DataFrame, size: float = 0.25) -> DataFrame:
    """Count points and build a HyperLogLog ``sketch`` of their cells per floor and UTC day."""
    sketch = hll_sketch_agg(xxhash64(*cell(size)), SKETCH_BITS)
    return (
        points(timed_frames(frames, "world_coordinates"))
        .groupBy("floor_id", utc_date("frame_time").alias("frame_day"))
        .agg(F.count("*").alias("points"), sketch.alias("sketch"))
    )


def estimate_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cells per floor from daily sketches, for each day and for ``ALL`` days."""
    merged_sketches = sketches.groupBy("floor_id").agg(
        F.sum("points").alias("points"), hll_union_agg("sketch").alias("sketch")
    )
    return sketches.unionByName(merged_sketches, allowMissingColumns=True).select(
        "floor_id",
        coalesce(col("frame_day").cast("string"), lit("ALL")).alias("period"),
        "points",
        hll_sketch_estimate("sketch").alias("cells_estimate"),
    )
