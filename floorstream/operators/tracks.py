"""Build and analyse object trajectories from camera tracker output.

A **track** is the sequence of points that share a camera, floor and tracker id in deduplicated
frames, in frame order. Tracker ids are reused, so a gap of more than ten seconds starts a new
track. If an id repeats within a frame, its first point is kept. A track is identified by its
first point.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    timestamp_micros,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from floorstream.distributed.lookups import join_lookup, with_group_aggregates
from floorstream.distributed.proximity import proximity_join
from floorstream.distributed.sequences import (
    PrefixAggregate,
    assign_overlapping_chunks,
    label_runs,
    last_before,
    count_before,
    scan,
)
from floorstream.functions import evaluate_once, is_true, struct_of
from floorstream.functions.geometry import (
    box_centre_x,
    cell,
    distance,
    here,
    is_valid_position,
)
from floorstream.functions.times import (
    HOUR,
    SECOND,
    micros_between,
    period_number,
    period_start,
    shifted,
    utc_date,
)
from floorstream.operators.frames import (
    CAMERA_FRAME_ORDER,
    POINT_KEY,
    VIEW_KEY,
    distinct_frames,
    frame_sample_predicate,
    points,
)
from floorstream.schema import IMAGE_WIDTH

MAX_TRACK_GAP = 10 * SECOND
# Sentinel object ids that, like null, mean the camera's tracker has not assigned an id.
UNTRACKED_IDS = ("", "-1")
ROUTE_LENGTHS = (3, 4, 5)
STEPS_PER_TASK = 10_000
MOVE_KEY = ("floor_id", "from_x", "from_y", "to_x", "to_y")


def is_tracked(object_id: Column) -> Column:
    """Return whether an object id is an assigned tracker id. The result is never null."""
    return is_true(~object_id.isin(*UNTRACKED_IDS))


def track_points(
    frames: DataFrame, *fields: str, **folds: PrefixAggregate
) -> DataFrame:
    """Return all track points, with any extra detection ``fields``; see :func:`build_tracks`."""
    return build_tracks(
        distinct_frames(frames, "id", "world_coordinates", *fields), *fields, **folds
    )


def build_tracks(
    deduplicated_frames: DataFrame, *fields: str, **folds: PrefixAggregate
) -> DataFrame:
    """Sessionize the points of deduplicated frames into tracks, returning one row per point.

    ``track`` holds the ``record_id``, ``object_index`` and time (``started_at``) of the track's
    first point. ``previous`` holds the ``record_id``, ``frame_time``, ``x`` and ``y`` of the
    preceding point, and is null at a track's start. ``folds`` are running aggregates per tracker
    id and do not reset between its tracks.
    """

    def get_tracker_id(detection: Column) -> Column:
        object_id = detection["id"]
        return when(
            is_tracked(object_id) & is_valid_position(detection["world_coordinates"]),
            object_id,
        )

    partition_key = (*VIEW_KEY, "object_id")
    tracker_ids = evaluate_once(transform("objects", get_tracker_id))
    tracked_points = (
        points(deduplicated_frames.withColumn("numbers", tracker_ids))
        .filter("array_position(numbers, id) = object_index + 1")
        .withColumnRenamed("id", "object_id")
        .select(*partition_key, *CAMERA_FRAME_ORDER, "object_index", "x", "y", *fields)
    )
    is_same_track = micros_between("previous.frame_time", "frame_time") <= MAX_TRACK_GAP
    runs = label_runs(
        tracked_points,
        partition_key,
        CAMERA_FRAME_ORDER,
        compared=("record_id", "frame_time", "x", "y"),
        continues=is_same_track,
        name=struct(*POINT_KEY, col("frame_time").alias("started_at")),
        sample=frame_sample_predicate(),
        **folds,
    )
    previous_in_track = when(is_same_track, col("previous"))
    return runs.withColumnRenamed("run", "track").withColumn(
        "previous", previous_in_track
    )


def summarise_tracks(tracks: DataFrame) -> DataFrame:
    """Return one row per track with its time span, path length, displacement and mean speed."""
    position = here()
    sort_key = struct(*CAMERA_FRAME_ORDER)
    duration_seconds = micros_between("started_at", "ended_at") / SECOND
    return (
        tracks.groupBy("track.record_id", "track.object_index", *VIEW_KEY, "object_id")
        .agg(
            F.min("frame_time").alias("started_at"),
            F.max("frame_time").alias("ended_at"),
            count("*").alias("points"),
            zeroifnull(F.sum(distance(position, "previous"))).alias("path_length"),
            distance(min_by(position, sort_key), max_by(position, sort_key)).alias(
                "displacement"
            ),
        )
        .withColumn("mean_speed", try_divide("path_length", duration_seconds))
    )


def resample(tracks: DataFrame, period: int = SECOND) -> DataFrame:
    """Resample each track at every multiple of ``period`` from its first point to its last.

    Positions are linearly interpolated, which fills in dropped frames and gives all cameras the
    same sampling rate. If several points share a timestamp, the first is used.
    """
    start_point = coalesce("previous", struct("record_id", "frame_time", "x", "y"))
    start_time = coalesce("previous.frame_time", shifted("frame_time", -1))
    first_tick = period_number(start_time, period) + 1
    last_tick = period_number("frame_time", period)
    weight = micros_between("tick", "frame_time") / micros_between(
        start_time, "frame_time"
    )
    position = (
        (col(axis) + (start_point[axis] - col(axis)) * weight).alias(axis)
        for axis in "xy"
    )
    return (
        tracks.filter(first_tick <= last_tick)
        .withColumn("number", explode(sequence(first_tick, last_tick)))
        .withColumn("tick", timestamp_micros(col("number") * period))
        .select("track.record_id", "track.object_index", *VIEW_KEY, "tick", *position)
    )


def dwell_heatmap(
    tracks: DataFrame, cell_size: float = 2, dwell_threshold: int = 5 * SECOND
) -> DataFrame:
    """Aggregate dwell time per grid cell, independent of frame rate.

    The time until a track's next point is attributed to the current point's cell. A track's *stay*
    is its total dwell time in the cell, including repeat visits.
    """
    elapsed = micros_between("previous.frame_time", "frame_time")
    dwell_contributions = array(
        struct_of(x="x", y="y", credit=lit(0)),
        struct_of(x="previous.x", y="previous.y", credit=elapsed),
    )
    return (
        tracks.select("floor_id", "track", inline(dwell_contributions))
        .filter("credit IS NOT NULL")
        .groupBy("floor_id", *cell(cell_size), "track")
        .agg(F.sum("credit").alias("stay"))
        .groupBy("floor_id", "cell_x", "cell_y")
        .agg(
            count("*").alias("tracks"),
            (F.sum("stay") / SECOND).alias("dwell_seconds"),
            (F.max("stay") / SECOND).alias("longest_stay_seconds"),
            count_if(col("stay") >= dwell_threshold).alias("lingering_tracks"),
        )
    )


def count_moves(tracks: DataFrame, cell_size: float = 2) -> DataFrame:
    """Count cell transitions between consecutive points, and the distinct ``tracks`` making each."""
    endpoint_cells = (
        *cell(cell_size, "previous", name="from"),
        *cell(cell_size, name="to"),
    )
    return (
        tracks.select("floor_id", "track", *endpoint_cells)
        .filter("from_x != to_x OR from_y != to_y")
        .groupBy(*MOVE_KEY)
        .agg(count("*").alias("moves"), count_distinct("track").alias("tracks"))
    )


def cell_transitions(tracks: DataFrame, cell_size: float = 2) -> DataFrame:
    """Return the moves between cells with their transition probability and reverse move count."""
    origin_key = ["floor_id", "from_x", "from_y"]
    moves = with_group_aggregates(
        count_moves(tracks, cell_size), origin_key, F.sum("moves").alias("leaving")
    )
    reverse_moves = moves.select(
        "floor_id", "to_x", "to_y", "from_x", "from_y", "moves"
    )
    return moves.join(
        reverse_moves.toDF(*MOVE_KEY, "reverse_moves"), list(MOVE_KEY), "left"
    ).selectExpr(
        *MOVE_KEY,
        "moves",
        "tracks",
        "moves / leaving AS probability",
        "zeroifnull(reverse_moves) AS reverse_moves",
    )


def frequent_routes(
    tracks: DataFrame, cell_size: float = 2, min_tracks: int = 2
) -> DataFrame:
    """Find sequences of 3 to 5 cells, like ``0,0>1,0>1,1``, shared by at least ``min_tracks`` tracks.

    ``support`` is the fraction of the floor's tracks that take the route.
    """
    cell_visits = (
        tracks.select("*", *cell(cell_size), *cell(cell_size, "previous", name="from"))
        .filter("previous IS NULL OR cell_x != from_x OR cell_y != from_y")
        .withColumn("spot", concat_ws(",", "cell_x", "cell_y"))
        .select("floor_id", "track", *CAMERA_FRAME_ORDER, "spot")
    )
    steps = scan(cell_visits, ["track"], CAMERA_FRAME_ORDER, step=count_before())
    look_ahead = max(ROUTE_LENGTHS) - 1
    look_ahead_window = (
        Window.partitionBy("track", "chunk").orderBy("step").rowsBetween(0, look_ahead)
    )
    route = array_join(F.slice("onward", 1, col("cells")), ">")
    routes = (
        assign_overlapping_chunks(
            steps, col("step"), STEPS_PER_TASK, look_ahead=look_ahead
        )
        .withColumn("onward", collect_list("spot").over(look_ahead_window))
        .withColumn("cells", explode(lit([*ROUTE_LENGTHS])))
        .filter("at_home AND cells <= size(onward)")
        .groupBy("floor_id", route.alias("route"), "cells")
        .agg(count_distinct("track").alias("tracks"))
        .filter(col("tracks") >= min_tracks)
    )
    totals = (
        tracks.filter("previous IS NULL")
        .groupBy("floor_id")
        .agg(count("*").alias("total"))
    )
    support = col("tracks") / col("total")
    return (
        join_lookup(routes, totals, ["floor_id"])
        .withColumn("support", support)
        .drop("total")
    )


def line_crossings(frames: DataFrame, line_x: float = IMAGE_WIDTH / 2) -> DataFrame:
    """Count track crossings of a vertical line in each camera's image, by hour and direction.

    Points without valid left and right bounding box edges are skipped. ``day_balance`` is the
    running total of rightward minus leftward crossings within the UTC day.
    """
    is_right = when(col("bbox.tlx") < col("bbox.brx"), box_centre_x("bbox") >= line_x)
    line_side = when(
        is_right.isNotNull(), struct_of(frame_time="frame_time", is_right=is_right)
    )
    was_right = col("before.is_right")
    daily_window = Window.partitionBy(*VIEW_KEY, utc_date("hour_start")).orderBy(
        "hour_start"
    )
    return (
        track_points(frames, "bbox", before=last_before(line_side))
        .filter(
            (col("before.frame_time") >= col("track.started_at"))
            & (was_right != is_right)
        )
        .groupBy(*VIEW_KEY, period_start("frame_time", HOUR).alias("hour_start"))
        .agg(
            count_if(~was_right).alias("rightward"),
            count_if(was_right).alias("leftward"),
            count_distinct("track").alias("tracks"),
        )
        .withColumn(
            "day_balance", F.sum(col("rightward") - col("leftward")).over(daily_window)
        )
    )


def find_companion_tracks(
    tracks: DataFrame,
    max_distance: float = 1.5,
    min_frames: int = 5,
    min_near_percent: int = 80,
) -> DataFrame:
    """Find pairs of tracks that are within ``max_distance`` of each other in most shared frames.

    A grid join finds candidate pairs that are close often enough to qualify. Each candidate is then
    evaluated only over the frames of its shorter track, so a very long track, such as a
    mannequin's, costs no more than the tracks it is paired with.
    """
    positions = tracks.select("record_id", "track", "x", "y")
    near_frames = col("near_frames")
    shared_frames = col("shared_frames")
    candidates = (
        proximity_join(
            positions,
            positions,
            ["record_id"],
            {"x": max_distance, "y": max_distance},
            bucket_width=10,
        )
        .filter(
            (col("a.track") < col("b.track")) & (distance("a", "b") <= max_distance)
        )
        .groupBy(col("a.track").alias("track_a"), col("b.track").alias("track_b"))
        .agg(count("*").alias("near_frames"))
        .filter(100 * near_frames >= min_near_percent * min_frames)
    )
    track_lengths = tracks.groupBy("track").count()
    pair = array("track_a", "track_b")
    swapped = array("track_b", "track_a")
    by_length = when(col("points_a") <= col("points_b"), pair).otherwise(swapped)
    ordered_pairs = (
        candidates.join(track_lengths.toDF("track_a", "points_a"), "track_a")
        .join(track_lengths.toDF("track_b", "points_b"), "track_b")
        .withColumns({"shorter": by_length[0], "longer": by_length[1]})
    )
    shorter_points = tracks.select(
        col("track").alias("shorter"), "record_id", here().alias("a"), *VIEW_KEY
    )
    longer_points = tracks.select(
        col("track").alias("longer"), "record_id", here().alias("b")
    )
    return (
        shorter_points.join(ordered_pairs, "shorter")
        .join(longer_points, ["record_id", "longer"])
        .groupBy("track_a", "track_b", *VIEW_KEY, "near_frames")
        .agg(
            count("*").alias("shared_frames"),
            avg(distance("a", "b")).alias("mean_distance"),
        )
        .filter(shared_frames >= min_frames)
        .filter(100 * near_frames >= min_near_percent * shared_frames)
        .selectExpr(
            "track_a.record_id AS record_id_a",
            "track_a.object_index AS object_index_a",
            "track_b.record_id AS record_id_b",
            "track_b.object_index AS object_index_b",
            *VIEW_KEY,
            "shared_frames",
            "near_frames",
            "mean_distance",
        )
    )
