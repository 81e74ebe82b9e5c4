"""Associate objects across frames and cameras when no tracker ID links them."""

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from floorstream.distributed.components import with_connected_components
from floorstream.distributed.lookups import with_group_aggregates
from floorstream.distributed.sequences import previous_row, count_before, scan
from floorstream.functions import evaluate_once
from floorstream.functions.sweep import nearest_point, sorted_points
from floorstream.functions.times import SECOND, micros_between
from floorstream.operators.frames import (
    CAMERA_FRAME_ORDER,
    VIEW_KEY,
    frame_sample_predicate,
)
from floorstream.operators.overlap import (
    POINT_COLUMNS,
    join_coincident_points,
    bucket_by_floor_and_time,
)
from floorstream.operators.tracks import is_tracked
from floorstream.storage.scratch import materialize

MAX_LINK_GAP = 2 * SECOND
MAX_LINK_DISTANCE = 1.5
MIN_MATCHING_POINTS = 3


def chain_untracked(deduped_frames: DataFrame) -> DataFrame:
    """Link untracked points into chains across each view's consecutive deduplicated frames.

    Two points are linked if they are mutual nearest neighbours within ``MAX_LINK_GAP`` and
    ``MAX_LINK_DISTANCE``. Return every untracked point with ``track`` (its chain's first point, in
    the same format as a tracker's track), ``chain_index`` and the chain length ``chain_points``.
    """
    linked = materialize(_linked_points(deduped_frames))
    edges = linked.filter("predecessor IS NOT NULL").selectExpr(
        "node AS a", "predecessor AS b"
    )
    chains = with_group_aggregates(
        with_connected_components(linked.drop("predecessor"), edges),
        ["component"],
        F.min("node").alias("head"),
        F.min("frame_time").alias("started_at"),
        count("*").alias("chain_points"),
    )
    # A chain has one point per consecutive frame, so the frame offset gives the chain index.
    return (
        chains.withColumn(
            "track", struct("head.record_id", "head.object_index", "started_at")
        )
        .withColumn("chain_index", col("node.place") - col("head.place"))
        .drop("node", "component", "head", "started_at")
    )


def group_simultaneous_tracks(tracks: DataFrame, *aggs: Column) -> DataFrame:
    """Return one row per track, with the given aggregates and its connected ``component``.

    Tracks from different cameras match if they have at least ``MIN_MATCHING_POINTS`` coincident
    point pairs. These matches are the edges of the graph.
    """
    track_points = tracks.withColumn("micros", unix_micros("frame_time"))
    edges = (
        join_coincident_points(
            bucket_by_floor_and_time(track_points.select(*POINT_COLUMNS, "track")),
            operator.lt,
        )
        .groupBy(
            _track_node("a.track").alias("from"), _track_node("b.track").alias("to")
        )
        .agg(
            F.sum(col("a.weight").cast("double") * col("b.weight")).alias(
                "coincidences"
            )
        )
        .filter(col("coincidences") >= MIN_MATCHING_POINTS)
        .withColumnsRenamed({"from": "a", "to": "b"})
    )
    nodes = (
        track_points.groupBy("track", *VIEW_KEY)
        .agg(*aggs)
        .withColumn("node", _track_node("track"))
    )
    return with_connected_components(nodes, edges).drop("node")


def stitch_tracks(tracks: DataFrame) -> DataFrame:
    """Assign each track to a group of tracks of the same object from overlapping cameras."""
    groups = with_group_aggregates(
        group_simultaneous_tracks(tracks, F.max("frame_time").alias("ended_at")),
        ["component"],
        F.min("track").alias("head"),
        count("*").alias("group_tracks"),
        count_distinct("camera_id").alias("group_cameras"),
        F.min("track.started_at").alias("group_started_at"),
        F.max("ended_at").alias("group_ended_at"),
    )
    return groups.selectExpr(
        "track.record_id",
        "track.object_index",
        *VIEW_KEY,
        "head.record_id AS group_record_id",
        "head.object_index AS group_object_index",
        "group_tracks",
        "group_cameras",
        "group_started_at",
        "group_ended_at",
    )


def _linked_points(deduped_frames: DataFrame) -> DataFrame:
    """Return each untracked point as a ``node`` with its linked ``predecessor``, if any."""
    untracked = sorted_points(
        "objects", keep=lambda detection: ~is_tracked(detection["id"])
    )
    frames = scan(
        deduped_frames.select(
            *VIEW_KEY, *CAMERA_FRAME_ORDER, untracked.alias("points")
        ),
        VIEW_KEY,
        CAMERA_FRAME_ORDER,
        sample=frame_sample_predicate(),
        place=count_before(),
        previous=previous_row("record_id", "frame_time", "points"),
    )
    within_max_gap = micros_between("previous.frame_time", "frame_time") <= MAX_LINK_GAP
    backward_match = nearest_point(
        col("previous.points"), col("point"), MAX_LINK_DISTANCE
    )
    forward_match = nearest_point(col("points"), col("nearest"), MAX_LINK_DISTANCE)
    is_mutual = isnotnull("nearest") & (
        forward_match["object_index"] == col("point.object_index")
    )
    # Lead with the view and frame index so points from consecutive frames sort together.
    view_hash = xxhash64(*VIEW_KEY).alias("view")
    previous_index = (col("place") - 1).alias("place")
    node = struct(view_hash, "place", "record_id", "point.object_index")
    predecessor = struct(
        view_hash, previous_index, "previous.record_id", "nearest.object_index"
    )
    return (
        frames.withColumn("point", explode("points"))
        .withColumn("nearest", evaluate_once(when(within_max_gap, backward_match)))
        .withColumns({"node": node, "predecessor": when(is_mutual, predecessor)})
        .select(*VIEW_KEY, *CAMERA_FRAME_ORDER, "point.*", "node", "predecessor")
    )


def _track_node(track_col: str) -> Column:
    """Build a track's graph node ID so that concurrent tracks on a floor sort together."""
    fields = (
        f"{track_col}.{name}" for name in ("started_at", "record_id", "object_index")
    )
    return struct("floor_id", *fields)
