"""Reconstruct visitor journeys across a site using only positions and timestamps.

1. Filter to person detections, excluding duplicate boxes, mannequins and unknown classes.
2. Build *tracks* from tracker ids, or by chaining detections where a camera provides none.
3. Merge simultaneous tracks from overlapping cameras into *sightings*.
4. Pair each entry with the latest unmatched exit in the same area. Areas of several sizes, some
   spanning all floors, each generate candidate pairs. Candidates reachable on foot within the time
   gap are matched greedily, quickest first, to form *handovers*.
5. Pair each unmatched exit with every reachable unmatched entry, and match greedily again until no
   feasible pair remains.

A *visit* is a connected component of these links. Without appearance features this is an estimate:
people who disappear and reappear together may be swapped, which changes neither the visit count
nor the total duration, and anyone who is out of view for too long is counted twice.
"""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from floorstream.distributed.components import with_connected_components
from floorstream.distributed.lookups import join_lookup, split_by_group_size
from floorstream.distributed.matching import match_greedily
from floorstream.distributed.proximity import proximity_join
from floorstream.distributed.sequences import (
    assign_overlapping_chunks,
    previous_row,
    scan,
    scan_short,
    sum_before,
)
from floorstream.functions import struct_of
from floorstream.functions.geometry import cell, distance, here
from floorstream.functions.times import HOUR, MINUTE, SECOND
from floorstream.operators.cleaning import mask_non_person_positions
from floorstream.operators.frames import FRAME_ORDER, VIEW_KEY
from floorstream.operators.identity import chain_untracked, group_simultaneous_tracks
from floorstream.operators.tracks import build_tracks
from floorstream.storage.scratch import materialize

MAX_BLIND_TIME = 2 * MINUTE
MIN_FLOOR_CHANGE_TIME = 10 * SECOND
# In metres and metres per second, respectively.
POSITION_ERROR = 1.0
BRISK_WALK_SPEED = 2.0
# Maps an area's side length in metres to the delay in seconds before an exit can be matched there.
# Side lengths are not multiples of each other, so areas of different sizes rarely share a boundary.
FLOOR_AREAS = {1.3: 0, 3: 0, 5: 0, 11: 1, 23: 3, 61: 8}
SITE_AREAS = {29: 15, 101: 30}
# A site-hour with more entry and exit events than this is split across several tasks.
ENDS_PER_TASK = 50_000

_AREAS = FLOOR_AREAS | SITE_AREAS
_SITE_HOUR_KEYS = ("chunk", "location_id")


def visitor_journeys(frames: DataFrame) -> DataFrame:
    """Return one row per visit, keyed by its first point, with its site, duration and coverage.

    ``unseen_seconds`` is the part of ``duration_seconds`` that no camera covered.
    """
    people = materialize(mask_non_person_positions(frames))
    tracks = materialize(_summarise_tracks(people))
    sightings = materialize(_build_sightings(tracks, people))
    visits = with_connected_components(
        sightings, _match_handovers(sightings)
    ).selectExpr(
        "sighting",
        "node",
        "component",
        "location_id",
        "exit.micros - entry.micros AS seen",
    )
    # Count each sighting only once, on its first track.
    is_first_track = col("node") == _track_key()
    first_node = F.min("node")
    entry = F.min("entry")
    exit_ = F.max("exit")
    duration = exit_["micros"] - entry["micros"]
    return (
        tracks.join(visits, "sighting")
        .groupBy("component", "location_id")
        .agg(
            first_node["record_id"].alias("record_id"),
            first_node["object_index"].alias("object_index"),
            timestamp_micros(entry["micros"]).alias("started_at"),
            timestamp_micros(exit_["micros"]).alias("ended_at"),
            (duration / SECOND).alias("duration_seconds"),
            ((duration - F.sum(when(is_first_track, col("seen")))) / SECOND).alias(
                "unseen_seconds"
            ),
            entry["floor_id"].alias("first_floor_id"),
            exit_["floor_id"].alias("last_floor_id"),
            count_distinct("floor_id").alias("floors"),
            count_distinct("camera_id").alias("cameras"),
            count_if(is_first_track).alias("sightings"),
            count("*").alias("tracks"),
            F.sum("points").alias("points"),
        )
        .drop("component")
    )


def _summarise_tracks(people: DataFrame) -> DataFrame:
    """Return each track with its ``entry``, ``exit`` and the ``sighting`` it belongs to."""
    columns = ("track", *VIEW_KEY, "frame_time", "x", "y")
    point = struct("micros", "floor_id", "x", "y")
    tracks = group_simultaneous_tracks(
        build_tracks(people)
        .select(*columns)
        .unionByName(chain_untracked(people).select(*columns)),
        count("*").alias("points"),
        F.min(point).alias("entry"),
        F.max(point).alias("exit"),
    )
    return tracks.withColumnRenamed("component", "sighting")


def _track_key() -> Column:
    started = unix_micros("track.started_at").alias("started")
    return struct(started, "track.record_id", "track.object_index")


def _build_sightings(tracks: DataFrame, people: DataFrame) -> DataFrame:
    """Return each sighting with its ``entry``, ``exit`` and its floor's latest reported site.

    ``node`` is the key of the first track, which makes tie-breaking independent of partitioning.
    """
    latest_site = max_by("location_id", struct(*FRAME_ORDER)).alias("location_id")
    endpoints = (F.min("entry").alias("entry"), F.max("exit").alias("exit"))
    spans = tracks.groupBy("sighting", "floor_id").agg(
        F.min(_track_key()).alias("node"), *endpoints
    )
    return join_lookup(spans, people.groupBy("floor_id").agg(latest_site), ["floor_id"])


def _match_handovers(sightings: DataFrame) -> DataFrame:
    """Return edges linking sightings to their most plausible successors."""
    matches = materialize(
        match_greedily(
            _filter_feasible_handovers(_generate_handover_candidates(sightings))
        )
    )
    return matches.union(
        match_greedily(_filter_feasible_handovers(_leftovers(sightings, matches)))
    )


def _filter_feasible_handovers(candidates: DataFrame) -> DataFrame:
    """Return weighted edges for the entries reachable in time from their paired exit (``gone``)."""
    time_gap = col("micros") - col("gone.micros")
    floor_change_time = when(
        col("floor_id") != col("gone.floor_id"), MIN_FLOOR_CHANGE_TIME
    ).otherwise(0)
    travel_time = (
        floor_change_time + distance("gone", here()) / BRISK_WALK_SPEED * SECOND
    )
    return (
        candidates.filter(
            time_gap.between(
                travel_time - POSITION_ERROR / BRISK_WALK_SPEED * SECOND, MAX_BLIND_TIME
            )
        )
        .filter(time_gap > 0)
        .select("location_id", "gone.node", "node", time_gap + travel_time)
        .toDF("group", "a", "b", "cost")
    )


def _leftovers(sightings: DataFrame, handovers: DataFrame) -> DataFrame:
    """Pair each unmatched entry with every unmatched exit within the time and distance limits."""

    def get_unmatched(endpoint: str, edge_column: str) -> DataFrame:
        unmatched = sightings.join(
            handovers.select(col(edge_column).alias("node")), "node", "left_anti"
        )
        return materialize(unmatched.select("location_id", "node", f"{endpoint}.*"))

    half_window = MAX_BLIND_TIME // 2
    radius = BRISK_WALK_SPEED * MAX_BLIND_TIME / SECOND + POSITION_ERROR
    exits = get_unmatched("exit", "a").withColumn("moment", col("micros") + half_window)
    entries = get_unmatched("entry", "b").withColumn("moment", col("micros"))
    pairs = proximity_join(
        exits,
        entries,
        ["location_id"],
        {"moment": half_window, "x": radius, "y": radius},
    )
    return pairs.select("location_id", col("a").alias("gone"), "b.*")


def _generate_handover_candidates(sightings: DataFrame) -> DataFrame:
    """Pair each entry with the latest unmatched exit (``gone``) in each of its areas.

    A pairing depends only on the events between the exit and the entry, so a site-hour with a
    ``MAX_BLIND_TIME`` lookback contains all the data for its feasible candidates, and one shuffle
    serves all area sizes. Each size runs as a separate branch of the plan to keep sorts small.
    """
    events = sightings.unpivot(
        ["location_id", "node"], ["entry", "exit"], "side", "spot"
    )
    chunks = assign_overlapping_chunks(
        events, col("spot.micros"), HOUR, look_back=MAX_BLIND_TIME
    )
    small_groups, large_groups = split_by_group_size(
        chunks, _SITE_HOUR_KEYS, ENDS_PER_TASK
    )
    partitioned = small_groups.repartition(
        events.count() // ENDS_PER_TASK + 1, *_SITE_HOUR_KEYS
    )
    branches = [
        _match_latest_exits(_assign_areas(partitioned, [size]), scan_short)
        for size in _AREAS
    ]
    if not large_groups.isEmpty():
        branches.append(_match_latest_exits(_assign_areas(large_groups, _AREAS), scan))
    return reduce(DataFrame.unionByName, branches)


def _assign_areas(events: DataFrame, side_lengths: Iterable[float]) -> DataFrame:
    """Assign each entry and exit an ``area`` and effective time (``moment``) per area size."""
    area_settings = (
        struct_of(size=lit(float(side)), wait=lit(_AREAS[side] * SECOND))
        for side in side_lengths
    )
    size = col("size")
    is_exit = col("side") == "exit"
    floor = (
        when(size.isin(*FLOOR_AREAS), col("floor_id")).otherwise("ALL").alias("floor")
    )
    return events.select("*", "spot.*", inline(array(*area_settings))).select(
        struct(*cell(size), size, "location_id", floor).alias("area"),
        (col("micros") + when(is_exit, col("wait")).otherwise(0)).alias("moment"),
        is_exit.alias("is_exit"),
        *_SITE_HOUR_KEYS,
        "at_home",
        "node",
        "spot.*",
    )


def _match_latest_exits(
    events: DataFrame, scan_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Return each entry with the latest unmatched exit in its area as ``gone``.

    This is bracket matching: an entry closes the latest exit at the same depth, the running count
    of exits minus entries. It takes two sorts and avoids pairwise comparisons in crowded areas.
    """
    is_exit = col("is_exit")
    delta = when(is_exit, 1).otherwise(-1)
    # Reverse the order of simultaneous entries so people in a group each match their own exit.
    sort_keys = ("moment", "is_exit", delta * col("x"), delta * col("y"), "node")
    with_counts = scan_fn(
        events, [*_SITE_HOUR_KEYS, "area"], sort_keys, missing=sum_before(delta)
    )
    with_depth = with_counts.withColumn("depth", col("missing") + is_exit.cast("int"))
    prev_event = previous_row("node", "micros", "floor_id", "x", "y")
    paired = scan_fn(
        with_depth, [*_SITE_HOUR_KEYS, "area", "depth"], sort_keys, gone=prev_event
    )
    return paired.filter(~is_exit & col("at_home"))
