"""Estimate the shift between the positions that two cameras report for the same object.

Correspondences between their simultaneous points are unknown, so every such pair votes for its
displacement. Votes from different objects scatter, while those from the same object peak at the
true shift. Votes count once per grid cell, or two static mannequins would outvote all visitors.
"""

import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    flatten,
    floor,
    greatest,
    hypot,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    shiftleft,
    size,
    struct,
    when,
)

from floorstream.distributed.lookups import join_lookup, top_n_per_key
from floorstream.distributed.moments import split_for_time_join
from floorstream.functions.geometry import cell
from floorstream.operators.frames import VIEW_KEY, timed_frames
from floorstream.operators.overlap import (
    TIME_TOLERANCE,
    DISTANCE_TOLERANCE,
    footprint_overlap,
    timed_points,
)
from floorstream.storage.scratch import materialize

PLACE_SIZE = 0.5
MIN_PLACES = 5

_CAMERA_PAIR_KEY = ["floor_id", "camera_a", "camera_b"]
_VIEW_PAIR_KEY = ["view_a", "view_b"]
_BIN_KEY = ["bin_x", "bin_y"]
# Bins overlap by half, so one peak spans at most nine. The next-ranked bin gives the noise level.
_RIVAL_PLACE = 10


def camera_shifts(frames: DataFrame, max_shift: float = 10) -> DataFrame:
    """Return each floor's camera pairs that have a consistent shift or overlapping footprints.

    ``shift_x`` and ``shift_y`` are the displacement from camera a's point to camera b's, averaged
    over the ``pairs`` in the peak bin. ``places`` counts the grid cells those pairs were seen in.
    ``status`` is ``aligned`` if the shift is small enough to match the two cameras' points,
    otherwise ``shifted``. It is ``unmatched``, with null metrics, if there is no clear peak within
    ``max_shift`` metres per axis.
    """
    order = [desc("places"), desc("pairs"), *_BIN_KEY]
    peak_bin = min_by(struct("places", "pairs", "shift_x", "shift_y"), "place")
    noise_level = F.max(when(col("place") == _RIVAL_PLACE, col("places")))
    views = _index_views(frames)
    consistent_shifts = (
        top_n_per_key(
            _aggregate_shift_votes(frames, views, max_shift),
            _VIEW_PAIR_KEY,
            order,
            _RIVAL_PLACE,
        )
        .groupBy(*_VIEW_PAIR_KEY)
        .agg(peak_bin.alias("fullest"), noise_level.alias("rival"))
        .filter(col("fullest.places") >= greatest(2 * col("rival"), lit(MIN_PLACES)))
        .join(views.toDF("floor_id", "camera_a", "view_a"), "view_a")
        .join(views.drop("floor_id").toDF("camera_b", "view_b"), "view_b")
        .select(*_CAMERA_PAIR_KEY, "fullest.*")
    )
    status = (
        when(isnull("places"), "unmatched")
        .when(hypot("shift_x", "shift_y") <= DISTANCE_TOLERANCE, "aligned")
        .otherwise("shifted")
    )
    overlapping_pairs = footprint_overlap(frames).select(*_CAMERA_PAIR_KEY)
    return consistent_shifts.join(
        overlapping_pairs, _CAMERA_PAIR_KEY, "full"
    ).withColumn("status", status)


def _index_views(frames: DataFrame) -> DataFrame:
    """Assign an order-preserving surrogate key, ``view``, as the ids would dominate a vote's size."""
    views = timed_frames(frames).select(*VIEW_KEY).distinct().orderBy(*VIEW_KEY)
    return materialize(views.withColumn("view", monotonically_increasing_id()))


def _aggregate_shift_votes(
    frames: DataFrame, views: DataFrame, max_shift: float
) -> DataFrame:
    """Aggregate ``places``, ``pairs`` and the mean shift per view pair and bin.

    Votes are pre-aggregated per bin quadrant, and each quadrant is exploded to its four bins only
    after the last shuffle. ``max_shift`` bounds the number of quadrants per view pair, regardless
    of recording length.
    """
    points = join_lookup(timed_points(frames), views, VIEW_KEY).select(
        "floor_id", "view", "micros", "x", "y"
    )
    time_buckets = split_for_time_join(points, ["floor_id"], TIME_TOLERANCE)
    votes = time_buckets.pairs({"x": max_shift, "y": max_shift}, ("view", operator.lt))
    pair_count = col("a.weight") * col("b.weight")
    half_bins, sums, shifts = [], [], []
    for axis in "xy":
        displacement = col(f"b.{axis}") - col(f"a.{axis}")
        half_bins.append(floor(displacement / DISTANCE_TOLERANCE).alias(f"half_{axis}"))
        sums.append(F.sum(displacement * pair_count).alias(f"sum_{axis}"))
        shifts.append((F.sum(f"sum_{axis}") / F.sum("pairs")).alias(f"shift_{axis}"))
    # The cell indices of a valid position fit in 32 bits each.
    cell_x, cell_y = cell(PLACE_SIZE, "a")
    distinct_cells = collect_set(shiftleft(cell_x, 32) + cell_y).alias("places")
    quadrants = (
        votes.groupBy(
            col("a.view").alias("view_a"), col("b.view").alias("view_b"), *half_bins
        )
        .agg(distinct_cells, F.sum(pair_count).alias("pairs"), *sums)
        .repartition(*_VIEW_PAIR_KEY)
    )
    for axis in "xy":
        half_bin = col(f"half_{axis}")
        quadrants = quadrants.withColumn(
            f"bin_{axis}", explode(array(half_bin, half_bin + 1))
        )
    cell_count = size(array_distinct(flatten(collect_list("places")))).cast("bigint")
    bins = quadrants.groupBy(*_VIEW_PAIR_KEY, *_BIN_KEY)
    return bins.agg(cell_count.alias("places"), F.sum("pairs").alias("pairs"), *shifts)
