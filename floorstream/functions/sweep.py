"""Neighbour search among the points of a single frame.

Each frame is one row, so its points can be compared without a shuffle. Points are sorted by ``x``,
and binary search narrows each point's candidates to the ``x`` range within the search radius.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_min,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    transform,
    try_element_at,
    when,
)

from floorstream.functions import ColumnOrName, struct_of
from floorstream.functions.geometry import distance, is_valid_position

# Up to this many points, a linear scan is cheaper than binary search.
_SMALL_ARRAY_SIZE = 16
# Pads the search range so floating-point error never excludes a point on the boundary.
_RADIUS_MARGIN_FACTOR = 1.001


def sorted_points(
    objects: ColumnOrName, keep: Callable[[Column], Column] | None = None
) -> Column:
    """Return a frame's valid world positions as ``(x, y, object_index)``, sorted by ``x``.

    ``keep`` is an optional predicate that further filters the detections.
    """

    def to_point(detection: Column, index: Column) -> Column:
        position = detection["world_coordinates"]
        is_included = (
            is_valid_position(position) & keep(detection)
            if keep
            else is_valid_position(position)
        )
        return when(
            is_included, struct_of(x=position["x"], y=position["y"], object_index=index)
        )

    return sort_array(array_compact(transform(objects, to_point)))


def candidate_points(points: Column, centre: Column, radius: Column | float) -> Column:
    """Return a slice of the sorted points that includes all within ``radius`` of ``centre``."""
    padded_radius = radius * _RADIUS_MARGIN_FACTOR
    start = _bisect_right(points, centre["x"] - padded_radius)
    end = _bisect_right(points, centre["x"] + padded_radius)
    candidates = F.slice(points, start + 1, end - start)
    return when(size(points) > _SMALL_ARRAY_SIZE, candidates).otherwise(points)


def nearest_point(points: Column, centre: Column, radius: float) -> Column:
    """Return ``(distance, object_index, x, y)`` for the nearest point within ``radius``, or null.

    Ties are broken by the lowest ``object_index``.
    """

    def match_within_radius(candidate: Column) -> Column:
        dist = distance(centre, candidate)
        fields = {name: candidate[name] for name in ("object_index", "x", "y")}
        return when(dist <= radius, struct_of(distance=dist, **fields))

    return array_min(
        transform(candidate_points(points, centre, radius), match_within_radius)
    )


def _bisect_right(points: Column, x: Column) -> Column:
    """Count the sorted points at or left of ``x`` by bitwise binary search, highest bit first."""

    def try_set_bit(acc: Column, bit: Column) -> Column:
        probe_index = acc + F.pow(2, bit).cast("int")
        return when(
            try_element_at(points, probe_index)["x"] <= x, probe_index
        ).otherwise(acc)

    bits = sequence(log2(size(points)).cast("int"), lit(0))
    return aggregate(bits, lit(0), try_set_bit)
