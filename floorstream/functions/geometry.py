"""Geometry for floor positions (``x``/``y`` structs, in metres) and bounding boxes (in pixels)."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, greatest, least, sqrt, when

from floorstream.functions import ColumnOrName, as_column, is_true

CORNERS = ("tlx", "tly", "brx", "bry")
MAX_MEASUREMENT = 1e9


def here() -> Column:
    """Build a position struct from the row's ``x`` and ``y`` columns."""
    return F.struct("x", "y")


def is_valid_measurement(value: ColumnOrName) -> Column:
    """Check that a measurement is in range. NaN fails, as Spark orders it above every number."""
    return F.abs(value) <= MAX_MEASUREMENT


def is_valid_position(position: ColumnOrName) -> Column:
    """Check that both coordinates are valid measurements. Never returns null."""
    x, y = _get_fields(position, "x", "y")
    return is_true(is_valid_measurement(x) & is_valid_measurement(y))


def squared_distance(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Compute the squared Euclidean distance between two positions."""
    (ax, ay), (bx, by) = _get_fields(a, "x", "y"), _get_fields(b, "x", "y")
    dx, dy = ax - bx, ay - by
    return dx * dx + dy * dy


def distance(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Compute the Euclidean distance between two positions."""
    return sqrt(squared_distance(a, b))


def cell(
    cell_size: Column | float, position: ColumnOrName | None = None, name: str = "cell"
) -> list[Column]:
    """Return a position's grid cell indices as the columns ``<name>_x`` and ``<name>_y``.

    ``position`` defaults to the row's ``x`` and ``y`` columns.
    """
    x, y = _get_fields(here() if position is None else position, "x", "y")
    return [
        floor(x / cell_size).alias(f"{name}_x"),
        floor(y / cell_size).alias(f"{name}_y"),
    ]


def has_corners(box: ColumnOrName) -> Column:
    """Check that all four corner coordinates of a box are non-null."""
    return reduce(and_, (corner.isNotNull() for corner in _get_fields(box, *CORNERS)))


def is_valid_box(box: ColumnOrName) -> Column:
    """Check that a box has non-null corners and positive width and height. Never returns null."""
    left, top, right, bottom = _get_fields(box, *CORNERS)
    return is_true((left < right) & (top < bottom))


def box_width(box: ColumnOrName) -> Column:
    """Compute the box width as a double to avoid integer overflow."""
    left, right = _get_fields(box, "tlx", "brx")
    return right.cast("double") - left


def box_height(box: ColumnOrName) -> Column:
    """Compute the box height as a double to avoid integer overflow."""
    top, bottom = _get_fields(box, "tly", "bry")
    return bottom.cast("double") - top


def box_centre_x(box: ColumnOrName) -> Column:
    """Compute the x coordinate of the box centre."""
    left, right = _get_fields(box, "tlx", "brx")
    return (left.cast("double") + right) / 2


def box_iou(a: Column, b: Column) -> Column:
    """Compute the intersection over union (IoU) of two valid boxes, from 0 to 1."""
    width = least(a["brx"], b["brx"]).cast("double") - greatest(a["tlx"], b["tlx"])
    height = least(a["bry"], b["bry"]).cast("double") - greatest(a["tly"], b["tly"])
    intersection = width * height
    union = box_width(a) * box_height(a) + box_width(b) * box_height(b) - intersection
    return when((width > 0) & (height > 0), intersection / union).otherwise(0.0)


def _get_fields(struct: ColumnOrName, *names: str) -> list[Column]:
    struct = as_column(struct)
    return [struct[name] for name in names]
