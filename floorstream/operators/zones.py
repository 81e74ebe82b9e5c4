"""Floor zone operators: compute zone visits and redact detections in private zones.

A zone is **valid** if its floor ID is a UUID and its outline has at least three vertices, all valid.
It **contains** the local positions on its boundary, and those inside by the even-odd rule.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    exists,
    explode,
    floor,
    forall,
    greatest,
    inline,
    least,
    lit,
    log,
    max_by,
    sequence,
    size,
    struct,
    transform,
    when,
)

from floorstream.distributed.lookups import join_lookup
from floorstream.distributed.sequences import (
    last_before,
    previous_row,
    scan,
    sum_before,
)
from floorstream.functions import is_true, struct_of
from floorstream.functions.geometry import cell, here, is_valid_position
from floorstream.functions.text import canonical_id
from floorstream.functions.times import SECOND, micros_between
from floorstream.operators.frames import POINT_KEY, VIEW_KEY
from floorstream.operators.stored import FLOOR, DocumentKind
from floorstream.operators.tracks import track_points
from floorstream.schema import XY_TYPE
from floorstream.storage.scratch import materialize

PRIVATE = "private"
# Each zone is indexed at the finest level of a hierarchical grid whose cells are at least as wide
# as the zone. The cell size starts at one metre and grows by this factor at each level.
_GRID_STEP = 8

_ZONE_COLUMNS = ("zone_id", "zone_name", "zone_kind")
_GRID_CELL_KEY = ("floor_id", "cell_size", "cell_x", "cell_y")


def valid_zones(zones: DataFrame) -> DataFrame:
    """Return the valid zones with their ``floor_id`` and a ``shape`` for :func:`holds`."""
    closed_ring = concat("outline", F.slice("outline", 1, 1))
    shape = struct_of(
        low=struct_of(x=array_min("outline.x"), y=array_min("outline.y")),
        high=struct_of(x=array_max("outline.x"), y=array_max("outline.y")),
        xs=closed_ring["x"],
        ys=closed_ring["y"],
    )
    is_polygon = (size("outline") >= 3) & forall(
        "outline", lambda vertex: is_valid_position(vertex)
    )
    floor_id = canonical_id("floor_text").alias("floor_id")
    polygons = zones.filter(is_polygon).select(
        *_ZONE_COLUMNS, floor_id, shape.alias("shape")
    )
    return polygons.filter("floor_id IS NOT NULL")


def holds(shape: Column, position: Column) -> Column:
    """Return a point-in-polygon predicate that is never null, and false for an invalid position."""
    x = position["x"]
    y = position["y"]
    xs = shape["xs"]
    ys = shape["ys"]

    def is_in_range(value: Column, low: Column, high: Column) -> Column:
        return (low <= value) & (value <= high)

    def is_between(value: Column, a: Column, b: Column) -> Column:
        return is_in_range(value, least(a, b), greatest(a, b))

    def cross_product(i: Column, j: Column) -> Column:
        return (xs[j] - xs[i]) * (y - ys[i]) - (ys[j] - ys[i]) * (x - xs[i])

    # Each edge runs from vertex ``i - 1`` to vertex ``i``, whose y coordinate is ``end_y``.
    def is_on_edge(end_y: Column, i: Column) -> Column:
        in_edge_bbox = is_between(y, ys[i - 1], end_y) & is_between(x, xs[i - 1], xs[i])
        return when(i > 0, in_edge_bbox & (cross_product(i - 1, i) == 0)).otherwise(
            False
        )

    def crosses_ray(end_y: Column, i: Column) -> Column:
        ends_above = end_y > y
        return when(
            i > 0,
            ((ys[i - 1] > y) != ends_above)
            & ((cross_product(i - 1, i) > 0) == ends_above),
        )

    low, high = shape["low"], shape["high"]
    is_inside = size(F.filter(ys, crosses_ray)) % 2 == 1
    in_bbox = is_true(
        is_in_range(x, low["x"], high["x"]) & is_in_range(y, low["y"], high["y"])
    )
    return in_bbox & (is_inside | (size(F.filter(ys, is_on_edge)) > 0))


def join_zones(
    df: DataFrame, zones: DataFrame, came_from: str | None = None
) -> DataFrame:
    """Join each row to the zones that contain it, by ``floor_id`` and local ``x`` and ``y``.

    If ``came_from`` names a column with the previous position, join instead to each zone that
    contains exactly one of the two positions; ``enters`` is true if that is the current one.

    Each row is tested only against the zones indexed in its cells at each of its floor's grid levels.
    """
    prev_position = col(came_from) if came_from else lit(None).cast(XY_TYPE)

    def get_cell(position: Column) -> Column:
        return struct(*cell(col("cell_size"), position))

    def check_containment(zone: Column) -> Column:
        return struct_of(
            **{name: zone[name] for name in _ZONE_COLUMNS},
            was_inside=exists(
                zone["shapes"], lambda shape: holds(shape, prev_position)
            ),
            is_inside=exists(zone["shapes"], lambda shape: holds(shape, here())),
        )

    cell_sizes, grid_index = _build_grid_index(valid_zones(zones))
    with_cell_size = join_lookup(df, cell_sizes, ["floor_id"]).withColumn(
        "cell_size", explode("cell_size")
    )
    lookup_cells = array_distinct(array(get_cell(prev_position), get_cell(here())))
    with_cells = with_cell_size.select("*", inline(lookup_cells)).filter(
        "cell_x IS NOT NULL"
    )
    crossed_zones = F.filter(
        transform("zones", check_containment),
        lambda zone: zone["was_inside"] != zone["is_inside"],
    )
    # A zone may be indexed in both cells; match only the contained position's to avoid duplicates.
    contained_position = when(col("is_inside"), here()).otherwise(prev_position)
    direction_columns = [col("is_inside").alias("enters")] if came_from else []
    return (
        join_lookup(with_cells, grid_index, _GRID_CELL_KEY)
        .select("*", inline(crossed_zones))
        .filter(struct("cell_x", "cell_y") == get_cell(contained_position))
        .select(*df.columns, *_ZONE_COLUMNS, *direction_columns)
    )


def zone_visits(frames: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per maximal run of a track's points in a zone, keyed by its first point.

    Points without a local position are skipped. A visit ends at the track's next point outside
    the zone, or else at its last point. ``visit_number`` numbers the visits per track and zone.

    Only zone entries and exits are kept, so a visit of any length shuffles two rows.
    """
    entry_columns = (*POINT_KEY, *VIEW_KEY, "zone_name", "zone_kind")
    entry = when(col("enters"), struct(*entry_columns)).alias("entry")
    crossings = join_zones(_track_steps(frames), zones, came_from="before")
    paired_crossings = scan(
        materialize(
            crossings.select(
                "track", "zone_id", "number", "enters", "frame_time", entry
            )
        ),
        ["track", "zone_id"],
        ["number", "enters"],
        first=previous_row("number", "frame_time", "entry"),
        visit_number=sum_before(col("enters").cast("int")),
    )
    return paired_crossings.filter("NOT enters").select(
        "zone_id",
        "first.entry.*",
        "visit_number",
        (col("number") - col("first.number")).alias("points"),
        col("first.frame_time").alias("entered_at"),
        col("frame_time").alias("left_at"),
        (micros_between("first.frame_time", "frame_time") / SECOND).alias(
            "dwell_seconds"
        ),
    )


def redact_private_zones(
    documents: DataFrame, kind: DocumentKind, zones: DataFrame
) -> DataFrame:
    """Remove each document's positions and detections that fall in a private zone of its floor.

    Floor positions are converted to local coordinates using the floor's origin. All other data
    and its order are preserved, including entries that become empty.
    """

    def is_public(item: Column) -> Column:
        if kind is FLOOR:
            origin = col("world_coordinates")
            position = struct_of(x=item["x"] - origin["x"], y=item["y"] - origin["y"])
        else:
            position = item["local_coordinates"]
        return ~is_true(exists("shapes", lambda shape: holds(shape, position)))

    def redact_entry(entry: Column) -> Column:
        return entry.withField(kind.items, F.filter(entry[kind.items], is_public))

    private_zones = valid_zones(zones.filter(col("zone_kind") == PRIVATE))
    shapes_by_floor = private_zones.groupBy("floor_id").agg(
        collect_list("shape").alias("shapes")
    )
    with_shapes = join_lookup(documents, shapes_by_floor, ["floor_id"], "left")
    redacted = with_shapes.withColumn(
        kind.history, transform(kind.history, redact_entry)
    )
    return redacted.select(*documents.columns)


def _track_steps(frames: DataFrame) -> DataFrame:
    """Return track positions (local) with a sequence ``number`` and the previous one as ``before``.

    ``before`` is null for a track's first step. A sentinel step with a null position is appended
    at the time of the last step to close any open visits.
    """
    has_position = is_valid_position("local_coordinates")
    tracks = track_points(
        frames,
        "local_coordinates",
        before=last_before(
            when(has_position, struct("frame_time", "local_coordinates.*"))
        ),
        number=sum_before(has_position.cast("int")),
    )
    is_same_track = col("before.frame_time") >= col("track.started_at")
    prev_position = when(is_same_track, struct("before.x", "before.y")).alias("before")
    steps = tracks.filter(has_position).select(
        "track",
        *VIEW_KEY,
        *POINT_KEY,
        "number",
        "frame_time",
        "local_coordinates.*",
        prev_position,
    )
    sentinel_steps = steps.groupBy("track", *VIEW_KEY).agg(
        (F.max("number") + 1).alias("number"),
        F.max("frame_time").alias("frame_time"),
        struct_of(x=max_by("x", "number"), y=max_by("y", "number")).alias("before"),
    )
    return steps.unionByName(materialize(sentinel_steps), allowMissingColumns=True)


def _build_grid_index(zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Index valid zones; return each floor's cell sizes and the candidate ``zones`` per cell.

    A zone with multiple input rows is indexed once, with all of its ``shapes``.
    """
    merged = zones.groupBy("floor_id", *_ZONE_COLUMNS).agg(
        collect_set("shape").alias("shapes")
    )
    low = {axis: array_min(f"shapes.low.{axis}") for axis in "xy"}
    high = {axis: array_max(f"shapes.high.{axis}") for axis in "xy"}
    max_extent = greatest(high["x"] - low["x"], high["y"] - low["y"], lit(1))
    cell_size = F.pow(_GRID_STEP, ceil(log(float(_GRID_STEP), max_extent)))
    indexed = materialize(merged.withColumn("cell_size", cell_size))
    cell_sizes = indexed.groupBy("floor_id").agg(
        collect_set("cell_size").alias("cell_size")
    )
    for axis in "xy":
        min_cell, max_cell = (
            floor(bound[axis] / col("cell_size")) for bound in (low, high)
        )
        indexed = indexed.withColumn(
            f"cell_{axis}", explode(sequence(min_cell, max_cell))
        )
    zone_list = collect_list(struct(*_ZONE_COLUMNS, "shapes"))
    return cell_sizes, indexed.groupBy(*_GRID_CELL_KEY).agg(zone_list.alias("zones"))
