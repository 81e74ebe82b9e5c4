"""Data quality checks for crowded, duplicate, static or malformed detections that distort counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    array_remove,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    size,
    transform,
    when,
    xxhash64,
)

from floorstream.distributed.lookups import join_lookup
from floorstream.functions import evaluate_once, struct_of
from floorstream.functions.geometry import (
    CORNERS,
    box_iou,
    distance,
    has_corners,
    is_valid_box,
    is_valid_position,
)
from floorstream.functions.sweep import sorted_points, candidate_points
from floorstream.functions.times import HOUR, period_number, period_start, utc_date
from floorstream.operators.frames import (
    VIEW_KEY,
    detections,
    distinct_frames,
    timed_frames,
    valid_frames,
)
from floorstream.schema import IMAGE_HEIGHT, IMAGE_WIDTH
from floorstream.storage.scratch import materialize

_DUPLICATES_TYPE = "array<struct<object_index: int, kept_index: int, overlap: double>>"


def close_pairs(frames: DataFrame, max_distance: float = 1.5) -> DataFrame:
    """Count same-frame point pairs within ``max_distance``, per floor, camera and hour.

    Pairs are never materialized. Each point scans a search radius that also covers the frame's
    closest pair, whose distance is at most that of any two points adjacent in ``x``.
    """
    points = col("points")
    point_count = size("points").cast("bigint")

    def compute_neighbour_stats(point: Column) -> Column:
        def update_stats(acc: Column, other: Column) -> Column:
            pair_distance = distance(point, other)
            neighbour_count = acc["near"] + (pair_distance <= max_distance).cast("int")
            updated = struct_of(
                near=neighbour_count, nearest=least(acc["nearest"], pair_distance)
            )
            return when(other["object_index"] == point["object_index"], acc).otherwise(
                updated
            )

        initial_stats = struct_of(near=lit(0), nearest=lit(None).cast("double"))
        return aggregate(
            candidate_points(points, point, col("reach")), initial_stats, update_stats
        )

    adjacent_distances = transform(
        points, lambda point, index: distance(point, get(points, index + 1))
    )
    total_neighbours = aggregate(
        "around.near", lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return (
        distinct_frames(frames, "world_coordinates")
        .filter("object_count > 1")
        .withColumn("points", evaluate_once(sorted_points("objects")))
        .filter(point_count > 1)
        .withColumn(
            "reach",
            evaluate_once(greatest(lit(max_distance), array_min(adjacent_distances))),
        )
        .withColumn("around", evaluate_once(transform(points, compute_neighbour_stats)))
        .groupBy(*VIEW_KEY, period_start("frame_time", HOUR).alias("hour_start"))
        .agg(
            (F.sum(point_count * (point_count - 1)) / 2).cast("bigint").alias("pairs"),
            (F.sum(total_neighbours) / 2).cast("bigint").alias("close_pairs"),
            F.sum(size(array_remove("around.near", 0))).alias("close_points"),
            count_if(array_max("around.near") > 0).alias("close_frames"),
            F.min(array_min("around.nearest")).alias("min_distance"),
        )
    )


def duplicate_boxes(frames: DataFrame) -> DataFrame:
    """Return the detections in valid frames that duplicate another box in the same frame."""
    multi_object_frames = valid_frames(frames, "bbox").filter("object_count > 1")
    return with_duplicate_boxes(multi_object_frames).select(
        "record_id", inline("duplicates")
    )


def with_duplicate_boxes(frames: DataFrame, min_overlap: float = 0.5) -> DataFrame:
    """Add ``duplicates``, the boxes that greedy non-maximum suppression drops from each frame.

    Valid boxes are processed in order. A box is dropped if its IoU (``overlap``) with a kept box is
    at least ``min_overlap``; ``kept_index`` identifies the first such box. Each decision depends on
    the earlier ones, so this runs as a fold within the frame's row, with no shuffle.
    """

    def apply_nms_step(acc: Column, box: Column) -> Column:
        def match_duplicate(kept_box: Column) -> Column:
            iou = box_iou(kept_box["bbox"], box["bbox"])
            duplicate = struct_of(
                object_index=box["place"], kept_index=kept_box["place"], overlap=iou
            )
            return when(iou >= min_overlap, duplicate)

        kept_boxes = acc["kept"]
        duplicates = acc["dropped"]
        first_match = array_min(transform(kept_boxes, match_duplicate))
        state_if_kept = struct_of(
            kept=concat(kept_boxes, array(box)), dropped=duplicates
        )
        state_if_dropped = struct_of(
            kept=kept_boxes, dropped=concat(duplicates, array(first_match))
        )
        return when(first_match.isNull(), state_if_kept).otherwise(state_if_dropped)

    indexed_boxes = transform(
        "objects.bbox", lambda bbox, index: struct_of(place=index, bbox=bbox)
    )
    initial_state = struct_of(
        kept=F.slice("boxes", 1, 0), dropped=array().cast(_DUPLICATES_TYPE)
    )
    return (
        frames.withColumn(
            "boxes", F.filter(indexed_boxes, lambda box: is_valid_box(box["bbox"]))
        )
        .withColumn(
            "outcome", evaluate_once(aggregate("boxes", initial_state, apply_nms_step))
        )
        .withColumn("duplicates", col("outcome.dropped"))
        .drop("boxes", "outcome")
    )


def static_boxes(frames: DataFrame) -> DataFrame:
    """Return boxes that a camera repeatedly reports at identical pixels, such as mannequins and posters."""
    deduped_frames = distinct_frames(frames, "bbox").select(
        *VIEW_KEY, "frame_time", "objects"
    )
    return find_static_boxes(materialize(deduped_frames))


def find_static_boxes(
    deduped_frames: DataFrame, min_share: float = 0.25, min_hours: int = 2
) -> DataFrame:
    """Find boxes seen in at least ``min_share`` of a view's distinct frames and ``min_hours`` distinct hours.

    Nearly all boxes are rare, so they are prefiltered by hash count. A hash is at least as frequent
    as any of its boxes, and only boxes with frequent hashes are shuffled and counted exactly.
    """
    boxes = (
        join_lookup(
            deduped_frames,
            deduped_frames.groupBy(*VIEW_KEY).agg(count("*").alias("total")),
            VIEW_KEY,
        )
        .withColumn("box", explode(array_distinct("objects.bbox")))
        .filter(has_corners("box"))
        .withColumn("hash", xxhash64(*VIEW_KEY, "box"))
    )
    frequent_hashes = (
        boxes.groupBy("hash")
        .agg(count("*").alias("frames"), F.min("total").alias("total"))
        .filter(
            (col("frames") >= min_hours) & (col("frames") / col("total") >= min_share)
        )
    )
    recurring_boxes = (
        join_lookup(boxes, frequent_hashes.select("hash"), ["hash"])
        .groupBy(*VIEW_KEY, "total", *(f"box.{corner}" for corner in CORNERS))
        .agg(
            count("*").alias("frames"),
            count_distinct(period_number("frame_time", HOUR)).alias("hours_seen"),
            F.min("frame_time").alias("first_seen"),
            F.max("frame_time").alias("last_seen"),
        )
        .filter(col("hours_seen") >= min_hours)
    )
    return (
        recurring_boxes.withColumn("frame_share", col("frames") / col("total"))
        .filter(col("frame_share") >= min_share)
        .select(
            *VIEW_KEY,
            *CORNERS,
            "frames",
            "frame_share",
            "hours_seen",
            "first_seen",
            "last_seen",
        )
    )


def with_geometry_faults(
    detection_rows: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Add ``box_fault`` and ``position_fault`` to detections; each is null if its checks pass.

    A world position should be the floor's origin plus the local position, within ``tolerance``.
    """
    is_out_of_bounds = (
        (least("bbox.tlx", "bbox.tly") < 0)
        | (col("bbox.brx") > IMAGE_WIDTH)
        | (col("bbox.bry") > IMAGE_HEIGHT)
    )
    box_fault = (
        when(~has_corners("bbox"), "missing")
        .when(~is_valid_box("bbox"), "inverted")
        .when(is_out_of_bounds, "outside")
    )
    origin = col("location.world_coordinates")
    local = col("local_coordinates")
    world = col("world_coordinates")
    has_valid_positions = (
        is_valid_position(origin) & is_valid_position(local) & is_valid_position(world)
    )
    error = greatest(
        *(F.abs(world[axis] - (origin[axis] + local[axis])) for axis in "xy")
    )
    position_fault = when(~has_valid_positions, "unchecked").when(
        error > tolerance, "shifted"
    )
    return detection_rows.withColumns(
        {"box_fault": box_fault, "position_fault": position_fault}
    )


def geometry_audit(frames: DataFrame) -> DataFrame:
    """Count detections with an invalid box or an inconsistent position, per camera and UTC day."""
    detection_rows = detections(
        timed_frames(frames, "bbox", "local_coordinates", "world_coordinates")
    )
    box_fault = col("box_fault")
    position_fault = col("position_fault")
    shifted_at = when(position_fault == "shifted", col("frame_time"))
    return (
        with_geometry_faults(detection_rows)
        .groupBy("camera_id", utc_date("frame_time").alias("frame_day"))
        .agg(
            count("*").alias("detections"),
            count_if(box_fault == "missing").alias("missing_boxes"),
            count_if(box_fault == "inverted").alias("inverted_boxes"),
            count_if(box_fault == "outside").alias("outside_boxes"),
            count_if(position_fault == "unchecked").alias("unchecked_positions"),
            count(shifted_at).alias("shifted_positions"),
            F.min(shifted_at).alias("first_shifted_at"),
        )
    )
