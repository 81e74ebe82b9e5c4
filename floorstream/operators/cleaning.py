"""Repair frames and flag non-visitor detections so that counts are reliable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count_if,
    struct,
    transform,
    when,
    zeroifnull,
)

from floorstream.distributed.lookups import join_lookup
from floorstream.distributed.sequences import lower_median
from floorstream.functions import evaluate_once, struct_of
from floorstream.functions.geometry import CORNERS, cell, is_valid_position
from floorstream.functions.text import class_label
from floorstream.functions.times import DAY, MILLISECOND, MINUTE, floor_div, shifted
from floorstream.operators.detection_checks import (
    find_static_boxes,
    with_duplicate_boxes,
)
from floorstream.operators.frames import (
    FRAME_ORDER,
    VIEW_KEY,
    arrival_delay,
    first_copies,
    points,
    timed_frames,
    valid_frames,
)
from floorstream.storage.scratch import materialize

PERSON = "person"
# Clocks drift by seconds and clips are uploaded days late. Outside these bounds a timestamp is wrong.
MIN_PLAUSIBLE_DELAY = -MINUTE
MAX_PLAUSIBLE_DELAY = 30 * DAY

_FRAME_COLUMNS = ("location_id", "floor_id", *FRAME_ORDER)


def categorise_detections(frames: DataFrame) -> DataFrame:
    """Return deduplicated frames with ``id``, ``world_coordinates`` and ``category`` per detection.

    The first matching category applies: ``static`` (one of the view's static boxes), ``doubled``
    (a duplicate box around an object), ``unknown`` (no class), ``other_class`` or ``person``. The
    position is computed as origin plus local position where possible, because reported world
    positions are less reliable.
    """
    timed = timed_frames(
        frames, "id", "type", "bbox", "local_coordinates", "world_coordinates"
    )
    projected = timed.withColumn("objects", transform("objects", _project_detection))
    deduped = materialize(first_copies(projected).select(*_FRAME_COLUMNS, "objects"))
    # The list is bounded: a view has at most four static boxes per detection in its largest frame.
    static_boxes = collect_list(struct(*CORNERS)).alias("dummies")
    joined = join_lookup(
        deduped,
        find_static_boxes(deduped).groupBy(*VIEW_KEY).agg(static_boxes),
        VIEW_KEY,
        "left",
    )
    categorised_objects = evaluate_once(
        transform("objects", _categorise_detection)
    ).alias("objects")
    return with_duplicate_boxes(joined).select(*_FRAME_COLUMNS, categorised_objects)


def mask_non_person_positions(frames: DataFrame) -> DataFrame:
    """Return deduplicated frames with null positions for detections not categorised as ``person``.

    Masked detections stay in the array, so every detection keeps its ``object_index``.
    """

    def mask_position(detection: Column) -> Column:
        position = when(detection["category"] == PERSON, detection["world_coordinates"])
        return struct_of(id=detection["id"], world_coordinates=position)

    return categorise_detections(frames).withColumn(
        "objects", transform("objects", mask_position)
    )


def people_heatmap(frames: DataFrame, cell_size: float = 1) -> DataFrame:
    """Count points per floor and cell, separating people from the other detection categories."""
    categories = (PERSON, "other_class", "unknown", "static", "doubled")
    counts = (
        count_if(col("category") == name).alias(f"{name}_points") for name in categories
    )
    return (
        points(categorise_detections(frames))
        .groupBy("floor_id", *cell(cell_size))
        .agg(*counts)
    )


def impute_frame_times(frames: DataFrame) -> DataFrame:
    """Impute a timestamp for each valid frame whose time is ``missing``, ``future`` or ``ancient``.

    The imputed value is the arrival time minus the server's median plausible delay, in whole
    milliseconds. The delay defaults to 0 if the server has no plausible delays.
    """
    valid = valid_frames(frames)
    delay = arrival_delay()
    fault = (
        when(delay.isNull(), "missing")
        .when(delay < MIN_PLAUSIBLE_DELAY, "future")
        .when(delay > MAX_PLAUSIBLE_DELAY, "ancient")
    )
    median_delays = lower_median(
        valid.filter(fault.isNull()), ["topic"], floor_div(delay, MILLISECOND)
    )
    return join_lookup(
        valid.filter(fault.isNotNull()), median_delays, ["topic"], "left"
    ).select(
        "record_id",
        "camera_id",
        "frame_time",
        fault.alias("fault"),
        shifted("received_at", -zeroifnull("median") * MILLISECOND).alias(
            "repaired_time"
        ),
    )


def _project_detection(detection: Column) -> Column:
    """Project a detection to one position and a class-based category to reduce shuffle size."""
    origin = col("location.world_coordinates")
    local = detection["local_coordinates"]
    derived = struct_of(x=origin["x"] + local["x"], y=origin["y"] + local["y"])
    position = when(is_valid_position(derived), derived).otherwise(
        detection["world_coordinates"]
    )
    category = (
        when(class_label(detection["type"]).isNull(), "unknown")
        .when(class_label(detection["type"]) != PERSON, "other_class")
        .otherwise(PERSON)
    )
    return struct_of(
        id=detection["id"],
        bbox=detection["bbox"],
        world_coordinates=position,
        category=category,
    )


def _categorise_detection(detection: Column, place: Column) -> Column:
    category = (
        when(array_contains("dummies", detection["bbox"]), "static")
        .when(array_contains("duplicates.object_index", place), "doubled")
        .otherwise(detection["category"])
    )
    position = detection["world_coordinates"]
    return struct_of(id=detection["id"], world_coordinates=position, category=category)
