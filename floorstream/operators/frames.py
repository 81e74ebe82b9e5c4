"""Frame validation and deduplication, and the terminology shared by all reports.

* A frame is **valid** if its floor, location and camera ids are UUIDs and it has all the fields that
  the floor and camera documents require. It is **timed** if it has a timestamp.
* **Frame order** is by time, frame id (nulls first in both), camera and ``record_id``.
* Valid frames with the same camera, frame id and time are duplicates, or **copies**. The **distinct
  frames** are the timed frames after deduplication, which keeps the smallest ``record_id``.
* A **point** is the valid world position of a detection.
* A **view** is one camera on one floor.
* **Curated** frames are the output of :func:`curate_frames`. An operator that uses only valid frames
  returns the same result on them, and skips validation and deduplication.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    isnull,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    when,
)

from floorstream.distributed.lookups import join_lookup
from floorstream.distributed.slices import is_sampled
from floorstream.functions import ColumnOrName, struct_of
from floorstream.functions.geometry import is_valid_position
from floorstream.functions.text import canonical_id, is_uuid
from floorstream.functions.times import micros_between
from floorstream.operators.parsing import (
    CORRUPT,
    EMPTY,
    filter_accepted,
    read_frames,
    reject,
    filter_rejected,
)

NO_FLOOR = "no_floor"

FRAME_ORDER = ("frame_time", "frame_id", "camera_id", "record_id")
CAMERA_FRAME_ORDER = ("frame_time", "frame_id", "record_id")
DEDUP_KEY = ("frame_time", "camera_id", "frame_id")
POINT_KEY = ("record_id", "object_index")
VIEW_KEY = ("floor_id", "camera_id")

# Maps each document key to the source field it is canonicalized from.
_KEY_SOURCE_FIELDS = {
    "floor_id": "location.floor",
    "location_id": "location.id",
    "camera_id": "sensor.id",
}
# Referencing only the positions lets Spark prune the other nested detection fields.
_POSITIONS_FIELD = "objects.world_coordinates"


def entity_keys(frames: DataFrame) -> DataFrame:
    """Add the canonical ``floor_id``, ``location_id`` and ``camera_id``, and validate each frame.

    ``reason`` is the first failed check, or null for a valid frame; a reason already set during
    parsing is preserved. ``object_count`` is the number of detections.
    """
    invalid_id_checks = {f"bad_{key}": isnull(key) for key in _KEY_SOURCE_FIELDS}
    rejection_rules = {
        NO_FLOOR: isnull("location.floor"),
        **invalid_id_checks,
        **_missing_field_checks(),
    }
    existing_reason = ["reason"] if "reason" in frames.columns else []
    new_reasons = (
        when(condition, reason) for reason, condition in rejection_rules.items()
    )
    return _with_keys(frames).withColumn(
        "reason", coalesce(*existing_reason, *new_reasons)
    )


def check_messages(messages: DataFrame) -> DataFrame:
    """Parse broker messages into frames with their keys and, if invalid, a rejection ``reason``."""
    return entity_keys(read_frames(messages))


def valid_messages(messages: DataFrame) -> DataFrame:
    """Parse broker messages and return the valid frames, for jobs that don't need rejection reasons."""
    return valid_frames(read_frames(messages))


def require_dedup_key(checked_frames: DataFrame) -> DataFrame:
    """Also reject frames that can't be deduplicated because their frame id or time is null."""
    return reject(
        checked_frames, isnull("frame_id") | isnull("frame_time"), "no_frame_id_or_time"
    )


def quarantine_record() -> Column:
    """Build the ``schema.QUARANTINE`` struct for a message; ``stage`` is the job that rejects it."""
    is_unroutable = col("reason").isin(EMPTY, CORRUPT, NO_FLOOR)
    return struct_of(
        message_id="record_id",
        topic="topic",
        received_at="received_at",
        reason="reason",
        stage=when(is_unroutable, "router").otherwise("analytics"),
        payload_bytes="payload_bytes",
    )


def quarantine(checked_frames: DataFrame, keep_payloads: bool = False) -> DataFrame:
    """Return the rejected messages with their rejection reasons.

    Payloads may contain camera credentials, so they are omitted unless ``keep_payloads`` is set.
    """
    payload_columns = (
        [col("value").cast("binary").alias("payload")] if keep_payloads else []
    )
    return (
        filter_rejected(checked_frames)
        .withColumn("notice", quarantine_record())
        .select("notice.*", *payload_columns)
    )


def valid_frames(frames: DataFrame, *fields: str) -> DataFrame:
    """Return the valid frames, with their keys and ``object_count`` as in :func:`entity_keys`.

    Pass the required detection ``fields`` to avoid reading or shuffling the others.
    """
    valid_df = frames if _is_curated(frames) else _with_keys(_filter_valid(frames))
    return select_detection_fields(valid_df, *fields) if fields else valid_df


def select_detection_fields(frames: DataFrame, *fields: str) -> DataFrame:
    """Keep only the given fields in each detection."""
    field_arrays = (
        col(f"objects.{name}").alias(name) for name in dict.fromkeys(fields)
    )
    return frames.withColumn("objects", arrays_zip(*field_arrays))


def timed_frames(frames: DataFrame, *fields: str) -> DataFrame:
    """Return the valid frames that have a timestamp, including duplicates."""
    return valid_frames(frames, *fields).filter("frame_time IS NOT NULL")


def distinct_frames(frames: DataFrame, *fields: str) -> DataFrame:
    """Return the valid, timed frames with duplicates removed."""
    return first_copies(timed_frames(frames, *fields))


def first_copies(timed_df: DataFrame) -> DataFrame:
    """Deduplicate valid, timed frames, keeping the smallest ``record_id`` and counting ``copies``.

    Partial aggregation merges duplicates before the shuffle, so a heavily resent frame causes no skew.
    Each column is aggregated separately, which lets Spark prune unused columns.
    """
    if _is_curated(timed_df):
        return timed_df.filter("is_first_copy")
    # Frames with a null frame id are never treated as duplicates.
    fallback_key = when(isnull("frame_id"), col("record_id")).alias("_alone")
    value_columns = (name for name in timed_df.columns if name not in DEDUP_KEY)
    first_values = (min_by(name, "record_id").alias(name) for name in value_columns)
    return (
        timed_df.groupBy(*DEDUP_KEY, fallback_key)
        .agg(*first_values, count("*").alias("copies"))
        .drop("_alone")
    )


def frame_sample_predicate() -> Column:
    """Sample all copies of a frame or none, so Spark can push the predicate below deduplication."""
    return isnull("frame_id") | is_sampled("frame_time", "frame_id")


def curate_frames(frames: DataFrame) -> DataFrame:
    """Return all valid frames with their keys, ``copies`` count and ``is_first_copy`` flag.

    Duplicate detection shuffles only the keys, and only the duplicated keys are joined back.
    """
    deduped_keys = first_copies(timed_frames(frames).select(*DEDUP_KEY, "record_id"))
    duplicate_keys = deduped_keys.filter("copies > 1").withColumnRenamed(
        "record_id", "first_id"
    )
    return (
        join_lookup(valid_frames(frames), duplicate_keys, DEDUP_KEY, "left")
        .withColumn(
            "is_first_copy", coalesce("first_id", "record_id") == col("record_id")
        )
        .fillna({"copies": 1})
        .drop("first_id")
    )


def arrival_delay() -> Column:
    """Return the microseconds from frame time to arrival; negative if the camera clock runs ahead."""
    return micros_between("frame_time", "received_at")


def detections(frames: DataFrame) -> DataFrame:
    """Explode to one row per detection, with the frame columns, ``object_index`` and detection fields."""
    exploded = frames.select(
        "*", posexplode("objects").alias("object_index", "detection")
    )
    return exploded.select("*", "detection.*").drop("objects", "detection")


def points(frames: DataFrame, position: str = "world_coordinates") -> DataFrame:
    """Return the detections with a valid ``position``, flattened into ``x`` and ``y`` columns."""
    return (
        detections(frames)
        .filter(is_valid_position(position))
        .select("*", f"{position}.*")
        .drop(position)
    )


def explode_items(df: DataFrame, items: ColumnOrName) -> DataFrame:
    """Explode an array into ``object_index`` and ``item``; an empty array yields -1 and null."""
    exploded = df.select("*", posexplode_outer(items).alias("object_index", "item"))
    return exploded.withColumn("object_index", coalesce("object_index", lit(-1)))


def _is_curated(frames: DataFrame) -> bool:
    return "is_first_copy" in frames.columns


def _filter_valid(frames: DataFrame) -> DataFrame:
    accepted_frames = filter_accepted(frames) if "reason" in frames.columns else frames
    checks = [
        *map(is_uuid, _KEY_SOURCE_FIELDS.values()),
        *(~is_missing for is_missing in _missing_field_checks().values()),
    ]
    return accepted_frames.filter(reduce(and_, checks))


def _with_keys(frames: DataFrame) -> DataFrame:
    keys = {key: canonical_id(field) for key, field in _KEY_SOURCE_FIELDS.items()}
    return frames.withColumns({**keys, "object_count": array_size(_POSITIONS_FIELD)})


def _missing_field_checks() -> dict[str, Column]:
    """Map rejection reasons to predicates that detect missing fields required by the documents."""
    return {
        "incomplete_frame": isnull("location.world_coordinates")
        | isnull("sensor.local_coordinates")
        | isnull("analytics_module")
        | isnull(_POSITIONS_FIELD),
        "incomplete_detection": _contains_null(_POSITIONS_FIELD),
    }


def _contains_null(positions: str) -> Column:
    """Check whether the ``positions`` array contains a null.

    For a value absent from an array, ``array_contains`` returns null exactly when the array contains
    a null. Unlike ``exists``, this keeps the scan filter within whole-stage codegen.
    """
    sentinel = struct_of(x=lit(0.0), y=lit(0.0))
    return array_contains(array_remove(positions, sentinel), sentinel).isNull()
