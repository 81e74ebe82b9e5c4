"""Operators on the full floor and camera documents stored in a document database.

Their schemas are :data:`floorstream.schema.FLOOR_DOCUMENT` and ``CAMERA_DOCUMENT``. Stored ids are
compared without normalization, and a null history is treated as empty.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    explode,
    isnull,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from floorstream import schema
from floorstream.distributed.lookups import join_lookup
from floorstream.functions import is_true
from floorstream.functions.times import timestamp_literal
from floorstream.operators.frames import FRAME_ORDER, VIEW_KEY, valid_frames
from floorstream.storage.scratch import materialize


@dataclass(frozen=True)
class DocumentKind:
    """A document type's schema and the names of its key, history and per-entry item fields."""

    name: str
    schema: str
    entry_type: str
    key: str
    history: str
    items: str


FLOOR = DocumentKind(
    name="floor",
    schema=schema.FLOOR_DOCUMENT,
    entry_type=schema.FLOOR_ENTRY_TYPE,
    key="floor_id",
    history="heatmap_datapoints",
    items="coordinates",
)
CAMERA = DocumentKind(
    name="camera",
    schema=schema.CAMERA_DOCUMENT,
    entry_type=schema.CAMERA_EVENT_TYPE,
    key="camera_id",
    history="events",
    items="objects",
)
KINDS = (FLOOR, CAMERA)


def explode_history(documents: DataFrame, kind: DocumentKind) -> DataFrame:
    """Return one row per history entry with the document key, ``entry_index`` and ``entry``."""
    return documents.select(
        kind.key, posexplode(kind.history).alias("entry_index", "entry")
    )


def item_count(kind: DocumentKind) -> Column:
    """Count the coordinates or detections in a history row's ``entry``; null if the array is null."""
    return array_size(f"entry.{kind.items}")


def flag_duplicate_entries(history: DataFrame, kind: DocumentKind) -> DataFrame:
    """Add ``repeats_earlier``, which flags duplicates of an earlier entry in the same document.

    Duplicates indicate a retried write. The flags are joined back by index to avoid skew, however
    many entries are identical.
    """
    first_occurrences = (
        history.groupBy(kind.key, "entry")
        .agg(F.min("entry_index").alias("entry_index"))
        .select(kind.key, "entry_index", lit(False).alias("repeats_earlier"))
    )
    return history.join(first_occurrences, [kind.key, "entry_index"], "left").fillna(
        {"repeats_earlier": True}
    )


def expired_entries(
    documents: DataFrame, kind: DocumentKind, cutoff: datetime
) -> DataFrame:
    """Return the history rows older than the cutoff."""
    return explode_history(documents, kind).filter(
        col("entry.timestamp") < timestamp_literal(cutoff)
    )


def drop_expired_entries(
    documents: DataFrame, kind: DocumentKind, cutoff: datetime
) -> DataFrame:
    """Remove history entries older than the cutoff, keeping those with a null timestamp."""
    retained = F.filter(
        kind.history,
        lambda entry: ~is_true(entry["timestamp"] < timestamp_literal(cutoff)),
    )
    return documents.withColumn(kind.history, retained)


def history_mismatches(floors: DataFrame, cameras: DataFrame) -> DataFrame:
    """Find the timestamps at which a floor's history does not match its cameras' histories.

    Each frame should produce one entry on each side, with the same item count. A camera's events
    are attributed to the floor in its document.
    """

    def extract_entries(documents: DataFrame, kind: DocumentKind) -> DataFrame:
        return documents.select(
            "floor_id", explode(kind.history).alias("entry")
        ).select(
            "floor_id",
            col("entry.timestamp").alias("entry_time"),
            lit(kind is FLOOR).alias("on_floor"),
            zeroifnull(item_count(kind)).alias("items"),
        )

    is_floor_entry = col("on_floor")
    items = col("items")
    mismatches = (
        extract_entries(floors, FLOOR)
        .unionByName(extract_entries(cameras, CAMERA))
        .filter("floor_id IS NOT NULL AND entry_time IS NOT NULL")
        .groupBy("floor_id", "entry_time")
        .agg(
            count_if(is_floor_entry).alias("floor_entries"),
            count_if(~is_floor_entry).alias("camera_events"),
            F.sum(when(is_floor_entry, items).otherwise(0)).alias("floor_items"),
            F.sum(when(~is_floor_entry, items).otherwise(0)).alias("camera_items"),
        )
        .filter("floor_entries != camera_events OR floor_items != camera_items")
    )
    problem = (
        when(isnull("has_document"), "no_floor_document")
        .when(col("floor_entries") > col("camera_events"), "more_on_floor")
        .when(col("floor_entries") < col("camera_events"), "more_on_cameras")
        .otherwise("items_differ")
    )
    floor_lookup = floors.select("floor_id", lit(True).alias("has_document"))
    joined = join_lookup(mismatches, floor_lookup, ["floor_id"], "left")
    return joined.withColumn("problem", problem).drop("has_document")


def camera_directory(
    frames: DataFrame, floors: DataFrame, cameras: DataFrame
) -> DataFrame:
    """List every camera that has a document or sent a valid frame, with its floor, site and status.

    Values from frames take precedence over the camera and floor documents. A camera is ``silent``
    if it has no frames, ``new`` if it has no document, and otherwise ``active`` or ``moved``.
    """
    latest_frame = F.max(
        struct(*FRAME_ORDER, "floor_id", _site_struct("location.level").alias("site"))
    )
    view_stats = materialize(
        valid_frames(frames)
        .groupBy(*VIEW_KEY)
        .agg(latest_frame.alias("last"), count("*").alias("n"))
    )
    sites = (
        view_stats.groupBy("floor_id")
        .agg(F.max("last").alias("last"))
        .join(
            floors.select("floor_id", _site_struct("level").alias("kept")),
            "floor_id",
            "full",
        )
        .select("floor_id", coalesce("last.site", "kept").alias("site"))
    )
    status = (
        when(isnull("last"), "silent")
        .when(isnull("kept"), "new")
        .when(col("last.floor_id") == col("kept.floor_id"), "active")
        .otherwise("moved")
    )
    directory = (
        view_stats.groupBy("camera_id")
        .agg(F.max("last").alias("last"), F.sum("n").alias("frames"))
        .join(
            cameras.select("camera_id", struct("floor_id").alias("kept")),
            "camera_id",
            "full",
        )
        .withColumns(
            {"status": status, "floor_id": coalesce("last.floor_id", "kept.floor_id")}
        )
    )
    return join_lookup(directory, sites, ["floor_id"], "left").select(
        "camera_id",
        "status",
        "floor_id",
        "site.*",
        zeroifnull("frames").alias("frames"),
        col("last.frame_time").alias("last_seen"),
    )


def registry_findings(
    frames: DataFrame, floors: DataFrame, cameras: DataFrame
) -> DataFrame:
    """Return the frames that conflict with the documents, each with its first matching ``finding``.

    Expects valid frames. Only the documents' keys and attributes are read, not their histories.
    """
    floor_lookup = floors.select("floor_id", _site_struct("level").alias("known_floor"))
    camera_lookup = cameras.select(
        "camera_id", struct("floor_id").alias("known_camera")
    )
    finding = (
        when(isnull("known_floor"), "unknown_floor")
        .when(isnull("known_camera"), "unknown_camera")
        .when(~equal_null("known_camera.floor_id", "floor_id"), "other_floor")
        .when(~equal_null("known_floor.location_id", "location_id"), "other_location")
        .when(~equal_null("known_floor.level", "location.level"), "other_level")
    )
    return (
        join_lookup(
            join_lookup(frames, floor_lookup, ["floor_id"], "left"),
            camera_lookup,
            ["camera_id"],
            "left",
        )
        .select(
            "topic",
            col("record_id").alias("message_id"),
            "camera_id",
            "floor_id",
            "frame_time",
            finding.alias("finding"),
            col("known_camera.floor_id").alias("stored_floor_id"),
        )
        .filter("finding IS NOT NULL")
    )


def _site_struct(level_col: str) -> Column:
    """Wrap location id and level in a struct, to distinguish an unmatched floor from null values."""
    return struct("location_id", level_col)
