"""Document store tables: floor and camera attributes, their histories, and the quarantine.

Attribute rows include their frame's sort key, and reads keep the row with the highest key. Batches
can therefore be written without reading existing data, and the result is independent of batch
boundaries and arrival order. Histories are partitioned by day and sorted by document and time, so
a time range query for one document scans only a small part of a few files.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, coalesce, col, concat_ws, lit, zeroifnull

from floorstream import schema
from floorstream.distributed.lookups import join_lookup
from floorstream.functions import struct_of
from floorstream.functions.text import canonical_id
from floorstream.functions.times import epoch_day, timestamp_literal
from floorstream.operators import documents, stored
from floorstream.storage.scratch import materialize
from floorstream.storage.store import (
    NULL_TIME_PARTITION,
    Snapshot,
    Table,
    Transaction,
    by_day,
)

_FRAME_ORDER_COLUMNS = (
    "frame_time timestamp, frame_id int, camera_id string, record_id bigint"
)
# Set only for imported entries: the index in the source document, and whether the entry was null.
_IMPORT_COLUMNS = "stored_index int, stored_as_null boolean"

FLOORS = Table(
    "floors",
    f"{schema.FLOOR_ATTRIBUTES}, last_frame struct<{_FRAME_ORDER_COLUMNS}>",
    key=("floor_id",),
    precedence=("last_frame",),
)
CAMERAS = Table(
    "cameras",
    f"{schema.CAMERA_ATTRIBUTES}, last_frame struct<{_FRAME_ORDER_COLUMNS}>",
    key=("camera_id",),
    precedence=("last_frame",),
)
FLOOR_HISTORY = Table(
    "floor_history",
    f"floor_id string, {_IMPORT_COLUMNS}, {_FRAME_ORDER_COLUMNS}, coordinates array<{schema.XY_TYPE}>",
    partitioning=by_day("frame_time"),
    order=("floor_id", "frame_time"),
)
CAMERA_HISTORY = Table(
    "camera_history",
    f"{_IMPORT_COLUMNS}, {_FRAME_ORDER_COLUMNS}, version string, objects array<{schema.DETECTION_TYPE}>",
    partitioning=by_day("frame_time"),
    order=("camera_id", "frame_time"),
)
QUARANTINE = Table("quarantine", schema.QUARANTINE)
TABLES = (FLOORS, CAMERAS, FLOOR_HISTORY, CAMERA_HISTORY, QUARANTINE)
# Maps each document kind to its (attributes, history) tables.
TABLES_BY_KIND = {"floor": (FLOORS, FLOOR_HISTORY), "camera": (CAMERAS, CAMERA_HISTORY)}

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def floor_upsert(valid: DataFrame, changes: Transaction) -> None:
    """Upsert floors from valid frames and append to their heatmap histories."""
    changes.upsert(FLOORS, documents.floor_latest(valid))
    changes.append(FLOOR_HISTORY, documents.floor_entries(valid))


def camera_upsert(valid: DataFrame, changes: Transaction) -> None:
    """Upsert cameras from valid frames and append to their event histories."""
    changes.upsert(CAMERAS, documents.camera_latest(valid))
    changes.append(CAMERA_HISTORY, documents.camera_events(valid))


def import_floors(floors: DataFrame, changes: Transaction) -> None:
    """Import full floor documents from another store, skipping previously imported entries."""
    history = stored.explode_history(floors, stored.FLOOR).selectExpr(
        "floor_id",
        "entry_index AS stored_index",
        "entry IS NULL AS stored_as_null",
        "entry.timestamp AS frame_time",
        "int(NULL) AS frame_id",
        "string(NULL) AS camera_id",
        "bigint(NULL) AS record_id",
        "entry.coordinates",
    )
    _import_documents(floors, history, stored.FLOOR, changes)


def import_cameras(cameras: DataFrame, changes: Transaction) -> None:
    """Import full camera documents from another store, skipping previously imported entries."""
    history = stored.explode_history(cameras, stored.CAMERA).selectExpr(
        "camera_id",
        "entry_index AS stored_index",
        "entry IS NULL AS stored_as_null",
        "entry.timestamp AS frame_time",
        "bigint(NULL) AS record_id",
        "entry.*",
    )
    _import_documents(cameras, history, stored.CAMERA, changes)


def read_document(
    snapshot: Snapshot,
    kind: str,
    document_id: str,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Return a ``floor`` or ``camera``'s attributes joined to its history entries in a time range.

    The id is normalized before lookup, and an unknown id returns no rows. Entries are numbered by
    ``position``; a document with no matching entries returns a single row. ``until`` is exclusive,
    and entries with null timestamps are included only if neither bound is set. Day partitions
    outside the range are pruned.
    """
    attributes_table, history_table = TABLES_BY_KIND[kind]
    (key,) = attributes_table.key
    matches_id = col(key) == coalesce(canonical_id(lit(document_id)), lit(document_id))
    first_day = epoch_day(since) if since else -NULL_TIME_PARTITION
    last_day = epoch_day(until) if until else NULL_TIME_PARTITION
    entries = snapshot.read(
        history_table, partitions=range(first_day, last_day + 1)
    ).filter(matches_id)
    if since:
        entries = entries.filter(col("frame_time") >= timestamp_literal(since))
    if until:
        entries = entries.filter(col("frame_time") < timestamp_literal(until))
    document = snapshot.read(attributes_table).filter(matches_id)
    return _with_attributes(
        documents.with_history_position(entries, key), document, key
    )


def floor_documents(
    snapshot: Snapshot,
    part_size: int = documents.ENTRIES_PER_PART,
    finish: Transform = _identity,
) -> DataFrame:
    """Return nested floor records, each with attributes and one part of an hourly history bucket.

    ``_id`` is stable across store updates, so sinks can upsert on it. ``finish`` may add columns
    and materialize the records, which avoids scanning the history twice.
    """
    hourly_history = documents.floor_heatmap_history(
        snapshot.read(FLOOR_HISTORY), part_size
    )
    id_col = concat_ws("/", "floor_id", coalesce("bucket", lit("")), zeroifnull("part"))
    return _with_attributes(
        hourly_history,
        snapshot.read(FLOORS),
        "floor_id",
        lambda rows: finish(rows.withColumn("_id", id_col)),
    )


def camera_documents(snapshot: Snapshot, finish: Transform = _identity) -> DataFrame:
    """Return nested camera records, each with attributes, one page of events and an ``_id``."""
    pages = documents.camera_event_history(snapshot.read(CAMERA_HISTORY))
    cameras = snapshot.read(CAMERAS)
    id_col = concat_ws("/", "camera_id", zeroifnull("page"))
    return _with_attributes(
        pages, cameras, "camera_id", lambda rows: finish(rows.withColumn("_id", id_col))
    )


def _import_documents(
    imported_docs: DataFrame,
    entries: DataFrame,
    kind: stored.DocumentKind,
    changes: Transaction,
) -> None:
    attributes_table, history_table = TABLES_BY_KIND[kind.name]
    join_keys = [kind.key, "stored_index"]
    existing_keys = (
        changes.read(history_table)
        .filter("stored_index IS NOT NULL")
        .select(*join_keys)
    )
    changes.upsert(attributes_table, _with_last_frame(imported_docs, kind))
    changes.append(history_table, entries.join(existing_keys, join_keys, "left_anti"))


def _with_last_frame(imported_docs: DataFrame, kind: stored.DocumentKind) -> DataFrame:
    """Add ``last_frame`` so frames at or after the latest entry override imported attributes."""
    latest_time = array_max(f"{kind.history}.timestamp")
    null = lit(None)
    sort_key = struct_of(
        frame_time=latest_time, frame_id=null, camera_id=null, record_id=null
    )
    return imported_docs.withColumn(
        "last_frame", sort_key.cast(f"struct<{_FRAME_ORDER_COLUMNS}>")
    )


def _with_attributes(
    history: DataFrame, attributes: DataFrame, key: str, finish: Transform = _identity
) -> DataFrame:
    """Join attributes to history rows, keeping one row for each document without history.

    Those documents are found by an anti join against the output of ``finish``.
    """
    attributes = materialize(attributes.drop("last_frame"))
    joined_df = finish(join_lookup(history, attributes, [key]))
    unmatched_df = attributes.join(joined_df.select(key).distinct(), key, "left_anti")
    return joined_df.unionByName(
        finish(history.limit(0).unionByName(unmatched_df, allowMissingColumns=True))
    )
