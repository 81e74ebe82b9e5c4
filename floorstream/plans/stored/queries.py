"""Audit, migrate, prune and publish a database's existing floor and camera documents."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode_outer,
    transform,
    zeroifnull,
)

from floorstream.functions.times import utc_date
from floorstream.operators import stored, zones
from floorstream.operators.stored import CAMERA, FLOOR, KINDS, DocumentKind
from floorstream.sinks.documents import import_cameras, import_floors
from floorstream.sinks.publishing import (
    PUBLISHED_CAMERAS,
    PUBLISHED_FLOORS,
    RecordsByTable,
    build_nested_records,
    publish,
)
from floorstream.sinks.reprocessing import reprocess_quarantine
from floorstream.sinks.retention import cold_table, document_table, expire_history
from floorstream.sources.tables import read_frame_archive, read_table, stream_table
from floorstream.storage.scratch import (
    SMALL_ROW_GROUPS,
    new_scratch_path,
    write_parquet,
    write_table,
)
from floorstream.storage.store import Snapshot, TableStore
from floorstream.streaming.analytics import start_analytics

EXPIRE_BEFORE = datetime(2024, 3, 1, tzinfo=UTC)

# Published tables with schemas pruned for totals: one field per item is enough to count items.
_COUNTED_FLOORS = replace(
    PUBLISHED_FLOORS,
    schema="""_id string, floor_id string, level string, location_id string,
        heatmap_datapoints array<struct<coordinates: array<struct<x: double>>>>""",
)
_COUNTED_CAMERAS = replace(
    PUBLISHED_CAMERAS,
    schema="""_id string, camera_id string, description string, floor_id string,
        events array<struct<objects: array<struct<direction: double>>>>""",
)


def camera_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every known camera with its floor, site and status (new, moved, active or silent)."""
    floors, cameras = (_documents(spark, data_dir, kind) for kind in KINDS)
    return stored.camera_directory(read_frame_archive(spark, data_dir), floors, cameras)


def store_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timestamps at which a floor's history does not match its cameras' histories."""
    return stored.history_mismatches(
        *(_documents(spark, data_dir, kind) for kind in KINDS)
    )


def migrate_stored_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split unbounded documents into attribute tables and history tables partitioned by day.

    Writes ``<kind>_attributes`` and ``<kind>_history`` for floors and cameras. Returns one row per
    history entry; duplicates of earlier entries are flagged, never dropped.
    """
    output_dir = output_dir or new_scratch_path(spark, "migration")

    def migrate(kind: DocumentKind) -> DataFrame:
        documents = _documents(spark, data_dir, kind)
        write_parquet(
            documents.drop(kind.history), f"{output_dir}/{kind.name}_attributes"
        )
        entries = stored.flag_duplicate_entries(
            stored.explode_history(documents, kind), kind
        )
        history = entries.withColumn("entry_day", utc_date("entry.timestamp"))
        frame_id = col("entry.frame_id") if kind is CAMERA else lit(None).cast("int")
        return write_table(
            history, f"{output_dir}/{kind.name}_history", ["entry_day"]
        ).select(
            lit(kind.name).alias("kind"),
            col(kind.key).alias("document_id"),
            "entry_index",
            col("entry.timestamp").alias("entry_time"),
            frame_id.alias("frame_id"),
            stored.item_count(kind).alias("item_count"),
            "repeats_earlier",
        )

    return migrate(FLOOR).unionByName(migrate(CAMERA))


def expire_stored_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = EXPIRE_BEFORE,
) -> DataFrame:
    """Move history older than the cutoff from a copy of the documents into cold tables.

    Expiry runs twice to simulate a scheduled rerun. Returns retained and expired counts per
    document.
    """
    store = TableStore(spark, output_dir or new_scratch_path(spark, "retention"))
    with store.transaction() as txn:
        for kind in KINDS:
            txn.append(document_table(kind), _documents(spark, data_dir, kind))
    expire_history(store, cutoff)
    expire_history(store, cutoff)
    return _expiry_report(store, FLOOR).unionByName(_expiry_report(store, CAMERA))


def publish_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Demonstrate that importing and publishing documents are idempotent.

    The documents are imported into ``store`` twice and published to ``target``. The floor streams
    are then applied and the documents are published twice more. Returns each document's entry
    count in the target after each publish.
    """
    output_dir = output_dir or new_scratch_path(spark, "publication")
    store, target = (
        TableStore(spark, f"{output_dir}/{name}") for name in ("store", "target")
    )

    def publish_and_count(records: RecordsByTable) -> DataFrame:
        publish(records, target)
        return _published_totals(target.snapshot())

    for _ in range(2):
        with store.transaction() as txn:
            import_floors(_documents(spark, data_dir, FLOOR), txn)
            import_cameras(_documents(spark, data_dir, CAMERA), txn)
    join_keys = ["kind", "document_id"]
    first_run = publish_and_count(build_nested_records(store.snapshot())).selectExpr(
        *join_keys, "entries AS entries_first"
    )
    messages = stream_table(spark, data_dir, "floor_messages")
    start_analytics(messages, store, f"{output_dir}/checkpoint").awaitTermination()
    updated = build_nested_records(store.snapshot())
    second_run = publish_and_count(updated).selectExpr(
        *join_keys, "entries AS entries_second"
    )
    count_exprs = (
        "entries_first",
        "entries_second",
        "entries AS entries_third",
        "items",
    )
    all_runs = (
        publish_and_count(updated)
        .join(first_run, join_keys, "left")
        .join(second_run, join_keys, "left")
    )
    return all_runs.selectExpr(*join_keys, "label", "parent_id", *count_exprs)


def reprocess_quarantined_frames(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the raw messages, then recover quarantined frames using the existing documents.

    Returns each parseable quarantined frame, with missing fields filled in where possible.
    """
    output_dir = output_dir or new_scratch_path(spark, "reprocessing")
    store = TableStore(spark, f"{output_dir}/store")
    stream = stream_table(spark, data_dir, "camera_messages")
    start_analytics(stream, store, f"{output_dir}/checkpoint").awaitTermination()
    floors, cameras = (_documents(spark, data_dir, kind) for kind in KINDS)
    messages = read_table(spark, data_dir, "camera_messages")
    return reprocess_quarantine(messages, floors, cameras, store).selectExpr(
        "record_id AS message_id",
        "if(reason IS NULL, 'recovered', 'rejected') AS status",
        "camera_id",
        "floor_id",
        "location_id",
        "frame_time",
        "location.world_coordinates.x AS origin_x",
        "location.world_coordinates.y AS origin_y",
        "sensor.local_coordinates.x AS camera_x",
        "sensor.local_coordinates.y AS camera_y",
        "analytics_module.version AS module_version",
        "object_count",
    )


def erase_private_zones(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Redact detections in private zones, such as fitting rooms, from a copy of the documents.

    Writes ``stored_floors.parquet`` and ``stored_cameras.parquet`` with their original schemas.
    Returns retained and erased counts per document.
    """
    output_dir = output_dir or new_scratch_path(spark, "erasure")
    floor_zones = read_table(spark, data_dir, "floor_zones")

    def redact(kind: DocumentKind) -> DataFrame:
        documents = _documents(spark, data_dir, kind)
        path = f"{output_dir}/stored_{kind.name}s.parquet"
        redacted = write_table(
            zones.redact_private_zones(documents, kind, floor_zones),
            path,
            **SMALL_ROW_GROUPS,
        )
        item_counts = transform(
            kind.history, lambda entry: array_size(entry[kind.items])
        )
        count_before = col("had")
        count_after = col("kept")
        return (
            documents.select(kind.key, item_counts.alias("had"))
            .join(redacted.select(kind.key, item_counts.alias("kept")), kind.key)
            .select(kind.key, posexplode_outer(arrays_zip("had", "kept")))
            .select(col(kind.key).alias("document_id"), "pos", "col.*")
            .groupBy(lit(kind.name).alias("kind"), "document_id")
            .agg(
                count("pos").alias("entries"),
                count_if(count_after < count_before).alias("changed_entries"),
                zeroifnull(F.sum(count_after)).alias("kept_items"),
                zeroifnull(F.sum(count_before - count_after)).alias("erased_items"),
            )
        )

    return redact(FLOOR).unionByName(redact(CAMERA))


def _published_totals(target: Snapshot) -> DataFrame:
    def compute_totals(
        records: DataFrame, kind: DocumentKind, label_col: str, parent_col: str
    ) -> DataFrame:
        item_counts = transform(
            kind.history, lambda entry: array_size(entry[kind.items])
        )
        return (
            records.select(
                lit(kind.name),
                kind.key,
                label_col,
                parent_col,
                posexplode_outer(item_counts),
            )
            .toDF("kind", "document_id", "label", "parent_id", "place", "items")
            .groupBy("kind", "document_id", "label", "parent_id")
            .agg(
                count("place").alias("entries"),
                zeroifnull(F.sum("items")).alias("items"),
            )
        )

    floors = compute_totals(target.read(_COUNTED_FLOORS), FLOOR, "level", "location_id")
    return floors.union(
        compute_totals(target.read(_COUNTED_CAMERAS), CAMERA, "description", "floor_id")
    )


def _documents(spark: SparkSession, data_dir: str, kind: DocumentKind) -> DataFrame:
    return read_table(spark, data_dir, f"stored_{kind.name}s")


def _expiry_report(store: TableStore, kind: DocumentKind) -> DataFrame:
    expired_counts = (
        store.read(cold_table(kind))
        .groupBy(kind.key)
        .agg(count("*").alias("entries"), F.sum(stored.item_count(kind)).alias("items"))
    )
    timestamps_col = f"{kind.history}.timestamp"
    retained_counts = store.read(document_table(kind)).select(
        kind.key,
        array_size(timestamps_col).alias("kept"),
        get(timestamps_col, 0).alias("first_kept_time"),
    )
    return retained_counts.join(expired_counts, kind.key, "left").select(
        lit(kind.name).alias("kind"),
        col(kind.key).alias("document_id"),
        zeroifnull("kept").cast("bigint").alias("kept_entries"),
        zeroifnull("entries").alias("expired_entries"),
        zeroifnull("items").alias("expired_items"),
        "first_kept_time",
    )
