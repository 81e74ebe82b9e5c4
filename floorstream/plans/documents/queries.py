"""Build the floor and camera documents: from the archive in batch, or from streams."""

from datetime import UTC, datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    when,
)

from floorstream.functions.times import timestamp_literal
from floorstream.operators import documents
from floorstream.operators.frames import explode_items, valid_frames
from floorstream.sinks.documents import (
    CAMERA_HISTORY,
    CAMERAS,
    FLOOR_HISTORY,
    FLOORS,
    TABLES_BY_KIND,
    camera_upsert,
    floor_upsert,
    import_cameras,
    import_floors,
    read_document,
)
from floorstream.sources.replay import Replay
from floorstream.sources.streams import floor_stream, subscribe
from floorstream.sources.tables import read_frame_archive, read_table, stream_table
from floorstream.storage.scratch import SMALL_ROW_GROUPS, new_scratch_path, write_table
from floorstream.storage.store import Snapshot, TableStore, Transaction
from floorstream.streaming.analytics import start_analytics
from floorstream.streaming.router import start_router

FAILURE_AT = datetime(2024, 3, 21, tzinfo=UTC)
READ_SINCE = datetime(2024, 3, 6, 12, tzinfo=UTC)
READ_UNTIL = datetime(2024, 3, 13, 12, tzinfo=UTC)
_INJECTED_FAILURE_MESSAGE = (
    "Recovery drill: stopping between the floor write and the camera write."
)


def heatmap_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the world position of every detection in the archive, in order and unfiltered."""
    return (
        documents.heatmap_points(read_table(spark, data_dir, "camera_frames"))
        .selectExpr("record_id", "posexplode(coordinates) AS (object_index, position)")
        .selectExpr("record_id", "object_index", "position.*")
    )


def floor_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the floor history entry for each valid archived frame.

    The result has one row per entry and position; an empty entry yields one row with index -1.
    """
    entries = documents.floor_entries(valid_frames(read_frame_archive(spark, data_dir)))
    return explode_items(entries, "coordinates").selectExpr(
        "record_id", "floor_id", "frame_time AS entry_time", "object_index", "item.*"
    )


def camera_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the camera history event for each valid archived frame.

    The result has one row per event and detection; an empty event yields one row with index -1.
    """
    events = documents.camera_events(valid_frames(read_frame_archive(spark, data_dir)))
    return explode_items(events, "objects").selectExpr(
        "record_id",
        "camera_id",
        "frame_id",
        "version",
        "frame_time",
        "object_index",
        "item.id AS object_id",
        "item.type AS object_type",
        "item.direction",
        "item.orientation",
        "item.local_coordinates.x AS local_x",
        "item.local_coordinates.y AS local_y",
        "item.world_coordinates.x AS world_x",
        "item.world_coordinates.y AS world_y",
        "item.event_type.id AS event_id",
        "item.event_type.type AS event_type",
        "item.bbox.*",
    )


def floor_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every floor's current attributes from the archive."""
    return documents.floor_latest(
        valid_frames(read_frame_archive(spark, data_dir))
    ).selectExpr(
        "floor_id",
        "last_frame.record_id",
        "last_frame.frame_time",
        "location_id",
        "level",
        "world_coordinates.x AS origin_x",
        "world_coordinates.y AS origin_y",
        "frames",
    )


def camera_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every camera's current attributes and floor from the archive."""
    module_fields = ("id", "description", "source", "version")
    return documents.camera_latest(
        valid_frames(read_frame_archive(spark, data_dir))
    ).selectExpr(
        "camera_id",
        "last_frame.record_id",
        "last_frame.frame_time",
        "floor_id",
        "description",
        "local_coordinates.x AS camera_x",
        "local_coordinates.y AS camera_y",
        *(f"analytics_module.{name} AS module_{name}" for name in module_fields),
        "floors",
    )


def floor_heatmap_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``floor_hours``, a nested document per floor and hour, and return its coordinates."""
    output_dir = output_dir or new_scratch_path(spark, "floor-history")
    entries = documents.floor_entries(valid_frames(read_frame_archive(spark, data_dir)))
    hourly_history = documents.floor_heatmap_history(entries)
    written = write_table(
        hourly_history, f"{output_dir}/floor_hours", **SMALL_ROW_GROUPS
    )
    with_entry_count = written.withColumn("entries", size("heatmap_datapoints"))
    exploded = with_entry_count.select(
        "*", posexplode("heatmap_datapoints").alias("place", "entry")
    )
    return explode_items(exploded, "entry.coordinates").selectExpr(
        "floor_id",
        "bucket",
        "place AS entry_index",
        "entry.timestamp AS entry_time",
        "entries",
        "object_index",
        "item.*",
    )


def camera_event_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``camera_pages``, a nested document per camera and 500-event page; return its events."""
    output_dir = output_dir or new_scratch_path(spark, "camera-history")
    events = documents.camera_events(valid_frames(read_frame_archive(spark, data_dir)))
    pages = documents.camera_event_history(events)
    return (
        write_table(pages, f"{output_dir}/camera_pages", **SMALL_ROW_GROUPS)
        .selectExpr("camera_id", "page", "posexplode(events) AS (event_index, event)")
        .selectExpr(
            "* EXCEPT (event)",
            "event.frame_id",
            "event.version",
            "event.timestamp AS frame_time",
            "size(event.objects) AS object_count",
            "array_join(event.objects.id, ',', '') AS object_ids",
        )
    )


def read_document_by_id(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime = READ_SINCE,
    until: datetime = READ_UNTIL,
) -> DataFrame:
    """Store the archive as documents, and read the busiest floor and camera as a dashboard would.

    The result has one row per entry and detection in the time range; a missing index is -1.
    """
    store = _open_store(spark, output_dir or new_scratch_path(spark, "dashboard"))
    valid = valid_frames(read_frame_archive(spark, data_dir))
    with store.transaction() as changes:
        floor_upsert(valid, changes)
        camera_upsert(valid, changes)

    def read_busiest_document(
        kind: str, parent_col: str, label_col: str, frame_id_expr: str, items_col: str
    ) -> DataFrame:
        key_col, (_, history_table) = f"{kind}_id", TABLES_BY_KIND[kind]
        entry_counts = store.read(history_table).groupBy(key_col).count()
        (busiest_id,) = entry_counts.agg(
            min_by(key_col, struct(-col("count"), key_col))
        ).first()
        document = read_document(store.snapshot(), kind, busiest_id or "", since, until)
        return explode_items(document, items_col).select(
            lit(kind).alias("kind"),
            col(key_col).alias("document_id"),
            col(parent_col).alias("parent_id"),
            col(label_col).alias("label"),
            coalesce("position", lit(-1)).alias("entry_index"),
            col("frame_time").alias("entry_time"),
            expr(frame_id_expr).alias("frame_id"),
            "object_index",
            "item.*",
        )

    floor = read_busiest_document(
        "floor", "location_id", "level", "int(NULL)", "coordinates"
    )
    camera = read_busiest_document(
        "camera", "floor_id", "description", "frame_id", "objects.world_coordinates"
    )
    return floor.union(camera)


def maintain_floor_and_camera_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the analytics job on all floor streams, and summarise each stored document."""
    messages = stream_table(spark, data_dir, "floor_messages")
    snapshot = _run_analytics(
        messages, output_dir or new_scratch_path(spark, "analytics")
    )
    floors = snapshot.read(FLOORS).selectExpr(
        "'floor'", "floor_id", "location_id", "level", "world_coordinates.*"
    )
    cameras = snapshot.read(CAMERAS).selectExpr(
        "'camera'", "camera_id", "floor_id", "description", "local_coordinates.*"
    )
    return (
        floors.union(cameras)
        .toDF("kind", "document_id", "parent_id", "label", "x", "y")
        .join(_history_totals(snapshot), ["kind", "document_id"])
        .drop("new_entries")
    )


def single_floor_analytics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Run the analytics job on one floor topic (default: the busiest) and return the camera events.

    The result has one row per event and detection; an empty event yields one row with index -1.
    """
    if topic is None:
        topic_counts = (
            read_table(spark, data_dir, "floor_messages").groupBy("topic").count()
        )
        topic = (
            topic_counts.selectExpr("min_by(topic, struct(-count, topic))").first()[0]
            or ""
        )
    messages = subscribe(stream_table(spark, data_dir, "floor_messages"), [topic])
    snapshot = _run_analytics(
        messages, output_dir or new_scratch_path(spark, "floor-analytics")
    )
    events = documents.with_history_position(snapshot.read(CAMERA_HISTORY), "camera_id")
    return explode_items(events.withColumn("topic", lit(topic)), "objects").selectExpr(
        "topic",
        "camera_id",
        "position AS event_index",
        "frame_id",
        "version",
        "frame_time",
        "object_index",
        "item.id AS object_id",
        "item.type AS object_type",
        "item.event_type.type AS event_type",
        "item.world_coordinates.x AS world_x",
        "item.world_coordinates.y AS world_y",
    )


def raw_messages_to_heatmap_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the router, then the analytics job, and return each detection's position and time.

    The result has one row per history entry and detection; an empty entry yields one with index -1.
    """
    output_dir = output_dir or new_scratch_path(spark, "end-to-end")
    raw_messages = stream_table(spark, data_dir, "camera_messages")
    streams_dir = f"{output_dir}/streams"
    start_router(
        raw_messages, streams_dir, f"{output_dir}/router-checkpoint"
    ).awaitTermination()
    snapshot = _run_analytics(floor_stream(spark, streams_dir), output_dir)
    entries = documents.with_history_position(snapshot.read(FLOOR_HISTORY), "floor_id")
    return explode_items(entries, "coordinates").selectExpr(
        "floor_id",
        "position AS entry_index",
        "record_id AS message_id",
        "camera_id",
        "frame_id",
        "frame_time",
        "object_index",
        "item.*",
    )


def upsert_floor_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the floor streams into the existing floor documents, and summarise each document."""
    output_dir = output_dir or new_scratch_path(spark, "floor-upsert")
    with _open_store(spark, output_dir).transaction() as changes:
        import_floors(read_table(spark, data_dir, "stored_floors"), changes)
    return _apply_floor_streams(spark, data_dir, output_dir, "floor").selectExpr(
        "document_id AS floor_id",
        "action",
        "location_id",
        "level",
        "world_coordinates.x AS origin_x",
        "world_coordinates.y AS origin_y",
        "entries",
        "new_entries",
        "detections AS coordinates",
        "last_time",
    )


def upsert_camera_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the floor streams into the existing camera documents, and summarise each document."""
    output_dir = output_dir or new_scratch_path(spark, "camera-upsert")
    with _open_store(spark, output_dir).transaction() as changes:
        import_cameras(read_table(spark, data_dir, "stored_cameras"), changes)
    return _apply_floor_streams(spark, data_dir, output_dir, "camera").selectExpr(
        "document_id AS camera_id",
        "action",
        "description",
        "local_coordinates.x AS camera_x",
        "local_coordinates.y AS camera_y",
        "analytics_module.id AS module_id",
        "analytics_module.version AS module_version",
        "floor_id",
        "entries",
        "new_entries",
        "detections",
        "last_time",
    )


def recover_documents_after_failure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    failure_at: datetime = FAILURE_AT,
) -> DataFrame:
    """Inject a failure to show that a partially written batch is neither visible nor double-counted.

    Messages received before ``failure_at`` are committed. The batch with the remaining messages
    then fails after its floor write, and the job is restarted twice. Returns each document's entry
    count as seen by a reader after the failure, and its final totals.
    """
    output_dir = output_dir or new_scratch_path(spark, "recovery-drill")
    store = _open_store(spark, output_dir)
    checkpoint = f"{output_dir}/checkpoint"
    replay = Replay(
        read_table(spark, data_dir, "floor_messages"), f"{output_dir}/arrivals"
    )

    replay.deliver(until=timestamp_literal(failure_at))
    start_analytics(replay.stream(), store, checkpoint).awaitTermination()
    replay.deliver()
    try:
        failing_writers = (floor_upsert, _inject_failure, camera_upsert)
        start_analytics(
            replay.stream(), store, checkpoint, writers=failing_writers
        ).awaitTermination()
    except StreamingQueryException as error:
        if _INJECTED_FAILURE_MESSAGE not in str(error):
            raise
    join_keys = ["kind", "document_id"]
    counts_at_failure = _history_totals(store.snapshot()).selectExpr(
        *join_keys, "entries AS seen"
    )
    start_analytics(replay.stream(), store, checkpoint).awaitTermination()
    start_analytics(replay.stream(), store, checkpoint).awaitTermination()
    return (
        _history_totals(store.snapshot())
        .join(counts_at_failure, join_keys, "left")
        .selectExpr(
            *join_keys,
            "coalesce(seen, 0) AS entries_at_failure",
            "entries",
            "detections",
            "last_time",
        )
    )


def _inject_failure(valid: DataFrame, changes: Transaction) -> None:
    raise RuntimeError(_INJECTED_FAILURE_MESSAGE)


def _open_store(spark: SparkSession, output_dir: str) -> TableStore:
    return TableStore(spark, f"{output_dir}/store")


def _run_analytics(messages: DataFrame, output_dir: str) -> Snapshot:
    store = _open_store(messages.sparkSession, output_dir)
    start_analytics(messages, store, f"{output_dir}/checkpoint").awaitTermination()
    return store.snapshot()


def _history_totals(snapshot: Snapshot) -> DataFrame:
    """Return the counts and time range of each floor's and camera's history."""
    floors = snapshot.read(FLOOR_HISTORY).selectExpr(
        "'floor'", "floor_id", "stored_index", "frame_time", "array_size(coordinates)"
    )
    cameras = snapshot.read(CAMERA_HISTORY).selectExpr(
        "'camera'", "camera_id", "stored_index", "frame_time", "array_size(objects.id)"
    )
    return (
        floors.union(cameras)
        .toDF("kind", "document_id", "stored_index", "frame_time", "items")
        .groupBy("kind", "document_id")
        .agg(
            count("*").alias("entries"),
            count_if(isnull("stored_index")).alias("new_entries"),
            F.sum("items").alias("detections"),
            F.min("frame_time").alias("first_time"),
            F.max("frame_time").alias("last_time"),
        )
    )


def _apply_floor_streams(
    spark: SparkSession, data_dir: str, output_dir: str, kind: str
) -> DataFrame:
    """Stream the floor messages into ``kind`` documents; return their attributes, totals and action."""
    table, upsert = {
        "floor": (FLOORS, floor_upsert),
        "camera": (CAMERAS, camera_upsert),
    }[kind]
    store = _open_store(spark, output_dir)
    checkpoint = f"{output_dir}/checkpoint"
    existing_ids = (
        store.read(table).select(*table.key, lit(True)).toDF("document_id", "existed")
    )
    messages = stream_table(spark, data_dir, "floor_messages")
    start_analytics(messages, store, checkpoint, writers=[upsert]).awaitTermination()
    action = (
        when(isnull("existed"), "inserted")
        .when(col("new_entries") > 0, "updated")
        .otherwise("untouched")
    )
    return (
        store.read(table)
        .withColumnRenamed(table.key[0], "document_id")
        .join(existing_ids, "document_id", "left")
        .join(
            _history_totals(store.snapshot()).filter(col("kind") == kind),
            "document_id",
            "left",
        )
        .fillna(0, ["entries", "new_entries", "detections"])
        .withColumn("action", action)
    )
