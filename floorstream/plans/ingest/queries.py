"""Parse raw messages, compact messages and uploaded files into typed frames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, posexplode, when

from floorstream import schema
from floorstream.functions import is_true
from floorstream.functions.compact import FULL_LAYOUT, token_count
from floorstream.functions.times import utc_date
from floorstream.operators import compact, frames, parsing, payload_audits, uploads
from floorstream.operators.parsing import filter_accepted, filter_rejected
from floorstream.sinks import backfill
from floorstream.sources.batch_files import read_camera_batch_files, unpack_uploads
from floorstream.sources.tables import CURATED_FRAMES, read_table
from floorstream.storage.scratch import (
    cached,
    materialize,
    new_scratch_path,
    write_parquet,
    write_table,
)
from floorstream.storage.store import TableStore

_FRAME_COLUMNS = (*schema.RECORD_COLUMNS, *schema.FRAME_COLUMNS)


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw message's key and size, omitting the payload as it may contain credentials."""
    return parsing.decode_records(
        read_table(spark, data_dir, "camera_messages")
    ).selectExpr(
        "record_id AS message_id",
        "make_valid_utf8(key) AS record_key",
        "payload_bytes",
        "length(try_validate_utf8(value)) AS characters",
    )


def parse_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw message as ``readable``, ``empty`` or ``corrupt``."""
    parsed = parsing.read_frames(read_table(spark, data_dir, "camera_messages"))
    return parsed.selectExpr(
        "record_id AS message_id", "coalesce(reason, 'readable') AS outcome"
    )


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each readable raw message's event time and its source timestamp strings."""
    records = parsing.decode_records(read_table(spark, data_dir, "camera_messages"))
    return filter_accepted(
        parsing.event_time(parsing.parse_frames(records))
    ).selectExpr(
        "record_id AS message_id",
        "parsed.timestamp AS timestamp_text",
        "parsed.`@timestamp` AS fallback_text",
        "frame_time",
    )


def flatten_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each readable raw message's header into columns, with values exactly as sent."""
    return filter_accepted(
        parsing.read_frames(read_table(spark, data_dir, "camera_messages"))
    ).selectExpr(
        "record_id AS message_id",
        "version",
        "frame_id",
        "frame_time",
        "location.floor AS floor_text",
        "sensor.id AS sensor_id",
        "analytics_module.version AS module_version",
        "array_size(objects) AS object_count",
    )


def entity_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived frame's document keys, and the rejection reason if it is invalid."""
    keyed = frames.entity_keys(read_table(spark, data_dir, "camera_frames"))
    return keyed.selectExpr(
        "record_id", "floor_id", "location_id", "camera_id", "reason AS reject_reason"
    )


def archive_raw_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw messages once into a typed archive partitioned by arrival date.

    Writes ``frames`` (every readable message, valid or not) and ``quarantine``. Returns the
    archive with one row per detection; a frame without detections yields one row with index -1.
    """
    output_dir = output_dir or new_scratch_path(spark, "archive")
    parsed = parsing.read_frames(read_table(spark, data_dir, "camera_messages"))
    with cached(parsed.drop("value")) as cached_frames:
        with_date = filter_accepted(cached_frames).select(
            *_FRAME_COLUMNS, utc_date("received_at").alias("received_day")
        )
        archive = write_table(with_date, f"{output_dir}/frames", ["received_day"])
        write_parquet(frames.quarantine(cached_frames), f"{output_dir}/quarantine")
    return frames.explode_items(archive, "objects").selectExpr(
        "record_id AS message_id",
        "object_index",
        "received_day",
        "frame_time",
        "version",
        "frame_id",
        "location.id AS location_text",
        "location.floor AS floor_text",
        "location.level",
        "location.world_coordinates.x AS origin_x",
        "location.world_coordinates.y AS origin_y",
        "sensor.id AS sensor_id",
        "sensor.description",
        "analytics_module.version AS module_version",
        "item.id AS object_id",
        "item.type AS object_type",
        "item.direction",
        "item.event_type.id AS event_id",
        "item.world_coordinates.x AS world_x",
        "item.world_coordinates.y AS world_y",
        "item.bbox.*",
    )


def curate_frame_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the archive and flag duplicate frames once, for reuse across analyses.

    Writes ``curated_frames.parquet``, partitioned by UTC frame date. Operators skip both steps on
    that table, but callers must opt in to using it. Returns the table's counts per day.
    """
    output_dir = output_dir or new_scratch_path(spark, "curation")
    curated = frames.curate_frames(read_table(spark, data_dir, "camera_frames"))
    with_date = curated.withColumn("frame_day", utc_date("frame_time"))
    written = write_table(with_date, f"{output_dir}/{CURATED_FRAMES}", ["frame_day"])
    return written.groupBy("frame_day").agg(
        count("*").alias("frames"),
        count_if("is_first_copy").alias("first_copies"),
        F.sum("object_count").alias("detections"),
    )


def quarantine_bad_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_payloads: bool = False,
) -> DataFrame:
    """Return every raw message that can't update the documents, with its rejection reason.

    Writes ``accepted`` and ``quarantine``; the latter includes payloads only with ``keep_payloads``.
    """
    output_dir = output_dir or new_scratch_path(spark, "triage")
    validated = frames.check_messages(read_table(spark, data_dir, "camera_messages"))
    with cached(validated if keep_payloads else validated.drop("value")) as validated:
        write_parquet(
            filter_accepted(validated).select(*_FRAME_COLUMNS), f"{output_dir}/accepted"
        )
        quarantined = write_table(
            frames.quarantine(validated, keep_payloads), f"{output_dir}/quarantine"
        )
    return quarantined.select("message_id", "topic", "reason", "stage", "payload_bytes")


def load_camera_batch_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpack the uploads into a directory of JSON files, and load them into a frame table.

    Writes ``files``, ``frames`` and ``unreadable_files``. Returns one row per loaded frame.
    """
    output_dir = output_dir or new_scratch_path(spark, "uploads")
    unpack_uploads(
        read_table(spark, data_dir, "camera_batch_files"), f"{output_dir}/files"
    )
    loaded = backfill.load_files(
        read_camera_batch_files(spark, f"{output_dir}/files"), output_dir
    )
    return frames.entity_keys(loaded).selectExpr(
        "file_id",
        "frame_index",
        "frame_id",
        "frame_time",
        "location.floor AS floor_text",
        "sensor.id AS sensor_id",
        "sensor.description",
        "object_count",
        "reason IS NULL AS is_valid",
    )


def compact_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the frame archive as compact JSON, with one delimited string per detection.

    Writes ``compact``. Returns one row per string, flagged ``ambiguous`` if a field contains the
    delimiter, which the format can't escape.
    """
    path = f"{output_dir or new_scratch_path(spark, 'export')}/compact"
    encoded = compact.encode_frames(read_table(spark, data_dir, "camera_frames"))
    fields = (col(column).alias(name) for name, column in parsing.JSON_FIELDS.items())
    encoded.select("record_id", *fields).write.options(
        **parsing.JSON_WRITE_OPTIONS
    ).json(path)
    return (
        spark.read.json(path, "record_id bigint, objects array<string>")
        .select("record_id", posexplode("objects").alias("object_index", "encoded"))
        .withColumn("ambiguous", is_true(token_count("encoded") > len(FULL_LAYOUT)))
    )


def compact_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode compact messages of both layouts into typed frames.

    Writes ``frames`` (valid frames only) and ``quarantine``. Returns one row per detection.
    """
    output_dir = output_dir or new_scratch_path(spark, "compact")
    decoded = compact.read_compact_dump(read_table(spark, data_dir, "compact_messages"))
    with cached(frames.entity_keys(decoded).drop("value")) as validated:
        valid = filter_accepted(validated).select(
            *_FRAME_COLUMNS, "camera_id", "layouts"
        )
        written = write_table(valid, f"{output_dir}/frames")
        write_parquet(frames.quarantine(validated), f"{output_dir}/quarantine")
    return compact.detections_with_layout(written).selectExpr(
        "record_id AS message_id",
        "object_index",
        "camera_id",
        "frame_time",
        "layout",
        "id AS object_id",
        "type AS object_type",
        "event_type.type AS event_type",
        "bbox.*",
        "direction",
        "orientation",
        "local_coordinates.x AS local_x",
        "local_coordinates.y AS local_y",
        "world_coordinates.x AS world_x",
        "world_coordinates.y AS world_y",
    )


def repair_compact_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the world positions that the short compact layout reduced to six-digit precision."""
    messages = read_table(spark, data_dir, "compact_messages")
    return compact.repair_positions(compact.read_compact_dump(messages))


def unify_frame_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union live messages, uploaded files and compact messages into one deduplicated table.

    Writes ``frames`` and ``set_aside``. Returns each retained frame's source and copy counts.
    """
    output_dir = output_dir or new_scratch_path(spark, "unified")
    combined = uploads.union_sources(
        parsing.read_frames(read_table(spark, data_dir, "camera_messages")),
        uploads.read_uploaded_frames(read_table(spark, data_dir, "camera_batch_files")),
        compact.read_compact_dump(read_table(spark, data_dir, "compact_messages")),
    )
    with cached(combined) as validated:
        deduplicated = write_table(
            uploads.deduplicate_by_source_priority(filter_accepted(validated)),
            f"{output_dir}/frames",
        )
        rejected = filter_rejected(validated).select(
            "source", "source_id", "frame_index", "reason"
        )
        write_parquet(rejected, f"{output_dir}/set_aside")
    copy_count_columns = (f"{source}_copies" for source in uploads.SOURCES)
    source_columns = ("source", "source_id", "floor_id", "object_count")
    return deduplicated.select(
        "camera_id", "frame_id", "frame_time", *source_columns, *copy_count_columns
    )


def backfill_missed_frames(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the live camera history from the uploads, and return frame counts per camera.

    The backfill runs twice to simulate a retry; it is idempotent, so the second run adds nothing.
    """
    store = TableStore(spark, output_dir or new_scratch_path(spark, "backfill"))
    live_frames = frames.valid_messages(read_table(spark, data_dir, "camera_messages"))
    uploaded_frames = uploads.read_uploaded_frames(
        read_table(spark, data_dir, "camera_batch_files")
    )
    valid_uploads = filter_accepted(materialize(frames.entity_keys(uploaded_frames)))
    backfill.append_live_frames(live_frames, store)
    backfill.backfill_uploads(valid_uploads, store)
    backfill.backfill_uploads(valid_uploads, store)
    is_backfill = col("is_backfill")
    backfilled_frame_time = when(is_backfill, col("frame_time"))
    return (
        store.read(backfill.HISTORY)
        .unionByName(
            valid_uploads.selectExpr("camera_id", "true AS is_offer"),
            allowMissingColumns=True,
        )
        .groupBy("camera_id")
        .agg(
            count_if(~is_backfill).alias("live_frames"),
            count_if("is_offer").alias("offered_frames"),
            count_if(is_backfill).alias("inserted_frames"),
            count(is_backfill).alias("final_frames"),
            F.min(backfilled_frame_time).alias("first_inserted"),
            F.max(backfilled_frame_time).alias("last_inserted"),
        )
    )


def id_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every variant of a location, floor or camera ID to its document key, if it has one."""
    return payload_audits.id_variants(read_table(spark, data_dir, "camera_frames"))


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and value types that each camera server actually sends."""
    return payload_audits.field_census(read_table(spark, data_dir, "camera_messages"))


def exposed_login_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cameras whose raw messages expose credentials, without returning the credentials."""
    return payload_audits.find_exposed_credentials(
        read_table(spark, data_dir, "camera_messages")
    )
