"""Tests for nested documents and for the analytics job across batches, restarts and replays."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, explode, lit, sequence, size

from floorstream import schema
from floorstream.operators import documents
from floorstream.operators.frames import valid_frames
from floorstream.plans import catalog
from floorstream.sinks.documents import (
    CAMERA_HISTORY,
    CAMERAS,
    FLOOR_HISTORY,
    FLOORS,
    QUARANTINE,
    floor_upsert,
    import_floors,
    read_document,
)
from floorstream.sinks.publishing import PUBLISHED_FLOORS, publish
from floorstream.sinks.reprocessing import reprocess_quarantine
from floorstream.storage.store import TableStore
from floorstream.streaming.analytics import start_analytics
from tests.support.builders import (
    SITE,
    at,
    camera_id,
    detection,
    floor_id,
    frame,
    frames_table,
    messages_table,
    payload,
    table,
    xy,
)
from tests.support.comparison import assert_same_rows

DAY = 86_400


def make_floor_document(floor_number: int, *offsets_seconds: float | None) -> dict:
    history = [
        {"coordinates": [], "timestamp": at(offset)} for offset in offsets_seconds
    ]
    attributes = {
        "location_id": SITE,
        "level": "stored",
        "world_coordinates": xy(7.0, 8.0),
    }
    return {
        "floor_id": floor_id(floor_number),
        **attributes,
        "heatmap_datapoints": history,
    }


def test_late_frame_appends_to_history_without_overwriting_latest_state(
    spark, store, feed
):
    job = feed(start_analytics)
    latest_frame = frame(20, floor=2, level=None, label="Till")
    job.send(
        messages_table(spark, [payload(frame(10, floor=2)), payload(latest_frame)])
    )
    late_frames = [frame(5, floor=1), frame(6, floor=floor_id(2).upper())]
    job.send(messages_table(spark, map(payload, late_frames), first_id=2))
    assert_same_rows(
        store.read(FLOORS).select("floor_id", "level"),
        [(floor_id(1), "1"), (floor_id(2), None)],
    )
    assert_same_rows(
        store.read(CAMERAS).select("camera_id", "floor_id", "description"),
        [(camera_id(1), floor_id(2), "Till")],
    )
    assert store.read(FLOOR_HISTORY).count() == store.read(CAMERA_HISTORY).count() == 4


def test_resent_frame_is_counted_again_but_batch_replay_is_idempotent(
    spark, store, feed
):
    job = feed(start_analytics)
    job.send(messages_table(spark, [payload(), payload(), b"{}"]))
    job.forget(batch_id=0)
    job.resume()
    assert (job.checkpoint / "commits" / "0").exists()
    counts = [
        store.read(table).count()
        for table in (FLOOR_HISTORY, CAMERA_HISTORY, QUARANTINE)
    ]
    assert counts == [2, 2, 1]


def test_store_rejects_second_checkpoint(spark, feed, tmp_path):
    messages_df = messages_table(spark, [payload()])
    feed(start_analytics).send(messages_df)
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        feed(start_analytics, folder=tmp_path / "other").send(messages_df)


def test_hourly_bucket_is_split_when_it_exceeds_part_size(spark, many_tasks):
    frames = [frame(seconds) for seconds in (4, 3600, 2, 0, None, 3, 1)]
    entries_df = documents.floor_entries(valid_frames(frames_table(spark, frames)))
    history_df = documents.floor_heatmap_history(entries_df, part_size=2)
    assert_same_rows(
        history_df.select("bucket", "part", "heatmap_datapoints.timestamp"),
        [
            ("2024-03-04T09", 0, [at(0), at(1)]),
            ("2024-03-04T09", 1, [at(2), at(3)]),
            ("2024-03-04T09", 2, [at(4)]),
            ("2024-03-04T10", 0, [at(3600)]),
            ("untimed", 0, [None]),
        ],
    )


def test_camera_pages_follow_frame_order_across_floors(spark, many_tasks):
    frames = [frame(0, floor=number % 2, frame_id=number) for number in (3, 1, 2)]
    frames += [frame(0, frame_id=None), frame(None, frame_id=9)]
    events_df = documents.camera_events(valid_frames(frames_table(spark, frames)))
    assert_same_rows(
        documents.camera_event_history(events_df, page_size=2).select(
            "page", "events.frame_id"
        ),
        [(0, [9, None]), (1, [1, 2]), (2, [3])],
    )


def test_hourly_bucket_is_not_split_by_default(spark):
    record_ids = explode(sequence(lit(0), lit(100_000)))
    same_timestamp_df = frames_table(spark, [frame(0)]).withColumn(
        "record_id", record_ids
    )
    history_df = documents.floor_heatmap_history(
        documents.floor_entries(valid_frames(same_timestamp_df))
    )
    assert_same_rows(history_df.select(size("heatmap_datapoints")), [(100_001,)])


def test_entries_and_events_preserve_detection_order(spark, tmp_path):
    frames = [frame(0, [detection(9.0, 8.0, "b"), detection(1.0, 2.0, "a")]), frame(1)]
    frames_table(spark, frames).write.parquet(f"{tmp_path}/camera_frames.parquet")
    entries_df = catalog()["floor_entries"](spark, str(tmp_path))
    events_df = catalog()["camera_events"](spark, str(tmp_path))
    positions = [(0, 0, 9.0, 8.0), (0, 1, 1.0, 2.0), (1, -1, None, None)]
    assert_same_rows(
        entries_df.select("record_id", "object_index", "x", "y"), positions
    )
    detections = [(0, "b", 9.0, 320), (1, "a", 1.0, 320), (-1, None, None, None)]
    assert_same_rows(
        events_df.select("object_index", "object_id", "world_x", "bry"), detections
    )


def test_frame_overrides_stored_entry_on_tie_and_reimport_is_noop(spark, store):
    stored_df = table(
        spark,
        [make_floor_document(1, 5), make_floor_document(2, 5, None)],
        schema.FLOOR_DOCUMENT,
    )
    frames_df = frames_table(spark, [frame(5, floor=1), frame(4.999999, floor=2)])
    with store.transaction() as txn:
        import_floors(stored_df, txn)
        floor_upsert(valid_frames(frames_df), txn)
    with store.transaction() as txn:
        import_floors(stored_df, txn)
    levels = [(floor_id(1), "1"), (floor_id(2), "stored")]
    assert_same_rows(store.read(FLOORS).select("floor_id", "level"), levels)
    assert store.read(FLOOR_HISTORY).count() == 5


def test_read_document_filters_by_id_and_prunes_files_by_day(spark, store, capsys):
    frames = [
        frame(day and day * DAY, floor=floor)
        for day in (None, 0, 1, 2, 3)
        for floor in (1, 2)
    ]
    with store.transaction() as txn:
        floor_upsert(valid_frames(frames_table(spark, frames)), txn)

    def read_floor(document_id: str, *days: float | None):
        bounds = (at(day and day * DAY) for day in days)
        document_df = read_document(store.snapshot(), "floor", document_id, *bounds)
        return document_df.select("position", "frame_time")

    assert read_floor(floor_id(2)).count() == 5
    assert read_floor(floor_id(3)).isEmpty() and read_floor("no uuid").isEmpty()
    assert_same_rows(read_floor(floor_id(2), 8, 9), [(None, None)])
    assert_same_rows(read_floor(floor_id(2), None, 1), [(0, at(0))])

    store.read(FLOOR_HISTORY).filter(col("floor_id") == floor_id(2)).explain(
        "formatted"
    )
    assert f"EqualTo(floor_id,{floor_id(2)})" in capsys.readouterr().out
    first_day_file, *_, untimed_file = sorted(store.read(FLOOR_HISTORY).inputFiles())
    for pruned_file in (first_day_file, untimed_file):
        Path(urlparse(pruned_file).path).write_text("made unreadable for the test")
    in_range_df = read_floor(f"urn:uuid:{floor_id(2).upper()}", 1, 3)
    assert_same_rows(in_range_df, [(0, at(DAY)), (1, at(2 * DAY))])


def test_publish_upserts_records_and_is_idempotent(spark, store, tmp_path):
    target = TableStore(spark, str(tmp_path / "target"))
    with store.transaction() as txn:
        stored_floors = [
            make_floor_document(1),
            make_floor_document(2, 0),
            make_floor_document(3, 0),
        ]
        import_floors(table(spark, stored_floors, schema.FLOOR_DOCUMENT), txn)
    publish(store.snapshot(), target)
    with store.transaction() as txn:
        floor_upsert(
            valid_frames(frames_table(spark, [frame(1), frame(1, floor=2)])), txn
        )
    publish(store.snapshot(), target)
    publish(store.snapshot(), target)
    assert target.snapshot().version == 2
    published_df = target.read(PUBLISHED_FLOORS).select(
        "_id", "level", size("heatmap_datapoints")
    )
    expected = [(1, "1", 1), (2, "1", 2), (3, "stored", 1)]
    assert_same_rows(
        published_df,
        [(f"{floor_id(n)}/2024-03-04T09/0", *rest) for n, *rest in expected],
    )


def test_recovered_frame_is_stored_once_and_removed_from_quarantine(spark, store, feed):
    payloads = [
        payload(),
        payload(location=None),
        payload(frame(camera=2), location=None),
        b"{",
    ]
    messages_df = messages_table(spark, payloads)
    feed(start_analytics).send(messages_df)
    floors_df = table(spark, [make_floor_document(4)], schema.FLOOR_DOCUMENT)
    known_cameras = [{"camera_id": camera_id(1), "floor_id": floor_id(4)}]
    for _ in range(2):
        reprocess_quarantine(
            messages_df,
            floors_df,
            table(spark, known_cameras, schema.CAMERA_DOCUMENT),
            store,
        )
    assert store.snapshot().version == 2
    assert_same_rows(store.read(QUARANTINE).select("message_id"), [(2,), (3,)])
    entries_df = store.read(FLOOR_HISTORY).select("record_id", "floor_id")
    assert_same_rows(entries_df, [(0, floor_id(1)), (1, floor_id(4))])
    assert store.read(CAMERA_HISTORY).count() == 2
