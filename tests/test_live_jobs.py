"""Test streaming tables between micro-batches. Each batch restarts the job from its checkpoint."""

from collections import Counter
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from floorstream.plans.live import queries
from floorstream.storage import store as store_module
from floorstream.streaming import (
    crowds,
    deduplication,
    heatmaps,
    monitoring,
    occupancy,
    synchronisation,
)
from tests.support.builders import (
    at,
    camera_id,
    detection,
    floor_id,
    frame,
    frames_table,
    messages_table,
    payload,
)
from tests.support.comparison import assert_same_rows, group_rows, query_definition

HOUR = 3_600
DAY = 24 * HOUR
YEAR = 365 * DAY


def test_deduplication_keeps_one_input_record_per_frame(spark, data_dir, database):
    valid_filter = "reason IS NULL AND frame_id IS NOT NULL AND frame_time IS NOT NULL"
    frames = query_definition(
        database, "sent_frames", f"source = 'live' AND {valid_filter}"
    )
    actual = queries.stream_deduplicate_frames(spark, data_dir).collect()
    frames_by_key = group_rows(frames, "camera_id", "frame_id", "frame_time")
    assert_same_rows([row[:3] for row in actual], frames_by_key)
    retained_ids = {row.message_id for row in actual}
    expected = [
        (*key, record.record_id, record.floor_id, record.object_count)
        for key, records in frames_by_key.items()
        for record in records
        if record.record_id in retained_ids
    ]
    assert_same_rows(actual, expected)


def test_future_timestamp_does_not_drop_other_frames_as_late(spark, store, feed):
    job = feed(deduplication.start_deduplication)
    job.send(messages_table(spark, [payload(frame(0)), payload(frame(YEAR))]))
    next_batch = [
        frame(0, camera=camera_id(1).upper()),
        frame(1),
        frame(0, camera=2),
        frame(None),
    ]
    job.send(messages_table(spark, map(payload, next_batch), first_id=2))
    unique_df = store.read(deduplication.UNIQUE_FRAMES).select("record_id")
    assert_same_rows(unique_df, [(0,), (1,), (3,), (4,)])
    rejected_df = store.read(deduplication.REJECTED_MESSAGES).select(
        "message_id", "reason"
    )
    assert_same_rows(rejected_df, [(5, "no_frame_id_or_time")])


def test_heatmap_applies_decay_to_late_points(spark, store, feed):
    job = feed(heatmaps.start_live_heatmap)
    for index, hours in enumerate((16, 14)):
        job.send(
            messages_table(spark, [payload(frame(hours * HOUR, [detection()]))], index)
        )
    cells_df = store.read(heatmaps.LIVE_HEATMAP).select("points", "last_seen", "heat")
    assert_same_rows(cells_df, [(2, at(16 * HOUR), 1.25)])


def test_bounded_state_retains_heavy_cells_at_high_cardinality(spark, store, feed):
    job = feed(heatmaps.start_heavy_cells)
    rng = Random(0)
    counts = Counter()
    for batch in range(3):
        cell_xs = [-1] * 30 + [-2] * (75 * (batch == 0)) + [-3] * 9
        cell_xs += rng.choices(range(2_000), k=1_000)
        counts.update(cell_xs)
        objects = [detection(x + 0.5, 0.5) for x in cell_xs] + [detection(float("nan"))]
        job.send(frames_table(spark, [frame(None, objects)], batch))
        assert (
            len(store.read(heatmaps.CELL_COUNTERS).first().counters)
            <= heatmaps.MAX_COUNTERS
        )
    estimates = {row.cell_x: row for row in heatmaps.heavy_cells(store).collect()}
    assert estimates.keys() == {-1, -2}
    for x, row in estimates.items():
        assert row.floor_points == counts.total()
        assert 0 <= counts[x] - row.points_estimate <= counts.total() / 100


def test_late_frame_merges_two_sessions(spark, store, feed):
    def read_sessions():
        return store.read(occupancy.SESSIONS).select(
            "started_at", "ended_at", "frames", "cameras"
        )

    job = feed(occupancy.start_activity_sessions)
    objects = [detection()]
    job.send(
        frames_table(spark, [frame(seconds, objects) for seconds in (-30, 30, 61)])
    )
    assert read_sessions().count() == 3
    job.send(
        frames_table(spark, [frame(0, objects, camera=2), frame(45, [])], first_id=3)
    )
    assert_same_rows(read_sessions(), [(at(-30), at(30), 3, 2), (at(61), at(61), 1, 1)])


def test_silence_alert_opens_on_inactivity_and_closes_on_recovery(spark, store, feed):
    def make_heartbeat(camera, hours):
        return frame(None, camera=camera, received_at=at(hours * HOUR))

    job = feed(monitoring.start_silence_alerts)
    job.send(frames_table(spark, [make_heartbeat(1, 0), make_heartbeat(2, 6)]))
    assert store.read(monitoring.ALERTS).isEmpty()
    job.send(frames_table(spark, [make_heartbeat("no uuid", 7)], first_id=2))
    open_alert = (camera_id(1), at(0), None, 7 * HOUR * 10**6, "open")
    assert_same_rows(store.read(monitoring.ALERTS), [open_alert])
    job.send(frames_table(spark, [make_heartbeat(1, 9)], first_id=3))
    closed_alert = (camera_id(1), at(0), at(9 * HOUR), 9 * HOUR * 10**6, "closed")
    assert_same_rows(store.read(monitoring.ALERTS), [closed_alert])


def test_feed_health_is_idempotent_on_batch_replay(spark, store, feed):
    job = feed(monitoring.start_feed_health)
    job.send(messages_table(spark, [payload(), b""]))
    job.forget(batch_id=0)
    job.send(messages_table(spark, [b"{}"], first_id=2))
    count_columns = ("messages", "empty_messages", "invalid_frames", "valid_frames")
    assert_same_rows(
        store.read(monitoring.FEED_HEALTH).select(*count_columns), [(3, 1, 1, 1)]
    )


def test_frames_are_paired_once_across_batches(spark, store, feed):
    job = feed(synchronisation.start_synchronisation)
    job.send(frames_table(spark, [frame(0, camera=2), frame(0.01, camera=2)]))
    batch = [
        frame(-0.05, camera=1, received_at=at(601)),
        frame(0, camera=3, received_at=at(1300)),
    ]
    job.send(frames_table(spark, batch, first_id=2))
    pairs_df = store.read(synchronisation.FRAME_PAIRS)
    assert_same_rows(
        pairs_df.select("record_id_a", "record_id_b", "offset_us"), [(2, 0, 50_000)]
    )


def test_crowd_alerts_use_per_camera_baseline_delay(spark, store, feed):
    def make_clip(camera, arrival, delay, people=5):
        objects = [detection()] * people
        arrivals = range(arrival, arrival + 3)
        return [
            frame(time - delay, objects, camera, received_at=at(time))
            for time in arrivals
        ]

    job = feed(crowds.start_crowd_alerts)
    skew = -21 * DAY
    slow_clock = make_clip(1, 0, 90)
    fast_clock = make_clip(2, 0, skew, people=0)
    job.send(frames_table(spark, [*slow_clock, *fast_clock, *make_clip(3, 0, 1)[:2]]))
    late_clip = make_clip(2, 120, skew + 2 * DAY)
    live = make_clip(2, 5 * HOUR, skew + 5)
    job.send(
        frames_table(
            spark, [*late_clip, *live, *make_clip(1, 5 * HOUR, DAY)], first_id=10
        )
    )
    job.send(frames_table(spark, make_clip(3, 0, 1)[2:], first_id=20))
    alerts = store.read(crowds.CROWD_ALERTS).select(
        "camera_id", "minute_start", "crowded_frames"
    )
    expected = [(1, 0), (2, 5 * HOUR), (3, 0)]
    assert_same_rows(
        alerts, [(camera_id(camera), at(minute), 3) for camera, minute in expected]
    )


def test_multi_day_session_is_extended(spark, store, feed):
    job = feed(occupancy.start_activity_sessions)
    objects = [detection()]
    job.send(
        frames_table(
            spark, [frame(seconds, objects) for seconds in range(0, 3 * DAY, 30)]
        )
    )
    job.send(frames_table(spark, [frame(3 * DAY, objects)], first_id=10_000))
    sessions_df = store.read(occupancy.SESSIONS).select("started_at", "ended_at")
    assert_same_rows(sessions_df, [(at(0), at(3 * DAY))])


@pytest.mark.parametrize(
    "start_job, table",
    [
        (heatmaps.start_live_heatmap, heatmaps.LIVE_HEATMAP),
        (occupancy.start_activity_sessions, occupancy.SESSIONS),
        (monitoring.start_silence_alerts, monitoring.ACTIVE_PERIODS),
    ],
)
def test_batch_skips_unaffected_partitions(
    spark, store, feed, monkeypatch, start_job, table
):
    def send_batch(frames: list[dict], first_id: int) -> None:
        if table is heatmaps.LIVE_HEATMAP:
            job.send(messages_table(spark, map(payload, frames), first_id))
        else:
            job.send(frames_table(spark, frames, first_id))

    job, objects = feed(start_job), [detection()]
    send_batch(
        [frame(day * DAY, objects, n, n) for day in range(0, 40, 4) for n in range(12)],
        0,
    )
    with store.transaction() as txn:
        txn.replace(table, txn.read(table))
    on_floor = col("floor_id") == floor_id(0)
    on_last_day = col("started_at") >= at(36 * DAY)
    is_affected = on_floor if table is heatmaps.LIVE_HEATMAP else on_last_day
    (partition,) = (
        store.read(table).filter(is_affected).select(table.partition()).first()
    )
    files = [Path(urlparse(uri).path) for uri in store.read(table).inputFiles()]
    unaffected = {
        file: file.read_bytes() for file in files if f"={partition}/" not in str(file)
    }
    initial_count = store.read(table).count()
    for file in unaffected:
        file.write_text("made unreadable for the test")

    monkeypatch.setattr(store_module, "MAX_KEYED_SEGMENTS", 1)
    for day in (37, 38):
        send_batch([frame(day * DAY, [detection(day)], 0, 0)], 1_000 + day)
    for file, content in unaffected.items():
        file.write_bytes(content)
    current_files = {Path(urlparse(uri).path) for uri in store.read(table).inputFiles()}
    assert len(unaffected) > 5 and unaffected.keys() <= current_files
    assert store.read(table).count() == initial_count + 2
