"""Tests for hand-computed boundary cases and inputs that would make naive joins quadratic."""

import json
from random import Random

import pytest
from pyspark.sql.functions import col

from floorstream import schema
from floorstream.operators import (
    alignment,
    density,
    overlap,
    payload_audits,
    stored,
    tracks,
    zones,
)
from floorstream.plans import catalog
from floorstream.plans.specifications import load_specification
from tests.support.builders import (
    at,
    camera_id,
    detection,
    floor_id,
    frame,
    frames_table,
    messages_table,
    table,
    xy,
)
from tests.support.comparison import assert_same_rows, open_tables


def test_track_is_not_split_by_gap_of_exactly_ten_seconds(spark):
    frames = [frame(seconds, [detection(id="1")]) for seconds in (0, 10, 20.000001)]
    summaries_df = tracks.summarise_tracks(
        tracks.track_points(frames_table(spark, frames))
    )
    assert_same_rows(summaries_df.select("record_id", "points"), [(0, 2), (2, 1)])


def test_points_match_at_exactly_100_milliseconds_and_30_centimetres(spark):
    candidates = [(0.1, 0.3), (10.100001, 0.0), (20, 0.300001)]
    frames = [frame(seconds, [detection(0.0, 0.0)]) for seconds in (0, 10, 20)]
    frames += [
        frame(seconds, [detection(x, 0.0)], camera=2) for seconds, x in candidates
    ]
    matches_df = overlap.cross_camera_matches(frames_table(spark, frames))
    assert_same_rows(
        matches_df.select("record_id", "match_record_id"), [(0, 3), (3, 0)]
    )


def test_companion_tracks_require_proximity_in_four_of_five_frames(spark):
    def make_frames(distances: list[float], camera: int) -> list[dict]:
        pairs = ([detection(0.0, 0.0, "a"), detection(x, 0.0, "b")] for x in distances)
        return [frame(second, objects, camera) for second, objects in enumerate(pairs)]

    cases = [[1.5] * 4 + [9.0], [1.5] * 7 + [1.51] * 2, [1.0] * 4]
    frames = [
        row for camera, case in enumerate(cases) for row in make_frames(case, camera)
    ]
    companions_df = tracks.find_companion_tracks(
        tracks.track_points(frames_table(spark, frames))
    )
    metrics_df = companions_df.select(
        "camera_id", "shared_frames", "near_frames", "mean_distance"
    )
    assert_same_rows(metrics_df, [(camera_id(0), 5, 4, 3.0)])


def test_long_stationary_track_pairs_only_on_overlapping_frames(spark):
    detections = (
        [detection(id="dummy"), detection(id=str(i // 5))] for i in range(40_000)
    )
    frames_df = frames_table(
        spark, [frame(i, objects) for i, objects in enumerate(detections)]
    )
    companions_df = tracks.find_companion_tracks(tracks.track_points(frames_df))
    assert_same_rows(companions_df.groupBy("shared_frames").count(), [(5, 8_000)])


@pytest.mark.parametrize("gap, clusters", [(0.4999, 1), (0.5001, 2)])
def test_dense_clusters_merge_only_within_neighbour_radius(
    spark, monkeypatch, gap, clusters
):
    monkeypatch.setattr(density, "POINTS_PER_TASK", 400)
    line_a = [
        (0.02 + 0.6 * step / 10_000, 0.3 - 0.8 * step / 10_000) for step in range(3_000)
    ]
    offsets = [0.5002] * 1_700 + [gap] + [0.5002] * 1_299
    line_b = [
        (x + 0.8 * offset, y + 0.6 * offset) for (x, y), offset in zip(line_a, offsets)
    ]
    frames_df = frames_table(
        spark, [frame(0, [detection(*point) for point in line_a + line_b])]
    )
    assert density.density_clusters(frames_df).count() == clusters


def test_recovers_camera_shifts_despite_unrelated_and_stationary_detections(spark):
    rng = Random(0)
    shifts = {1: (0.0, 0.0), 2: (0.1, 0.0), 3: (0.0, -0.5), 4: (2.0, 0.0)}
    frames = []
    for second in range(40):
        people = [(rng.uniform(0, 8), rng.uniform(0, 8)) for _ in range(3)]
        for camera, (dx, dy) in shifts.items():
            objects = [
                detection(x + dx + rng.gauss(0, 0.02), y + dy) for x, y in people
            ]
            frames.append(
                frame(second, [*objects, *[detection(camera, 4.0)] * 3], camera)
            )
        frames.append(
            frame(second, [detection(rng.uniform(0, 8), rng.uniform(0, 8))], 5)
        )
    shifts_df = alignment.camera_shifts(frames_table(spark, frames))
    *matched, unmatched = sorted(
        shifts_df.filter(col("camera_a") == camera_id(1)).collect()
    )
    assert [row.status for row in matched] == ["aligned", "shifted", "shifted"]
    for row, camera in zip(matched, (2, 3, 4), strict=True):
        assert (row.shift_x, row.shift_y) == pytest.approx(shifts[camera], abs=0.03)
    assert (unmatched.status, unmatched.shift_x) == ("unmatched", None)


@pytest.fixture
def l_shaped_zone(spark):
    vertices = [(0.0, 0.0), (4.0, 0.0), (4.0, 1.0), (1.0, 1.0), (1.0, 4.0), (0.0, 4.0)]
    zone = {"zone_id": 1, "floor_text": floor_id(1).upper(), "zone_kind": "private"}
    return table(
        spark, [zone | {"outline": [xy(*vertex) for vertex in vertices]}], schema.ZONE
    )


def test_visit_ends_at_next_point_outside_zone(spark, l_shaped_zone):
    path = [xy(-1.0, 1.0), xy(0.0, 1.0), None, xy(3.0, 0.5), xy(2.0, 2.0), xy(1.0, 4.0)]
    frames = [
        frame(i, [detection(id="1", local_coordinates=pos)])
        for i, pos in enumerate(path)
    ]
    visits_df = zones.zone_visits(frames_table(spark, frames), l_shaped_zone)
    columns = ("record_id", "visit_number", "points", "left_at", "dwell_seconds")
    assert_same_rows(
        visits_df.select(*columns), [(1, 1, 2, at(4), 3.0), (5, 2, 1, at(5), 0.0)]
    )


def test_redaction_preserves_other_points_in_order_and_is_idempotent(
    spark, l_shaped_zone
):
    def make_documents(*point_lists) -> list[dict]:
        history = [
            None,
            *({"coordinates": points, "timestamp": at(0)} for points in point_lists),
        ]
        origin = {"world_coordinates": xy(10.0, 0.0)}
        return [{"floor_id": floor_id(1), **origin, "heatmap_datapoints": history}]

    private = xy(10.5, 4.0)
    public = [xy(12.0, 2.0), None, xy(None, 0.5), xy(0.5, 0.5)]
    unredacted = make_documents([public[0], private, *public[1:]], [private], None)
    expected_df = table(spark, make_documents(public, [], None), schema.FLOOR_DOCUMENT)
    for df in (table(spark, unredacted, schema.FLOOR_DOCUMENT), expected_df):
        assert_same_rows(
            zones.redact_private_zones(df, stored.FLOOR, l_shaped_zone), expected_df
        )


@pytest.mark.parametrize("name", ["zone_visits", "erase_private_zones"])
def test_zone_reports_match_specifications_on_larger_dataset(spark, recordings, name):
    with open_tables(recordings / "sf0.01") as database:
        expected = database.execute(load_specification(name)).fetchall()
    assert_same_rows(catalog()[name](spark, str(recordings / "sf0.01")), expected)


def test_field_profiling_handles_deep_nesting_without_python_fallback(
    spark, monkeypatch
):
    def assert_no_batches(batches):
        assert not list(batches)
        yield from ()

    monkeypatch.setattr(payload_audits, "_tally_paths", assert_no_batches)
    nested_payload = json.dumps(
        {"a": [[{"b": {"c": [[[1.5, None, 2**70, True]]]}}]]}
    ).encode()
    profile_df = payload_audits.field_census(
        messages_table(spark, [nested_payload, b"[1]"])
    )
    leaves_df = profile_df.filter("path = 'a[][].b.c[][][]'").select(
        "json_type", "occurrences"
    )
    assert_same_rows(leaves_df, [("number", 2), ("null", 1), ("boolean", 1)])


def test_field_profiling_counts_payloads_with_duplicate_keys(spark):
    df = payload_audits.field_census(
        messages_table(spark, [b'{"a": 1, "a": 2}', b'{"a": 3}'])
    )
    assert_same_rows(df.select("path", "json_type", "messages"), [("a", "number", 2)])
