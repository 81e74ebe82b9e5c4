"""Tests for the ML models: held-out accuracy on recorded and edge-case data, plus synthetic scenarios."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product
from statistics import mean, median

import numpy as np
import pytest

from floorstream.models import anomalies, forecast, journeys, object_classes
from floorstream.models.rhythms import cluster_hourly_profiles
from floorstream.plans.learning import queries
from floorstream.plans.learning.queries import TRAIN_UNTIL
from tests.support.builders import (
    at,
    camera_id,
    detection,
    floor_id,
    frame,
    frames_table,
    table,
)
from tests.support.comparison import (
    HAS_LOCAL_POSITION,
    assert_same_rows,
    group_rows,
    query_definition,
)

HAS_VALID_BBOX = "is_distinct AND bbox.tlx < bbox.brx AND bbox.tly < bbox.bry"
HOUR = 3_600


def local_position(row) -> tuple[float, float]:
    return tuple(row.local_coordinates.values())


def test_calibration_outperforms_median_position_baseline(spark, data_dir, database):
    examples = query_definition(
        database, "detections", f"{HAS_VALID_BBOX} AND {HAS_LOCAL_POSITION}"
    )
    expected, baseline_errors = [], []
    for camera_key, rows in group_rows(examples, "floor_id", "camera_id").items():
        training = [local_position(row) for row in rows if row.frame_time < TRAIN_UNTIL]
        for row in rows:
            if len(training) >= 30 and row.frame_time >= TRAIN_UNTIL:
                expected.append(
                    (row.record_id, row.object_index, *camera_key, *local_position(row))
                )
                baseline_errors.append(
                    math.dist(local_position(row), np.median(training, axis=0))
                )
    actual = queries.learn_camera_calibration(spark, data_dir).collect()
    assert_same_rows([row[:6] for row in actual], expected)
    errors = [math.dist(row[4:6], row[6:]) for row in actual]
    assert np.isfinite(errors).all()
    assert median(errors) <= median(baseline_errors) / 4


def test_classifier_labels_every_box_outside_training_set(spark, data_dir, database):
    def normalize_label(row) -> str | None:
        return (row.type or "").strip(" ").encode().lower().decode() or None

    boxes = query_definition(database, "detections", HAS_VALID_BBOX)
    training_labels = {
        normalize_label(row) for row in boxes if row.frame_time < TRAIN_UNTIL
    } - {None}
    inference_rows = [
        row
        for row in boxes
        if row.frame_time >= TRAIN_UNTIL or not normalize_label(row)
    ]
    actual = queries.classify_object_type(spark, data_dir).collect()
    expected = [
        (row.record_id, row.object_index, normalize_label(row))
        for row in inference_rows
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    assert {row.predicted_type for row in actual} <= training_labels


def test_classifier_outperforms_majority_class_baseline(spark, recordings):
    predictions_df = queries.classify_object_type(spark, str(recordings / "sf0.01"))
    labelled = predictions_df.filter("actual_type IS NOT NULL").collect()
    majority_count = max(Counter(row.actual_type for row in labelled).values())
    error_count = sum(row.predicted_type != row.actual_type for row in labelled)
    assert error_count <= (len(labelled) - majority_count) / 2


@pytest.mark.parametrize("classes_per_block", [object_classes.CLASSES_PER_BLOCK, 64])
def test_classifier_predicts_rare_class_among_hundreds(
    spark, monkeypatch, classes_per_block
):
    monkeypatch.setattr(object_classes, "CLASSES_PER_BLOCK", classes_per_block)
    heights = [int(60 * 1.2**step) for step in range(15)]
    box_sizes = [
        (round(height * 1.2**step), height)
        for height in heights
        for step in range(-10, 10)
    ]
    detections = [
        detection(box=(0, 900 - h, w, 900), type=f"c{n}")
        for n, (w, h) in enumerate(box_sizes)
    ]
    boxes_df = object_classes.labelled_boxes(
        frames_table(spark, [frame(0, detections + 4 * detections[:-1])])
    )
    predictions = object_classes.predict_classes(
        boxes_df, object_classes.fit_classifier(boxes_df)
    ).collect()
    assert len(predictions) == 1_496 and all(
        row.predicted_type == row.label for row in predictions
    )


@pytest.mark.parametrize("scale, bound", [("sf0.01", 1.05), ("sf0.1", 0.95)])
def test_forecast_mae_is_within_bound_of_floor_mean_baseline(
    spark, recordings, scale, bound
):
    forecasts = queries.forecast_floor_occupancy(
        spark, str(recordings / scale)
    ).collect()
    mae = mean(abs(row.forecast - row.actual) for row in forecasts)
    assert mae <= bound * mean(abs(row.baseline - row.actual) for row in forecasts)


def test_forecast_covers_every_held_out_hour_of_floors_with_enough_history(
    spark, data_dir, database
):
    expected = []
    for floor, rows in group_rows(
        query_definition(database, "distinct_frames"), "floor_id"
    ).items():
        counts_by_hour = defaultdict(list)
        for row in rows:
            hour = row.frame_time.replace(minute=0, second=0, microsecond=0)
            counts_by_hour[hour].append(float(row.object_count))
        train_loads = [
            mean(counts)
            for hour, counts in counts_by_hour.items()
            if hour < TRAIN_UNTIL
        ]
        test_hours = [
            hour
            for hour in counts_by_hour
            if hour >= TRAIN_UNTIL and len(train_loads) >= 3
        ]
        expected += [
            (floor, hour, mean(counts_by_hour[hour]), mean(train_loads))
            for hour in test_hours
        ]
    actual = queries.forecast_floor_occupancy(spark, data_dir).collect()
    assert_same_rows([row[:4] for row in actual], expected)
    assert actual and all(0 <= row.forecast < math.inf for row in actual)


def test_forecast_learns_daily_seasonality_and_floor_scale(spark):
    rng = np.random.default_rng(0)

    def build_hourly_rows(days: range) -> list[dict]:
        return [
            {
                "floor_id": floor_id(floor_scale),
                "hour_start": at((24 * day + hour) * HOUR),
                "load": floor_scale
                * (1 + min(hour, 12 - hour))
                * rng.lognormal(0, 0.15),
            }
            for floor_scale in (1, 2, 5)
            for day in days
            for hour in range(12)
        ]

    schema = "floor_id string, hour_start timestamp, load double"
    train_rows = build_hourly_rows(range(10))
    test_rows = build_hourly_rows(range(10, 13))
    forecast_df = forecast.forecast_loads(
        table(spark, train_rows, schema), table(spark, test_rows, schema)
    )
    for floor, rows in group_rows(forecast_df.collect(), "floor_id").items():
        baseline = mean(
            hour["load"] for hour in train_rows if hour["floor_id"] == floor
        )
        mae = mean(abs(row.forecast - row.load) for row in rows)
        assert mae < mean(abs(baseline - row.load) for row in rows) / 2


def test_track_prediction_covers_every_held_out_point_with_a_target(
    spark, data_dir, database
):
    tracks, expected = defaultdict(list), []
    for point in sorted(
        query_definition(database, "track_points"), key=lambda point: point.step
    ):
        tracks[str(point.track)].append(point)
    for track in tracks.values():
        for point in track[2:] if track[0].frame_time >= TRAIN_UNTIL else []:
            earliest, latest = (point.frame_time + timedelta(seconds=n) for n in (1, 2))
            if target := next(
                (p for p in track if earliest <= p.frame_time <= latest), None
            ):
                displacement = (target.x - point.x, target.y - point.y)
                expected.append(
                    (
                        point.record_id,
                        point.object_index,
                        target.frame_time,
                        *displacement,
                    )
                )
    actual = queries.predict_track_position(spark, data_dir).collect()
    assert_same_rows([row[:5] for row in actual], expected)
    assert actual and np.isfinite([row[5:] for row in actual]).all()


def test_track_prediction_outperforms_stationary_baseline(spark, recordings):
    predictions = queries.predict_track_position(
        spark, str(recordings / "sf0.01")
    ).collect()
    miss_count = sum(math.dist(row[3:5], row[5:]) > 0.5 for row in predictions)
    assert 2 * miss_count < sum(math.hypot(*row[3:5]) > 0.5 for row in predictions)


def test_hotspots_are_centroids_of_their_nearest_positions(spark, data_dir, database):
    rows_by_floor = group_rows(
        query_definition(database, "detections", HAS_LOCAL_POSITION), "floor_id"
    )
    positions = {
        floor: list(map(local_position, rows)) for floor, rows in rows_by_floor.items()
    }
    actual = group_rows(
        sorted(queries.cluster_floor_hotspots(spark, data_dir).collect()), "floor_id"
    )
    assert actual.keys() == {
        floor for floor, points in positions.items() if len(set(points)) >= 20
    }
    for floor, rows in actual.items():
        points, centroids = np.array(positions[floor]), [
            (r.centre_x, r.centre_y) for r in rows
        ]
        squared_errors = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert [row.hotspot for row in rows] == [0, 1, 2, 3] and centroids == sorted(
            centroids
        )
        assert (
            squared_errors.min(axis=1).sum()
            <= 0.4 * ((points - points.mean(axis=0)) ** 2).sum()
        )
        for row in rows:
            is_member = squared_errors.argmin(axis=1) == row.hotspot
            assert (row.members, row.floor_positions) == (is_member.sum(), len(points))
            assert row.squared_error == pytest.approx(
                squared_errors[is_member, row.hotspot].sum()
            )
            assert (
                math.dist(points[is_member].mean(axis=0), centroids[row.hotspot])
                <= 0.05
            )


def test_each_floor_profile_is_assigned_to_nearest_centroid(spark, data_dir, database):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for row in query_definition(database, "distinct_frames"):
        hourly_counts[row.floor_id][row.frame_time.hour] += row.object_count
    profiles = {
        floor: counts / counts.sum()
        for floor, counts in hourly_counts.items()
        if counts.sum() >= 50
    }
    actual = sorted(queries.cluster_floor_rhythms(spark, data_dir).collect())
    expected = [
        (floor, hourly_counts[floor].sum(), hourly_counts[floor].argmax())
        for floor in sorted(profiles)
    ]
    assert [row[:3] for row in actual] == expected
    clusters = group_rows(actual, "cluster_id")
    assert list(clusters) == [0, 1, 2] and len(actual) > 3
    centroids = [
        np.mean([profiles[r.floor_id] for r in rows], axis=0)
        for rows in clusters.values()
    ]
    for row in actual:
        distances = np.linalg.norm(profiles[row.floor_id] - centroids, axis=1)
        assert (
            row.distance == pytest.approx(distances[row.cluster_id]) == distances.min()
        )


def test_hourly_profile_clusters_are_independent_of_row_order(archive, configure):
    expected = cluster_hourly_profiles(archive).collect()
    configure("spark.sql.shuffle.partitions", "3")
    assert_same_rows(cluster_hourly_profiles(archive.repartition(5)), expected)


def test_flags_blocked_turned_and_failing_camera_hours(spark):
    def build_camera_detections(**overrides) -> list[dict]:
        return [detection(**{"x": 5.0 + offset} | overrides) for offset in range(4)]

    anomalous_hours = {
        10: [],
        11: build_camera_detections(x=40.0),
        12: build_camera_detections(box=(110, 320, 10, 20)),
    }
    frames = [
        frame(
            hour * HOUR + step,
            (
                anomalous_hours.get(hour, build_camera_detections())
                if camera == 1
                else build_camera_detections()
            ),
            camera,
        )
        for camera in (1, 2, 3)
        for hour in range(20)
        for step in range(3)
    ]
    features_df = anomalies.hourly_features(
        frames_table(spark, [*frames, frame(0, build_camera_detections(), camera=4)])
    )
    scored_df = anomalies.score_hours(features_df, anomalies.fit_baselines(features_df))
    assert_same_rows(
        scored_df.filter("finding != 'normal'").select(
            "camera_id", "hour_start", "finding"
        ),
        [
            (camera_id(1), at(10 * HOUR), "blocked"),
            (camera_id(1), at(11 * HOUR), "turned"),
            (camera_id(1), at(12 * HOUR), "failing"),
            (camera_id(4), at(0), "unknown"),
        ],
    )


def test_every_distinct_frame_is_counted_in_one_scored_hour(spark, data_dir, database):
    scored_hours = queries.score_camera_anomalies(spark, data_dir).collect()
    distinct_frames = query_definition(database, "distinct_frames")
    assert sum(row.frames for row in scored_hours) == len(distinct_frames)
    assert sum(row.detections for row in scored_hours) == sum(
        row.object_count for row in distinct_frames
    )
    assert all(row.score is None or 0 <= row.score < math.inf for row in scored_hours)


def test_links_visitor_across_cameras_gaps_and_floors(spark):
    def build_walk_frames(
        seconds: range, tracker_id: str, y: float = 0.0, **frame_kwargs
    ) -> list[dict]:
        def build_detections(second: int) -> list[dict]:
            box = (second, 20, second + 100, 320)
            person, duplicate = (
                detection(second, y + dy, tracker_id, box) for dy in (0, 0.05)
            )
            cart = detection(
                second, y + 1, "8", (second + 500, 20, second + 600, 99), type="Cart"
            )
            return [
                person,
                duplicate | {"id": "double"},
                cart,
                detection(math.nan, box=None),
            ]

        return [
            frame(second, build_detections(second), **frame_kwargs)
            for second in seconds
        ]

    visitor_frames = [
        *build_walk_frames(range(0, 8), "5", camera=1),
        *build_walk_frames(range(4, 12), "9", camera=2),
        *build_walk_frames(range(20, 26), "-1", camera=3),
        *build_walk_frames(range(60, 66), "5", camera=4, floor=2),
    ]
    other_visitor_frames = build_walk_frames(range(900, 906), "5", y=9.0, camera=1)
    static_frames = [
        frame(hour * HOUR, [detection(30.0, 3.0)], camera=5) for hour in range(3)
    ]
    frames_df = frames_table(
        spark,
        [*visitor_frames, *visitor_frames[:3], *other_visitor_frames, *static_frames],
    )
    columns = (
        "started_at",
        "duration_seconds",
        "unseen_seconds",
        "floors",
        "cameras",
        "sightings",
    )
    assert_same_rows(
        journeys.visitor_journeys(frames_df).select(*columns),
        [(at(0), 65.0, 44.0, 2, 4, 3), (at(900), 5.0, 0.0, 1, 1, 1)],
    )


def test_group_crossing_coverage_gap_yields_one_visit_per_person(spark):
    def build_group_detections(second: int) -> list[dict]:
        boxes = [(second + 200 * n, 20, second + 200 * n + 100, 320) for n in range(3)]
        return [detection(second - n, 0.0, str(n), box) for n, box in enumerate(boxes)]

    time_ranges = {1: range(0, 6), 2: range(20, 26)}
    frames = [
        frame(second, build_group_detections(second), camera)
        for camera in time_ranges
        for second in time_ranges[camera]
    ]
    visits_df = journeys.visitor_journeys(frames_table(spark, frames))
    assert_same_rows(visits_df.select("duration_seconds", "cameras"), [(25.0, 2)] * 3)


def test_crowd_is_not_double_counted_when_tracker_ids_change(spark):
    def build_crowd_detections(second: int) -> list[dict]:
        positions = product(range(0, 40, 2), repeat=2)
        return [
            detection(x, y, f"{second // 3}-{x}-{y}", box=None) for x, y in positions
        ]

    frames_df = frames_table(
        spark, [frame(second, build_crowd_detections(second)) for second in range(6)]
    )
    visits_df = journeys.visitor_journeys(frames_df)
    assert_same_rows(visits_df.select("duration_seconds", "tracks"), [(5.0, 2)] * 400)


def test_links_visitors_who_reappear_outside_all_areas(spark):
    def build_group_detections(y: float) -> list[dict]:
        return [detection(3.0 * n, y, str(n), box=None) for n in range(4)]

    frames_df = frames_table(
        spark,
        [
            frame(0, build_group_detections(-0.5)),
            frame(2, build_group_detections(0.5), camera=2),
        ],
    )
    visits_df = journeys.visitor_journeys(frames_df)
    assert_same_rows(visits_df.select("duration_seconds", "cameras"), [(2.0, 2)] * 4)
