"""Test cross-camera matching for shuffle size and matches across skewed time bucket boundaries."""

from floorstream.operators.overlap import cross_camera_matches
from tests.support.builders import detection, frame, frames_table
from tests.support.comparison import assert_same_rows
from tests.support.volumes import (
    SCENE_POINTS,
    make_two_camera_scene,
    measure_shuffle_bytes,
)


def test_matching_shuffle_bytes_per_point_are_bounded(spark, shuffled_joins):
    matches, shuffle_bytes = measure_shuffle_bytes(
        cross_camera_matches, frames_table(spark, make_two_camera_scene())
    )
    assert [row.candidates for row in matches] == [1] * SCENE_POINTS
    assert shuffle_bytes / SCENE_POINTS < 160


def test_points_with_skewed_timestamp_match_across_second_boundary(spark):
    frames = [frame(seconds, [detection()], camera=2) for seconds in (-0.05, 0.05, 5)]
    frames += [
        frame(5, [detection()]),
        *(frame(0, [detection()], frame_id=n) for n in range(2_000)),
    ]
    matches_df = cross_camera_matches(frames_table(spark, frames))
    expected = [(0, 2_000, 4), (1, 2_000, 4), (2, 1, 3), (3, 1, 2)]
    expected += [(record_id, 2, 0) for record_id in range(4, 2_004)]
    assert_same_rows(
        matches_df.select("record_id", "candidates", "match_record_id"), expected
    )
