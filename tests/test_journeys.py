"""Test that journeys have a small shuffle size and are independent of site-hour partitioning."""

from floorstream.models import journeys
from tests.support.builders import detection, frame, frames_table
from tests.support.comparison import assert_same_rows
from tests.support.volumes import (
    SCENE_POINTS,
    make_two_camera_scene,
    measure_shuffle_bytes,
)


def test_journey_shuffle_bytes_per_point_are_bounded(spark, shuffled_joins):
    frames_df = frames_table(spark, make_two_camera_scene())
    visits, shuffle_bytes = measure_shuffle_bytes(journeys.visitor_journeys, frames_df)
    assert [(visit.tracks, visit.points) for visit in visits] == [(2, 20)] * 900
    assert shuffle_bytes / SCENE_POINTS < 350


def test_candidate_links_span_sparse_and_dense_hours(spark, monkeypatch):
    monkeypatch.setattr(journeys, "ENDS_PER_TASK", 4)
    # Disable the fallback search over unmatched rows, which would mask a missed candidate link.
    get_unmatched = journeys._leftovers
    monkeypatch.setattr(
        journeys, "_leftovers", lambda *dfs: get_unmatched(*dfs).limit(0)
    )
    frames = [
        frame(second, [detection(id="1", box=(n, 20, 110, 320))])
        for n, second in enumerate(
            [3_479, 3_480, 3_600, 3_601, 7_180, 7_181, 7_210, 7_211]
        )
    ]
    visits_df = journeys.visitor_journeys(frames_table(spark, frames))
    expected = [(0, 2, 120.0), (4, 2, 29.0)]
    assert_same_rows(
        visits_df.select("record_id", "sightings", "unseen_seconds"), expected
    )
