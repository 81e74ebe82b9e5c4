"""Tests for zone visit shuffle volume and edge cases. All test data is synthetic."""

from random import Random

import pytest

from floorstream import schema
from floorstream.distributed import lookups
from floorstream.operators.zones import join_zones, zone_visits
from tests.support.builders import (
    at,
    detection,
    floor_id,
    frame,
    frames_table,
    table,
    xy,
)
from tests.support.comparison import assert_same_rows
from tests.support.volumes import measure_shuffle_bytes

VISIT_COLUMNS = ("zone_id", "record_id", "visit_number", "points", "left_at")


def strip(zone_id: int, min_x: float, max_x: float, **overrides) -> dict:
    """Build an unnamed rectangular zone from `min_x` to `max_x`, four metres deep."""
    outline = [xy(min_x, 0.0), xy(max_x, 0.0), xy(max_x, 4.0), xy(min_x, 4.0)]
    return {
        "zone_id": zone_id,
        "floor_text": floor_id(1),
        "outline": outline,
    } | overrides


def make_track(*x_positions: float | None, start: int = 0) -> list[dict]:
    """Build frames one second apart for a single object at the given local x positions."""
    return [
        frame(
            second, [detection(id="1", local_coordinates=xy(x, 1.0))], record_id=second
        )
        for second, x in enumerate(x_positions, start)
    ]


def test_overlapping_zones_add_minimal_shuffle_volume(spark):
    rng = Random(0)
    frames_df = frames_table(
        spark, make_track(*(rng.uniform(1, 3) for _ in range(3_000)))
    )

    def get_shuffle_bytes(zone_count: int) -> int:
        zones_df = table(
            spark, (strip(i, 0.0, 4.0 + i) for i in range(zone_count)), schema.ZONE
        )
        visits, num_bytes = measure_shuffle_bytes(
            lambda df: zone_visits(df, zones_df), frames_df
        )
        assert [visit.points for visit in visits] == [3_000] * zone_count
        return num_bytes

    assert get_shuffle_bytes(20) < 1.2 * get_shuffle_bytes(1)


@pytest.mark.parametrize("broadcast_limit", [lookups.MAX_BROADCAST_BYTES, 0])
def test_duplicate_and_incomplete_rows_add_no_visits(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", broadcast_limit)
    duplicate_zones = [strip(1, 6.0, 10.0)] * 2
    multipart_zone = [strip(2, 6.5, 7.5), strip(2, 7.0, 30.0)]
    invalid_zones = [
        strip(3, 0.0, 40.0, floor_text=None),
        strip(4, 0.0, 40.0, outline=None),
    ]
    zones_df = table(
        spark, duplicate_zones + multipart_zone + invalid_zones, schema.ZONE
    )
    frames = make_track(6.7, 7.2, None, 9.0, 5.0, 11.0, 7.0, None) + make_track(
        9.0, start=30
    )
    visits_df = zone_visits(frames_table(spark, frames * 2), zones_df)
    assert_same_rows(
        visits_df.select(*VISIT_COLUMNS),
        [
            (1, 0, 1, 3, at(4)),
            (1, 6, 2, 1, at(6)),
            (1, 30, 1, 1, at(30)),
            (2, 0, 1, 3, at(4)),
            (2, 5, 2, 2, at(6)),
            (2, 30, 1, 1, at(30)),
        ],
    )


@pytest.mark.parametrize(
    "sent, drawn", [([], [strip(1, 0.0, 4.0)]), (make_track(1.0), [])]
)
def test_empty_input_returns_no_visits(spark, sent, drawn):
    assert zone_visits(
        frames_table(spark, sent), table(spark, drawn, schema.ZONE)
    ).isEmpty()


def test_join_zones_matches_point_to_all_containing_zones(spark):
    points = ({"floor_id": floor_id(1), **xy(x, 1.0)} for x in (1.0, 4.0, 9.0, None))
    df = table(spark, points, "floor_id string, x double, y double")
    joined_df = join_zones(
        df, table(spark, [strip(1, 0.0, 4.0), strip(2, 4.0, 8.0)], schema.ZONE)
    )
    assert joined_df.columns == [*df.columns, "zone_id", "zone_name", "zone_kind"]
    assert_same_rows(joined_df.select("x", "zone_id"), [(1.0, 1), (4.0, 1), (4.0, 2)])
