"""Tests that compare each report expressible in plain SQL with its SQL specification."""

import pytest

from floorstream.plans import catalog
from floorstream.plans.specifications import load_specification, list_specified_reports
from tests.support.comparison import assert_same_rows
from tests.support.failures import losing_shuffle_output


@pytest.mark.parametrize("name", list_specified_reports())
def test_report_matches_sql_specification(spark, data_dir, database, name):
    report = catalog()[name](spark, data_dir)
    cursor = database.execute(load_specification(name))
    assert report.columns == [column[0] for column in cursor.description]
    expected = cursor.fetchall()
    assert expected, "the test tables should give every report something to find"
    assert_same_rows(report, expected)


@pytest.mark.parametrize(
    "name", ["camera_event_history", "frozen_feeds", "zone_visits"]
)
def test_report_is_unchanged_with_many_partitions(
    spark, data_dir, database, many_tasks, name
):
    expected = database.execute(load_specification(name)).fetchall()
    assert_same_rows(catalog()[name](spark, data_dir), expected)


@pytest.mark.parametrize(
    "name",
    [
        "camera_event_history",
        "hot_regions",
        "stitch_tracks_across_cameras",
        "track_summaries",
        "upsert_floor_documents",
    ],
)
def test_report_recovers_from_lost_shuffle_output(
    spark, data_dir, database, many_tasks, name
):
    expected = database.execute(load_specification(name)).fetchall()
    with losing_shuffle_output(spark) as injected_failures:
        assert_same_rows(catalog()[name](spark, data_dir), expected)
    assert injected_failures
