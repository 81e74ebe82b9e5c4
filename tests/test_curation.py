"""Test that curated frames give the same results with cheaper plans and are never used implicitly."""

import pytest

from floorstream.operators import camera_health, documents, heatmaps, tracks
from floorstream.operators.frames import distinct_frames, valid_frames
from floorstream.plans import catalog
from floorstream.plans.ingest.queries import curate_frame_archive
from floorstream.sources.tables import CURATED_FRAMES, curated_frames
from tests.support.builders import detection, floor_id, frame, frames_table
from tests.support.comparison import assert_same_rows

OPERATORS = {
    "camera_latest": lambda df: documents.camera_latest(valid_frames(df)),
    "daily_top_cells": heatmaps.daily_top_cells,
    "frame_loss_and_restarts": camera_health.frame_losses,
    "track_summaries": lambda df: tracks.summarise_tracks(tracks.track_points(df)),
}


@pytest.fixture(scope="module")
def curated(spark, data_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("curated"))
    curate_frame_archive(spark, data_dir, output_dir)
    return curated_frames(spark, output_dir)


@pytest.mark.parametrize("name", OPERATORS)
def test_curation_preserves_operator_results(curated, archive, name):
    assert_same_rows(OPERATORS[name](curated), OPERATORS[name](archive))


def test_distinct_frames_for_one_day_prunes_partitions_without_shuffle(curated, capsys):
    distinct_frames(curated.filter("frame_day = '2024-03-05'")).explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(frame_day" in plan
    assert "Exchange" not in plan and "RLIKE" not in plan


def test_reports_include_frames_archived_after_curation(spark, tmp_path):
    base_dir = str(tmp_path)
    archive_path = f"{tmp_path}/camera_frames.parquet"
    frames_table(spark, [frame(0, [detection(id="1")])]).write.parquet(archive_path)
    curate_frame_archive(spark, base_dir, base_dir)
    new_frames = [frame(1, [detection(id="1")], level="2"), frame(2, floor=2)]
    frames_table(spark, new_frames, first_id=1).write.mode("append").parquet(
        archive_path
    )
    floors_df = catalog()["floor_latest"](spark, base_dir).select(
        "floor_id", "level", "frames"
    )
    assert_same_rows(floors_df, [(floor_id(1), "2", 2), (floor_id(2), "1", 1)])
    assert catalog()["track_summaries"](spark, base_dir).first().points == 2


def test_reading_incomplete_curation_raises(spark, tmp_path):
    (tmp_path / CURATED_FRAMES / "_temporary").mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        curated_frames(spark, str(tmp_path))
