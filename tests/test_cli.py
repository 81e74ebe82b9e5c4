"""End-to-end tests for the CLI commands. The corrupt input is synthetic."""

import json

import pytest
from pyspark.sql.functions import col, explode, posexplode_outer, substring_index

from floorstream.cli import main
from floorstream.plans import catalog
from floorstream.sinks.documents import FLOOR_HISTORY
from floorstream.sinks.publishing import PUBLISHED_FLOORS
from floorstream.sources.tables import read_table
from floorstream.storage.store import TableStore
from floorstream.streaming.occupancy import WINDOWS
from tests.support.builders import (
    SITE,
    as_sent,
    at,
    detection,
    floor_id,
    frame,
    messages_table,
    payload,
)
from tests.support.comparison import assert_same_rows


def run(*args: str, **options) -> None:
    main([*args, *(f"--{name}={value}" for name, value in options.items())])


def test_pipeline_builds_floor_document_from_raw_messages(spark, store, tmp_path):
    raw_dir, streams_dir, export_dir = (
        str(tmp_path / name) for name in ("raw", "streams", "exported")
    )
    frames = [
        frame(1, [detection(5.0, 6.0)]),
        frame(0),
        frame(0, floor=2),
        frame(0, floor="../odd"),
    ]
    messages_table(spark, [*map(payload, frames), b"{"]).write.parquet(raw_dir)
    run("route", source=raw_dir, target=streams_dir, checkpoint=tmp_path / "router")
    topic = f"floor-raw-{floor_id(1)}"
    run(
        "analytics",
        source=streams_dir,
        topic=topic,
        store=store.root,
        checkpoint=tmp_path / "floor",
    )
    run("compact-documents", store=store.root)
    run("export-documents", "floors", store=store.root, option=f"path={export_dir}")
    assert store.read(FLOOR_HISTORY).count() == 2
    assert_same_rows(
        spark.read.parquet(export_dir).select(
            "floor_id", "location_id", "heatmap_datapoints"
        ),
        [(floor_id(1), SITE, [([], at(0)), ([(5.0, 6.0)], at(1))])],
    )


def test_import_export_preserves_document_content_and_order(
    spark, data_dir, store, tmp_path
):
    run(
        "import-documents",
        store=store.root,
        cameras=f"{data_dir}/stored_cameras.parquet",
    )
    run(
        "export-documents", "cameras", store=store.root, option=f"path={tmp_path}/pages"
    )
    stored_df = read_table(spark, data_dir, "stored_cameras")
    attribute_cols = stored_df.drop("events").columns
    exploded_events = posexplode_outer("events").alias("place", "event")
    pages_df = spark.read.parquet(f"{tmp_path}/pages").select("*", exploded_events)
    assert_same_rows(
        pages_df.select(*attribute_cols, 500 * col("page") + col("place"), "event"),
        stored_df.select(*attribute_cols, exploded_events),
    )


def test_documents_are_published_once_and_read_by_id(spark, data_dir, store, tmp_path):
    for _ in range(2):
        run(
            "import-documents",
            store=store.root,
            floors=f"{data_dir}/stored_floors.parquet",
        )
        run("publish-documents", store=store.root, target=tmp_path / "site")
    entry_cols = ("floor_id", explode("heatmap_datapoints"))
    published_df = TableStore(spark, str(tmp_path / "site")).read(PUBLISHED_FLOORS)
    stored_df = read_table(spark, data_dir, "stored_floors")
    assert_same_rows(published_df.select(*entry_cols), stored_df.select(*entry_cols))
    run(
        "read-document", "floor", floor_id(0), store=store.root, output=tmp_path / "one"
    )
    assert spark.read.json(str(tmp_path / "one")).count() == 40


def test_live_job_reads_raw_messages(spark, store, tmp_path):
    raw_dir = str(tmp_path / "raw")
    messages_table(
        spark, [payload(frame(0, [detection()])), payload(id="7")]
    ).write.parquet(raw_dir)
    run(
        "live",
        "sliding-occupancy",
        source=raw_dir,
        store=store.root,
        checkpoint=tmp_path / "job",
    )
    windows_df = store.read(WINDOWS).select("window_start", "frames", "detections")
    assert_same_rows(windows_df, [(at(-60 * minutes), 1, 1) for minutes in (0, 5, 10)])


def test_load_files_ingests_directory_and_reports_unreadable_files(spark, tmp_path):
    text = json.dumps(
        {"cameras": [as_sent(frame(0)), None, as_sent(frame(1))]}, indent=2
    )
    (tmp_path / "in" / "late").mkdir(parents=True)
    (tmp_path / "in" / "late" / "no bytes.json").touch()
    (tmp_path / "in" / "whole é.json").write_text(text)
    (tmp_path / "in" / "cut.json").write_text(text[:-5])
    run("load-files", source=tmp_path / "in", output=tmp_path / "out")
    frames_df = spark.read.parquet(f"{tmp_path}/out/frames")
    assert_same_rows(
        frames_df.select("frame_index", "frame_time"), [(0, at(0)), (2, at(1))]
    )
    unreadable_df = spark.read.parquet(f"{tmp_path}/out/unreadable_files")
    assert_same_rows(
        unreadable_df.select(substring_index("file_name", "/in/", -1), "reason"),
        [("cut.json", "corrupt"), ("late/no%20bytes.json", "empty")],
    )


def test_report_accepts_settings_and_writes_tables(spark, data_dir, tmp_path):
    run(
        "run",
        "quarantine_bad_messages",
        data=data_dir,
        output=tmp_path,
        set="keep_payloads=true",
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert "payload" in quarantine_df.columns
    report_df = spark.read.parquet(f"{tmp_path}/quarantine_bad_messages")
    assert report_df.count() == quarantine_df.count() > 0
    with pytest.raises(SystemExit, match="no setting cutoff"):
        run("run", "floor_latest", data=data_dir, set="cutoff=2024-03-01")


def test_list_shows_every_report_with_description(capsys):
    run("list")
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == catalog().keys()
