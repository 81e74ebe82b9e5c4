"""Test publishing for store scan counts and edge-case documents. All documents are synthetic."""

import re
from collections import Counter

import pytest

from floorstream import schema
from floorstream.plans.stored.queries import publish_documents
from floorstream.sinks.documents import floor_documents, import_floors
from floorstream.sinks.publishing import PUBLISHED_FLOORS, publish
from floorstream.sources.tables import SCHEMAS
from floorstream.storage.store import TableStore
from tests.support.builders import (
    at,
    camera_id,
    detection,
    floor_id,
    frame,
    message,
    payload,
    table,
    xy,
)
from tests.support.comparison import assert_same_rows

ENTRY = {"coordinates": [xy(None, 1.0), None], "timestamp": at(0)}
EVENT = {"objects": [detection(direction=None), None], "timestamp": at(0)}
EDGE_CASE_FLOORS = [
    {
        "floor_id": floor_id(1),
        "heatmap_datapoints": [ENTRY, ENTRY, None, {"coordinates": None}],
    },
    {"floor_id": floor_id(2), "level": "no history", "heatmap_datapoints": None},
    {"floor_id": "no uuid", "heatmap_datapoints": []},
]
EDGE_CASE_CAMERAS = [
    {"camera_id": camera_id(1), "events": None},
    {"camera_id": camera_id(2), "events": [EVENT, EVENT, None, {"objects": None}]},
]


@pytest.fixture
def store_scans(spark, monkeypatch, capsys):
    """Count scans of each table under a ``store`` directory in checkpointed DataFrames' plans."""
    df_class = type(spark.range(0))
    scan_counts = Counter()
    original_checkpoint = df_class.checkpoint

    def count_scans_and_checkpoint(df):
        df.explain("formatted")
        scan_counts.update(
            re.findall(r"Location: .*?/store/(\w+)/segment", capsys.readouterr().out)
        )
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", count_scans_and_checkpoint)
    return scan_counts


def test_documents_are_built_once_per_snapshot(
    spark, tmp_path, many_tasks, store_scans
):
    payloads = [*[payload(frame(1, [detection()], floor=2))] * 2, None]
    messages = [message(*item, topic="floor-raw-2") for item in enumerate(payloads)]
    tables = dict(
        stored_floors=EDGE_CASE_FLOORS,
        stored_cameras=EDGE_CASE_CAMERAS,
        floor_messages=messages,
    )
    for name, rows in tables.items():
        table(spark, rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    assert_same_rows(
        publish_documents(spark, str(tmp_path)).drop("parent_id"),
        [
            ("floor", floor_id(1), None, 4, 4, 4, 4),
            ("floor", floor_id(2), "1", 0, 2, 2, 2),
            ("floor", "no uuid", None, 0, 0, 0, 0),
            ("camera", camera_id(1), "Door", 0, 2, 2, 2),
            ("camera", camera_id(2), None, 4, 4, 4, 4),
        ],
    )
    # Each of the two snapshots scans a large history three times: to sample, index by key and nest.
    assert store_scans == {
        "floors": 2,
        "cameras": 2,
        "floor_history": 6,
        "camera_history": 6,
    }


def test_publish_syncs_target_with_empty_and_edge_case_snapshots(
    spark, store, tmp_path
):
    target = TableStore(spark, str(tmp_path / "target"))
    empty_snapshot = store.snapshot()
    publish(empty_snapshot, target)
    assert target.snapshot().version == 0
    duplicate_floor = {"floor_id": floor_id(2), "level": "another"}
    floors = [
        *EDGE_CASE_FLOORS,
        duplicate_floor,
        {"floor_id": None, "heatmap_datapoints": [ENTRY]},
    ]
    with store.transaction() as txn:
        import_floors(table(spark, floors, schema.FLOOR_DOCUMENT), txn)
    for _ in range(2):
        publish(store.snapshot(), target)
        assert target.snapshot().version == 1
    exported_df = floor_documents(store.snapshot())
    assert exported_df.count() == 6
    assert_same_rows(
        target.read(PUBLISHED_FLOORS).select(exported_df.columns), exported_df
    )
    publish(empty_snapshot, target)
    assert target.read(PUBLISHED_FLOORS).isEmpty()
