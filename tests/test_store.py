"""Tests for atomic table transactions and scratch storage for intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from floorstream.storage import store as store_module
from floorstream.storage.scratch import (
    CHECKPOINT_SETTING,
    Workspace,
    new_scratch_path,
    shared_folder,
    write_table,
)
from floorstream.storage.store import Table, by_day
from tests.support.builders import at, table
from tests.support.comparison import assert_same_rows

DAY = 86_400
COLUMNS = "name string, value int"
LOG = Table("log", COLUMNS)
LATEST = Table("latest", COLUMNS, key=("name",))
DAILY = Table(
    "daily", f"{COLUMNS}, time timestamp", key=("name",), partitioning=by_day("time")
)


@pytest.fixture
def on_days(spark):
    def make_df(**days):
        records = (
            {"name": k, "value": n, "time": at(n and n * DAY)} for k, n in days.items()
        )
        return table(spark, records, DAILY.schema)

    return make_df


@pytest.fixture
def rows(spark):
    def make_df(**values):
        return table(
            spark, ({"name": k, "value": v} for k, v in values.items()), COLUMNS
        )

    return make_df


def test_failed_transaction_rolls_back(store, rows):
    with pytest.raises(RuntimeError), store.transaction() as txn:
        txn.append(LOG, rows(a=1))
        raise RuntimeError
    assert store.read(LOG).isEmpty()
    with store.transaction() as txn:
        txn.append(LOG, rows(b=2))
        assert store.read(LOG).isEmpty()
    assert_same_rows(store.read(LOG), [("b", 2)])


def test_snapshot_is_isolated_from_later_commits(store, rows):
    with store.transaction() as txn:
        txn.upsert(LATEST, rows(a=1, b=1, c=1))
    snapshot = store.snapshot()
    with store.transaction() as txn:
        txn.upsert(LATEST, rows(b=None, d=2), replacing=rows(b=1, c=1))
    assert_same_rows(snapshot.read(LATEST), [("a", 1), ("b", 1), ("c", 1)])
    assert_same_rows(store.read(LATEST), [("a", 1), ("b", None), ("d", 2)])


def test_small_segment_compaction_preserves_rows(store, rows, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_SMALL_SEGMENTS", 1)
    monkeypatch.setattr(store_module, "MAX_KEYED_SEGMENTS", 1)
    for i in range(5):
        with store.transaction() as txn:
            txn.append(LOG, rows(a=i))
            txn.upsert(LATEST, rows(a=i, **{f"b{i % 2}": i}))
    assert_same_rows(store.read(LOG), [("a", i) for i in range(5)])
    assert_same_rows(store.read(LATEST), [("a", 4), ("b0", 4), ("b1", 3)])
    segments = store.snapshot().segments
    assert (len(segments[LOG.name]), len(segments[LATEST.name])) == (3, 2)


def test_concurrent_write_conflict_fails_later_commit(store, rows):
    with pytest.raises(FileExistsError), store.transaction() as slow_txn:
        slow_txn.append(LOG, rows(slow=1))
        with store.transaction() as fast_txn:
            fast_txn.append(LOG, rows(fast=1))
    assert_same_rows(store.read(LOG), [("fast", 1)])


def test_lookup_prunes_day_partitions(store, on_days):
    with store.transaction() as txn:
        txn.append(DAILY, on_days(a=1, b=2, c=-30_000, d=None))
    matched_df = store.snapshot().read(
        DAILY, matching=on_days(c=-30_000, e=9).drop("value")
    )
    assert_same_rows(matched_df.select("name"), [("c",)])
    assert len(matched_df.inputFiles()) == 1


def test_upsert_moves_row_and_compaction_skips_unchanged_partitions(store, on_days):
    with store.transaction() as txn:
        txn.replace(DAILY, on_days(a=1, b=2, c=None))
    original_segment = store.snapshot().segments[DAILY.name][0]
    with store.transaction() as txn:
        txn.upsert(DAILY, on_days(c=2), replacing=on_days(c=None))
        txn.upsert(DAILY, on_days(d=2))
        assert_same_rows(txn.read(DAILY), on_days(a=1, b=2, c=2, d=2))
        txn.compact(DAILY)
    assert_same_rows(store.read(DAILY), on_days(a=1, b=2, c=2, d=2))
    retained_segment, _ = store.snapshot().segments[DAILY.name]
    assert retained_segment == original_segment


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_workspace_cleans_up_only_its_own_tables(spark, rows):
    external_df = write_table(rows(a=1), new_scratch_path(spark, "phases"))
    with Workspace(spark, "phases") as workspace:
        workspace_df = workspace.table(rows(b=2))
        assert_same_rows(workspace_df, [("b", 2)])
    assert len(list(Path(shared_folder(spark)).glob("phases-*"))) == 1
    assert_same_rows(external_df, [("a", 1)])


def test_scratch_tables_use_checkpoint_directory_and_reject_overwrites(spark, rows):
    path = new_scratch_path(spark, "trial")
    assert path.startswith(spark.conf.get(CHECKPOINT_SETTING))
    scratch_df = write_table(rows(a=1), path)
    with pytest.raises(Exception, match="already exists"):
        write_table(rows(b=2), path)
    assert_same_rows(scratch_df, [("a", 1)])
