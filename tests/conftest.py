import os
import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from floorstream.distributed import sequences, slices
from floorstream.session import session_builder
from floorstream.sources.tables import SCHEMAS, read_frame_archive
from floorstream.storage.store import TableStore
from tests.support.builders import arrow_table
from tests.support.comparison import open_tables
from tests.support.feeds import StreamingJobHarness
from tests.support.odd_tables import make_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in an unusual time zone, to catch time-zone-dependent results."""
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "4g")
        .config("spark.stage.maxConsecutiveAttempts", "100")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the rest of the test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure, monkeypatch):
    """Keep small tables split across multiple partitions, to simulate large ones."""
    monkeypatch.setattr(slices, "MIN_SLICE_ROWS", 2)
    monkeypatch.setattr(sequences, "MIN_DRAWN_PLACES", 1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def shuffled_joins(configure):
    """Disable automatic broadcast joins, so small tables are shuffled like large ones."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def recordings():
    """Return the directory that holds the recorded tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(spark, recordings, tmp_path_factory):
    """Return a directory that combines the smallest recorded dataset with the edge-case tables."""
    base_dir = tmp_path_factory.mktemp("tables")
    for name, rows in make_edge_case_tables().items():
        table_dir = base_dir / f"{name}.parquet"
        table_dir.mkdir()
        shutil.copyfile(
            recordings / "sf0.001" / table_dir.name, table_dir / "recorded.parquet"
        )
        pq.write_table(arrow_table(rows, SCHEMAS[name]), table_dir / "odd.parquet")
    return str(base_dir)


@pytest.fixture(scope="session")
def archive(spark, data_dir):
    return read_frame_archive(spark, data_dir)


@pytest.fixture(scope="session")
def database(data_dir):
    with open_tables(data_dir) as connection:
        yield connection


@pytest.fixture
def feed(store, tmp_path):
    """Return a factory for harnesses that run a streaming job against the test's store."""
    return partial(StreamingJobHarness, store=store, folder=tmp_path)
