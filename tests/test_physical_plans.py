"""Test the physical plan properties that performance at scale depends on."""

import operator
import re

import pytest
from pyspark.sql.functions import spark_partition_id

from floorstream.distributed import sequences
from floorstream.distributed.proximity import proximity_join
from floorstream.models.motion import motion_samples
from floorstream.operators.documents import camera_event_history, camera_events
from floorstream.operators.frames import check_messages, valid_frames, valid_messages
from floorstream.operators.tracks import track_points
from floorstream.plans import catalog
from floorstream.sources.tables import SCHEMAS
from tests.support.builders import detection, frame, frames_table

# Methods above this bytecode size are not JIT-compiled and run in the slower JVM interpreter.
JIT_LIMIT = 8_000
SKEW_JOIN = "SortMergeJoin(skew=true)"


@pytest.fixture
def explain(capsys, configure):
    """Return a function that captures a DataFrame's explain output, with AQE disabled."""
    configure("spark.sql.adaptive.enabled", "false")

    def get_plan(df, mode: str = "formatted") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def joins_run(capsys, configure, many_tasks):
    """Return a function that runs a query as if on large tables and lists its sort-merge joins."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k")

    def get_executed_joins(df) -> list[str]:
        df.collect()
        df.explain()
        final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
        return re.findall(r"SortMergeJoin\S*", final_plan)

    return get_executed_joins


@pytest.fixture
def report(spark, data_dir):
    return lambda name: catalog()[name](spark, data_dir)


@pytest.fixture
def messages(spark, data_dir):
    reader = spark.read.schema(SCHEMAS["camera_messages"])
    return reader.parquet(f"{data_dir}/camera_messages.parquet")


def test_messages_are_parsed_once_without_python_udfs_or_shuffle(explain, messages):
    plan = explain(valid_messages(messages))
    assert plan.count("from_json(") == 1
    assert not re.search("Python|Pandas|Exchange", plan)


@pytest.mark.parametrize("check", [check_messages, valid_messages])
def test_message_validation_codegen_stays_below_jit_limit(explain, messages, check):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain(check(messages), "codegen")
    )
    assert 0 < max(map(int, method_sizes)) < JIT_LIMIT


def test_heatmap_prunes_detection_schema_to_coordinates(explain, report):
    plan = explain(report("smoothed_heatmap"))
    assert "objects:array<struct<world_coordinates:struct<x:double,y:double>>>" in plan


def test_frame_time_not_null_filter_is_pushed_down(explain, report):
    (pushed_filters,) = re.findall(
        "PushedFilters: .*", explain(report("traffic_rollup"))
    )
    assert "IsNotNull(frame_time)" in pushed_filters


def test_latest_attributes_use_partial_aggregation_before_single_shuffle(
    explain, report
):
    plan = explain(report("floor_latest"))
    assert plan.count("hashpartitioning(") == 1
    assert plan.index("partial_max_by") < plan.index("hashpartitioning(")


@pytest.mark.parametrize("across", [None, ("camera_id", operator.ne)])
def test_skewed_bucket_is_split_across_tasks_at_default_thresholds(spark, across):
    df = (
        spark.range(6_000)
        .selectExpr("id", "id % 2 AS camera_id", "0 AS micros")
        .coalesce(1)
    )
    pairs_df = proximity_join(df, df, [], {"micros": 10}, across)
    sizes = [
        row["count"] for row in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 6_000 * (3_000 if across else 6_000)
    assert max(sizes) < sum(sizes) / 3


def test_ordered_scan_shuffles_rows_once(spark, explain, monkeypatch, many_tasks):
    plans = []
    monkeypatch.setattr(
        sequences, "materialize", lambda df: plans.append(explain(df)) or df
    )
    df = spark.range(1_000).selectExpr("id % 3 AS key", "id")
    sequences.scan(df, ["key"], ["id"], place=sequences.count_before())
    assert [len(re.findall(r"(hash|range)partitioning\(", plan)) for plan in plans] == [
        1
    ]


def test_camera_event_history_shuffles_detections_once(explain, archive, many_tasks):
    plan = explain(camera_event_history(camera_events(valid_frames(archive))))
    assert "Scan parquet" in plan and "bbox" in plan
    assert len(re.findall(r"(hash|range)partitioning\(", plan)) == 1


def test_track_with_repeated_timestamp_uses_skew_join(spark, joins_run):
    objects = [detection(id="1")]
    frames = [
        *(frame(0, objects, frame_id=index) for index in range(5_000)),
        frame(1, objects),
    ]
    samples_df = motion_samples(track_points(frames_table(spark, frames)))
    assert joins_run(samples_df) == [SKEW_JOIN]
