"""Tests for the router and the transports between the two jobs."""

import json

import pytest
from pyspark.sql.functions import col

from floorstream import schema
from floorstream.operators.parsing import filter_accepted, read_frames
from floorstream.operators.routing import parse_quarantine_records
from floorstream.plans.routing import queries
from floorstream.sinks.fanout import read_fanout, to_kafka_records
from floorstream.sources.streams import (
    KafkaAddress,
    from_kafka_records,
    raw_stream,
    subscribe,
)
from floorstream.sources.tables import read_table
from tests.support.builders import START, floor_id, message, table
from tests.support.comparison import assert_same_rows, query_definition

ROUTABLE = "is_readable AND location.floor IS NOT NULL"


@pytest.fixture(scope="module")
def router_run(spark, data_dir, tmp_path_factory):
    """Run the router and return its report and all output messages."""
    output_dir = tmp_path_factory.mktemp("router")
    report = queries.route_frames_by_floor(spark, data_dir, str(output_dir))
    return report, read_fanout(spark, f"{output_dir}/streams")


def test_routes_readable_frames_to_floor_topics(router_run, database):
    report, _ = router_run
    expected = [
        (
            row.record_id,
            f"floor-raw-{row.location['floor']}",
            None if row.frame_id is None else str(row.frame_id),
            row.sensor and row.sensor["id"],
            row.frame_time,
            row.object_count,
        )
        for row in query_definition(
            database, "sent_frames", f"source = 'live' AND {ROUTABLE}"
        )
    ]
    assert_same_rows(report.drop("record_value"), expected)


def test_quarantines_unroutable_messages_with_reason(router_run, database):
    _, output_df = router_run
    unroutable = query_definition(
        database, "sent_frames", f"source = 'live' AND NOT ({ROUTABLE})"
    )
    assert_same_rows(
        parse_quarantine_records(output_df).select("message_id", "reason", "stage"),
        [(row.record_id, row.reason, "router") for row in unroutable],
    )


def test_routed_payload_deserializes_to_original_frame(spark, data_dir, router_run):
    _, output_df = router_run
    columns = ("record_id", *schema.FRAME_COLUMNS)
    input_df = filter_accepted(
        read_frames(read_table(spark, data_dir, "camera_messages"))
    )
    assert_same_rows(
        filter_accepted(read_frames(subscribe(output_df))).select(*columns),
        input_df.filter("location.floor IS NOT NULL").select(*columns),
    )


def test_routed_payload_includes_topic_and_omits_null_and_undeclared_fields(router_run):
    report, _ = router_run
    fields = {
        "version",
        "id",
        "timestamp",
        "location",
        "sensor",
        "analyticsModule",
        "objects",
    }
    for record in report.collect():
        payload = json.loads(record.record_value)
        assert payload.pop("topic") == record.topic
        assert payload.keys() <= fields and None not in payload.values()
        assert "uri" not in payload.get("sensor", {})


def test_dry_run_matches_router_output(spark, data_dir, router_run):
    _, output_df = router_run
    string_columns = (col(name).cast("string") for name in ("message_key", "payload"))
    dry_run_df = queries.routed_records(spark, data_dir)
    assert_same_rows(
        dry_run_df, output_df.select("message_id", "topic", *string_columns)
    )


def test_kafka_address_parses_brokers_and_topics(spark):
    assert KafkaAddress.parse("/data/streams") is None
    assert KafkaAddress.parse("kafka://a:9092,b:9092/one,two").reader_options() == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "one,two",
        "startingOffsets": "earliest",
    }
    default_options = KafkaAddress.parse("kafka://a:9092").reader_options()
    assert default_options["subscribePattern"] == "floor-raw-.*"
    with pytest.raises(ValueError, match="no camera server topic"):
        raw_stream(spark, "kafka://a:9092")


def test_kafka_records_round_trip_and_get_distinct_ids(spark):
    kafka_ddl = """key binary, value binary, topic string,
                 partition int, offset bigint, timestamp timestamp"""
    record = {
        "key": b"1",
        "value": b"{}",
        "topic": "t",
        "offset": 5,
        "timestamp": START,
    }
    records_df = table(spark, [record | {"partition": i} for i in range(3)], kafka_ddl)
    messages_df = from_kafka_records(records_df)
    assert messages_df.select("message_id").distinct().count() == 3
    assert_same_rows(
        to_kafka_records(messages_df), records_df.select("topic", "key", "value")
    )


def test_sanitizes_kafka_topic_names(spark):
    floor = floor_id(1)
    suffixes = {
        floor.upper(): floor.upper(),
        f"urn:uuid:{floor}": floor,
        "first floor": "other",
    }
    messages = (
        message(0, raw_floor.encode(), f"floor-raw-{raw_floor}")
        for raw_floor in suffixes
    )
    records_df = to_kafka_records(table(spark, messages, schema.MESSAGE))
    expected = [
        (raw_floor, f"floor-raw-{suffix}") for raw_floor, suffix in suffixes.items()
    ]
    assert_same_rows(records_df.selectExpr("string(value)", "topic"), expected)
