"""Tests for the compact format. The malformed strings are synthetic."""

import math

from pyspark.sql.functions import inline

from floorstream.functions.compact import decode_detections
from floorstream.operators.compact import encode_frames, read_compact_frames
from floorstream.operators.frames import valid_messages
from floorstream.operators.routing import parse_quarantine_records
from floorstream.sinks.fanout import read_fanout
from floorstream.sources.streams import raw_stream
from floorstream.streaming.router import start_router
from tests.support.builders import (
    detection,
    frame,
    frames_table,
    messages_table,
    payload,
)
from tests.support.comparison import assert_same_rows

COMPACT_DETECTION = "7|10.9|-20.9|110|320|Person|#|1.5,-2|8.12e+06,|0.9"


def test_export_and_ingest_round_trip(spark):
    event = {"id": None, "type": "seen"}
    objects = [
        detection(8_125_000.123456, -0.5, "12", event_type=event),
        detection(
            None, 2.0, None, (-(2**31), None, 2**31 - 1, 0), event_type=None, type="É 𝔘"
        ),
    ]
    frames_df = frames_table(spark, [frame(0, objects), frame(1, []), frame(2, None)])
    decoded_df = encode_frames(frames_df).withColumn(
        "objects", decode_detections("objects")
    )
    assert_same_rows(decoded_df, frames_df)


def test_edge_case_numbers_preserve_all_thirteen_token_positions(spark):
    edge_case = detection(
        -1e-9, 12_500_000.5, box=None, direction=math.nan, orientation=-2.5e-6
    )
    encoded = (
        encode_frames(frames_table(spark, [frame(0, [edge_case, None])]))
        .first()
        .objects
    )
    position = "0.000000,12500000.500000"
    assert encoded == [f"seen|-1|||||||-0.000003|Person|#|{position}|{position}", None]


def test_short_layout_truncates_bbox_and_leaves_missing_fields_null(spark):
    decoded_df = read_compact_frames(
        messages_table(spark, [payload(objects=[COMPACT_DETECTION])])
    )
    assert_same_rows(
        decoded_df.select(inline("objects")),
        [
            (
                "7",
                None,
                None,
                "Person",
                (1.5, -2.0),
                (8.12e6, None),
                None,
                (10, -20, 110, 320),
            )
        ],
    )


def test_one_malformed_detection_marks_message_corrupt(spark):
    replacements = [
        ("Person", "a|b"),
        ("1.5,-2", ""),
        ("1.5,-2", "1,2,3"),
        ("110", "2147483648"),
    ]
    replacements += [("1.5", number) for number in ("NaN", "1e999", "0x10", "1d", " 1")]
    malformed = [
        None,
        *(COMPACT_DETECTION.replace(old, new) for old, new in replacements),
    ]
    messages_df = messages_table(
        spark, [payload(objects=[COMPACT_DETECTION, text]) for text in malformed]
    )
    assert_same_rows(
        read_compact_frames(messages_df).select("reason"),
        [("corrupt",)] * len(malformed),
    )


def test_router_forwards_compact_messages_as_full_frames(spark, tmp_path):
    raw_dir = str(tmp_path / "raw")
    streams_dir = str(tmp_path / "streams")
    messages_df = messages_table(
        spark, [payload(objects=[COMPACT_DETECTION]), payload(objects=["7|Person"])]
    )
    messages_df.write.parquet(raw_dir)
    checkpoint = str(tmp_path / "checkpoint")
    start_router(
        raw_stream(spark, raw_dir), streams_dir, checkpoint, compact=True
    ).awaitTermination()
    routed_df = read_fanout(spark, streams_dir)
    columns = ("record_id", "frame_time", "objects")
    assert_same_rows(
        valid_messages(routed_df).select(*columns),
        read_compact_frames(messages_df).filter("record_id = 0").select(*columns),
    )
    assert_same_rows(
        parse_quarantine_records(routed_df).select("message_id", "reason"),
        [(1, "corrupt")],
    )
