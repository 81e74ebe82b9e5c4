"""Test payload parsing and frame validation. Malformed payloads and credentials are synthetic."""

from datetime import UTC, datetime

from floorstream.operators.frames import check_messages, quarantine, valid_frames
from floorstream.operators.parsing import filter_accepted, read_frames
from tests.support.builders import detection, frame, messages_table, payload
from tests.support.comparison import assert_same_rows

LOCATION = frame()["location"]
SENSOR = frame()["sensor"]
SENSOR_WITH_CREDENTIALS = SENSOR | {
    "uri": "rtsp://viewer:made-up-secret@camera.invalid/live"
}

REJECTION_REASON_CASES = [
    (payload(), None),
    (payload(timestamp=None, id=None), None),
    (payload(version=4.5), None),
    (payload(objects=[detection(x=None, box=None)]), None),
    (None, "empty"),
    (b"", "empty"),
    (b" \r\n\t", "empty"),
    (payload()[:-1], "corrupt"),
    (b"null", "corrupt"),
    (b"[" + payload() + b"]", "corrupt"),
    (payload(version="?").replace(b"?", b"\xff"), "corrupt"),
    (payload(id=2**31), "corrupt"),
    (payload(timestamp="12:30"), "corrupt"),
    (payload(**{"@timestamp": "never"}), "corrupt"),
    (payload(objects=[detection(orientation="left")]), "corrupt"),
    (b"{}", "no_floor"),
    (payload(frame(floor="ground", camera="door")), "bad_floor_id"),
    (payload(location=LOCATION | {"id": None}), "bad_location_id"),
    (payload(sensor=None), "bad_camera_id"),
    (payload(objects=None), "incomplete_frame"),
    (payload(analyticsModule=None), "incomplete_frame"),
    (payload(objects=[detection(0.0, 0.0), None]), "incomplete_detection"),
    (payload(objects=[detection(world_coordinates=None)]), "incomplete_detection"),
]


def test_assigns_first_matching_rejection_reason(spark):
    payloads, reasons = zip(*REJECTION_REASON_CASES, strict=True)
    validated_df = check_messages(messages_table(spark, payloads))
    assert_same_rows(validated_df.select("record_id", "reason"), enumerate(reasons))


def test_valid_frames_are_exactly_those_without_rejection_reason(spark):
    messages_df = messages_table(
        spark, [content for content, _ in REJECTION_REASON_CASES]
    )
    valid_df = valid_frames(read_frames(messages_df)).select("record_id")
    assert_same_rows(
        valid_df,
        [
            (n,)
            for n, (_, reason) in enumerate(REJECTION_REASON_CASES)
            if reason is None
        ],
    )


def test_timestamp_parsing_is_independent_of_session_time_zone(spark):
    noon = datetime(2024, 3, 4, 12, tzinfo=UTC)
    cases = [
        ({"timestamp": "2024-03-04T12:00:00.123Z"}, noon.replace(microsecond=123_000)),
        ({"timestamp": "2024-03-04T17:30:00+05:30"}, noon),
        ({"timestamp": "2024-03-04T12:00:00"}, noon),
        ({"timestamp": "2024-03-04T12:00Z"}, noon),
        ({"timestamp": "2024-03-04T12:00"}, noon),
        ({"timestamp": "2024-03-04T13:00+01:00"}, noon),
        ({"timestamp": "2024-03-04 10:30-0130"}, noon),
        ({"timestamp": None, "@timestamp": "2024-03-04T12:00:00Z"}, noon),
        (
            {"timestamp": "2024-03-04T12:00:00Z", "@timestamp": "2020-01-01T00:00:00Z"},
            noon,
        ),
        ({"timestamp": None}, None),
    ]
    df = filter_accepted(
        read_frames(messages_table(spark, [payload(**fields) for fields, _ in cases]))
    )
    assert_same_rows(
        df.select("record_id", "frame_time"), enumerate(t for _, t in cases)
    )


def test_credentials_are_omitted_unless_quarantine_keeps_payloads(spark):
    payloads = [
        payload(sensor=SENSOR_WITH_CREDENTIALS),
        payload(sensor=SENSOR_WITH_CREDENTIALS, objects=None),
    ]
    validated_df = check_messages(messages_table(spark, payloads))
    assert "secret" not in str(filter_accepted(validated_df).drop("value").collect())
    assert "secret" not in str(quarantine(validated_df).collect())
    assert quarantine(validated_df, keep_payloads=True).first().payload == payloads[1]
