"""Test that the field census aggregates per field, not per message. All payloads are synthetic."""

from floorstream.operators.payload_audits import field_census
from tests.support.builders import detection, frame, messages_table, payload
from tests.support.comparison import assert_same_rows
from tests.support.volumes import measure_shuffle_bytes


def test_census_shuffle_stays_small_for_many_messages(spark):
    messages_df = messages_table(
        spark, [payload(frame(0, [detection()] * 2))] * 4_000
    ).coalesce(2)
    census_rows, shuffle_bytes = measure_shuffle_bytes(field_census, messages_df)
    (tlx_stats,) = (row for row in census_rows if row.path == "objects[].bbox.tlx")
    assert (tlx_stats.occurrences, tlx_stats.messages) == (8_000, 4_000)
    assert shuffle_bytes < 50_000


def test_same_path_at_two_depths_counts_message_once(spark):
    repeated_path_payload = (
        b'{"a.b.c.d.e.f g": 1, "a": {"b": {"c": {"d": {"e": {"f g": 2}}}}}}'
    )
    census_df = field_census(
        messages_table(
            spark, [repeated_path_payload, b'{"a.b.c.d.e.f g": 3, "": 4}', b"{}"]
        )
    )
    numeric_fields_df = census_df.filter("json_type = 'number'").select(
        "path", "occurrences", "messages"
    )
    assert_same_rows(numeric_fields_df, [("a.b.c.d.e.f g", 3, 2), ("", 1, 1)])
