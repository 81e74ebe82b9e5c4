"""Edge-case tests for column expressions. All URLs and credentials are fake."""

from datetime import UTC, date, datetime

from pyspark.sql.functions import col

from floorstream.functions.text import (
    canonical_id,
    class_label,
    has_login,
    is_uuid,
    topic_folder,
)
from floorstream.functions.times import HOUR, period_start, utc_date, utc_hour
from tests.support.builders import SITE, table
from tests.support.comparison import assert_same_rows


def apply(spark, column_fn, texts) -> dict:
    df = table(spark, ({"text": text} for text in texts), "text string")
    return dict(df.select("text", column_fn(col("text"))).collect())


def test_uuid_formats_normalize_to_canonical_id(spark):
    digits = SITE.replace("-", "")
    valid = [SITE, SITE.upper(), digits, "-".join(digits), f"urn:uuid:{{{SITE}}}"]
    invalid = [
        None,
        "",
        f" {SITE}",
        f"{SITE}\n",
        digits[1:],
        f"URN:{SITE}",
        f"{digits[1:]}٣",
    ]
    expected = dict.fromkeys(valid, SITE) | dict.fromkeys(invalid)
    assert apply(spark, canonical_id, expected) == expected
    assert apply(spark, is_uuid, expected) == {text: text in valid for text in expected}


def test_class_label_only_trims_spaces_and_lowercases_ascii(spark):
    expected = {
        " Person ": "person",
        "ÉTAGÈRE": "ÉtagÈre",
        "\tcart": "\tcart",
        " ": None,
    }
    assert apply(spark, class_label, expected) == expected


def test_has_login_only_matches_credentials_before_host(spark):
    expected = {
        "rtsp://user:made-up@camera.invalid/live": True,
        "rtsp://user@camera.invalid": True,
        "rtsp://camera.invalid/a@b": False,
        "rtsp://camera.invalid/rtsp://user@other.invalid": False,
        "user@camera.invalid": False,
    }
    assert apply(spark, has_login, expected) == expected


def test_topic_folders_are_unique_and_path_safe(spark):
    folders = apply(
        spark, topic_folder, ["floor-raw-1", "../up", "a/b", "", "{x}", "x" * 999]
    )
    assert folders["floor-raw-1"] == "floor-raw-1"
    assert len(set(folders.values())) == len(folders)
    assert all(
        0 < len(name) < 255 and not set(name) & set("./{") for name in folders.values()
    )


def test_pre_epoch_timestamps_round_down(spark):
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    df = table(spark, [{"time": timestamp}], "time timestamp")
    assert_same_rows(
        df.select(utc_date("time"), utc_hour("time"), period_start("time", HOUR)),
        [(date(1969, 12, 31), 23, datetime(1969, 12, 31, 23, tzinfo=UTC))],
    )
