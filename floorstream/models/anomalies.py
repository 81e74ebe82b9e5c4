"""Detect hours in which a camera deviates from its own baseline.

Features are computed per camera, floor and hour. The baseline is each feature's median and spread
over that camera's hours, which is robust to a minority of anomalous hours. An hour's score is its
largest deviation from the baseline, and the deviating feature indicates the likely cause.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    ln,
    percentile_approx,
    struct,
    when,
)

from floorstream.distributed.lookups import join_lookup, with_group_aggregates
from floorstream.functions import struct_of
from floorstream.functions.geometry import (
    box_height,
    box_width,
    is_valid_box,
    is_valid_position,
)
from floorstream.functions.times import HOUR, period_start, utc_hour
from floorstream.operators.detection_checks import with_geometry_faults
from floorstream.operators.frames import VIEW_KEY, distinct_frames, explode_items

MIN_HOURS = 5
# In robust standard deviations, as recommended by Iglewicz and Hoaglin.
THRESHOLD = 3.5
# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
# Pseudo-count added to hourly detections so one fault in a quiet hour doesn't inflate the rate.
_PRESUMED_VALID_COUNT = 5

_HOURLY_COLUMNS = [*VIEW_KEY, "hour_start", "frames", "detections"]


@dataclass(frozen=True)
class Feature:
    """The findings to report when a feature is abnormally low or high.

    ``min_spread`` prevents alerts on minor deviations for cameras with very low variance.
    """

    min_spread: float
    if_low: str
    if_high: str


FEATURES = {
    "activity": Feature(0.5, if_low="blocked", if_high="crowded"),
    "box_size": Feature(0.3, if_low="turned", if_high="turned"),
    "box_shape": Feature(0.4, if_low="failing", if_high="failing"),
    "position_x": Feature(2.5, if_low="turned", if_high="turned"),
    "position_y": Feature(2.5, if_low="turned", if_high="turned"),
    "faults": Feature(0.05, if_low="normal", if_high="failing"),
}


def hourly_features(frames: DataFrame) -> DataFrame:
    """Return one row per view, UTC hour and ``feature`` with a non-null ``value``.

    Activity is normalized against all cameras at the same hour of day, so nights are not flagged.
    """

    def median_if(value: Column, condition: Column) -> Column:
        return percentile_approx(when(condition, value), 0.5, accuracy=1000)

    has_box = is_valid_box("bbox")
    has_position = is_valid_position("local_coordinates")
    is_faulty = col("box_fault").isin("missing", "inverted") | isnotnull(
        "position_fault"
    )
    frame_count = count_if(col("object_index") <= 0)
    detection_count = count("item")
    fault_count = count_if(isnotnull("item") & is_faulty)
    deduplicated = distinct_frames(
        frames, "bbox", "local_coordinates", "world_coordinates"
    )
    hourly_stats = (
        with_geometry_faults(
            explode_items(deduplicated, "objects").select("*", "item.*")
        )
        .groupBy(*VIEW_KEY, period_start("frame_time", HOUR).alias("hour_start"))
        .agg(
            frame_count.alias("frames"),
            detection_count.alias("detections"),
            ln(0.25 + detection_count / frame_count).alias("activity"),
            median_if(ln(box_height("bbox")), has_box).alias("box_size"),
            median_if(ln(box_width("bbox") / box_height("bbox")), has_box).alias(
                "box_shape"
            ),
            median_if(col("local_coordinates.x"), has_position).alias("position_x"),
            median_if(col("local_coordinates.y"), has_position).alias("position_y"),
            (fault_count / (detection_count + _PRESUMED_VALID_COUNT)).alias("faults"),
        )
        .withColumn("hour", utc_hour("hour_start"))
    )
    return (
        with_group_aggregates(
            hourly_stats,
            ["hour"],
            percentile_approx("activity", 0.5).alias("usual_activity"),
        )
        .withColumn("activity", col("activity") - col("usual_activity"))
        .unpivot(_HOURLY_COLUMNS, list(FEATURES), "feature", "value")
        .filter("value IS NOT NULL")
    )


def fit_baselines(features: DataFrame) -> DataFrame:
    """Compute the median (``usual``) and ``spread`` per view and feature with enough history."""
    q1, median, q3 = (get("quartiles", i) for i in range(3))
    spread = greatest((q3 - q1) / _IQR_PER_STDDEV, _feature_settings()["min_spread"])
    quartiles = percentile_approx("value", [0.25, 0.5, 0.75])
    return (
        features.groupBy(*VIEW_KEY, "feature")
        .agg(count("*").alias("hours"), quartiles.alias("quartiles"))
        .filter(col("hours") >= MIN_HOURS)
        .select(*VIEW_KEY, "feature", median.alias("usual"), spread.alias("spread"))
    )


def score_hours(features: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return the anomaly ``score``, top-scoring ``feature`` and ``finding`` per view and hour.

    The finding is ``normal``, ``blocked``, ``crowded``, ``turned`` or ``failing``. If the camera
    has too little history, the finding is ``unknown`` and the score is null.
    """
    score = F.abs(col("value") - col("usual")) / col("spread")
    scored = struct(score.alias("score"), "feature", "value", "usual")
    settings = _feature_settings()
    finding = (
        when(isnull("score"), "unknown")
        .when(col("score") < THRESHOLD, "normal")
        .when(col("value") < col("usual"), settings["if_low"])
        .otherwise(settings["if_high"])
    )
    return (
        join_lookup(features, baselines, [*VIEW_KEY, "feature"], "left")
        .groupBy(*_HOURLY_COLUMNS)
        .agg(F.max(when(isnotnull("usual"), scored)).alias("worst"))
        .select(*_HOURLY_COLUMNS, "worst.*")
        .withColumn("finding", finding)
    )


def _feature_settings() -> Column:
    """Look up the :class:`Feature` settings for the row's ``feature``, as a struct."""
    entries = []
    for name, feature in FEATURES.items():
        settings = {field: lit(value) for field, value in asdict(feature).items()}
        entries += [lit(name), struct_of(**settings)]
    return create_map(*entries)[col("feature")]
