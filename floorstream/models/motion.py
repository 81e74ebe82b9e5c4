"""Predict a tracked object's position about one second ahead.

The predicted displacement is the object's recent velocity times the horizon, scaled by a learned
gain. The gain depends on the speed and on the time span it was measured over, because slow or
briefly measured movement is mostly position noise.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    first,
    greatest,
    least,
    lit,
    median,
    min_by,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    width_bucket,
    zeroifnull,
)

from floorstream.distributed.sequences import assign_overlapping_chunks
from floorstream.functions import struct_of
from floorstream.functions.geometry import distance, here
from floorstream.functions.times import HOUR, SECOND
from floorstream.operators.frames import POINT_KEY

MIN_HORIZON = SECOND
MAX_HORIZON = 2 * SECOND
LOOKBACK = SECOND
# In metres per second. Anything faster is treated as a position error rather than movement.
MAX_SPEED = 5
MAX_GAIN = 1.5

_REGIME_KEYS = ["speed_bin", "span_bin"]


def motion_samples(tracks: DataFrame) -> DataFrame:
    """Build a sample for each track point, from the third onwards, that has a target.

    The target is the first point 1 to 2 s later, and ``actual_dx`` and ``actual_dy`` are the
    displacement to it. ``straight_dx`` and ``straight_dy`` extrapolate the velocity of the last
    second, and use no future data other than ``target_time``.
    """
    timed_points = tracks.withColumn("micros", unix_micros("frame_time"))
    eligible_points = timed_points.filter("previous.record_id != track.record_id")
    previous_point = struct_of(
        micros=unix_micros("previous.frame_time"), x="previous.x", y="previous.y"
    )
    anchor = coalesce("recent", previous_point)
    target = col("target")
    now = col("micros")
    span = (now - anchor["micros"]) / SECOND
    horizon = (target["micros"] - now) / SECOND
    speed = zeroifnull(try_divide(distance(here(), anchor), span))
    scale = when((span > 0) & (speed < MAX_SPEED), horizon / span).otherwise(0)
    # Both sides come directly from a shuffle, so AQE can split a partition skewed by a frozen clock.
    return eligible_points.join(
        _with_target_and_recent_points(timed_points), ["micros", "track"]
    ).select(
        *POINT_KEY,
        "track",
        timestamp_micros(target["micros"]).alias("target_time"),
        *((target[axis] - col(axis)).alias(f"actual_d{axis}") for axis in "xy"),
        *(
            ((col(axis) - anchor[axis]) * scale).alias(f"straight_d{axis}")
            for axis in "xy"
        ),
        width_bucket(speed, lit(0), lit(3), 12).alias("speed_bin"),
        width_bucket(span, lit(0), lit(1), 3).alias("span_bin"),
    )


def fit_motion(samples: DataFrame) -> DataFrame:
    """Fit the median ``gain`` (actual over extrapolated displacement) per speed and span bin.

    The bins are clipped, so the model has at most 70 rows.
    """
    dx = col("straight_dx")
    dy = col("straight_dy")
    raw_gain = try_divide(
        col("actual_dx") * dx + col("actual_dy") * dy, dx * dx + dy * dy
    )
    # Clipping and rounding keep the cardinality low, so the exact median needs only a small histogram.
    gain = F.round(least(greatest(raw_gain, lit(0)), lit(MAX_GAIN)), 2)
    return (
        samples.filter(raw_gain.isNotNull())
        .groupBy(*_REGIME_KEYS)
        .agg(median(gain).alias("gain"))
    )


def predict_moves(samples: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_dx`` and ``predicted_dy``. Regimes missing from the model use a gain of 1."""
    gain = coalesce("gain", lit(1))
    predictions = {
        f"predicted_d{axis}": gain * col(f"straight_d{axis}") for axis in "xy"
    }
    return (
        samples.join(broadcast(model), _REGIME_KEYS, "left")
        .withColumns(predictions)
        .drop("gain")
    )


def _with_target_and_recent_points(timed_points: DataFrame) -> DataFrame:
    """Return the ``target`` and the earliest lookback point (``recent``) per track and timestamp."""
    # One row per timestamp keeps the windows small even when a camera's clock is frozen.
    first_point = min_by(struct("micros", "x", "y"), struct("frame_id", "record_id"))
    deduped = timed_points.groupBy("micros", "track").agg(first_point.alias("spot"))
    track_window = Window.partitionBy("track", "chunk").orderBy("micros")
    window_columns = {
        "target": first("spot").over(
            track_window.rangeBetween(MIN_HORIZON, MAX_HORIZON)
        ),
        "recent": first("spot").over(track_window.rangeBetween(-LOOKBACK, -1)),
    }
    return (
        assign_overlapping_chunks(
            deduped, col("micros"), HOUR, look_back=LOOKBACK, look_ahead=MAX_HORIZON
        )
        .withColumns(window_columns)
        .filter("at_home AND target IS NOT NULL")
        .select("micros", "track", "target", "recent")
    )
