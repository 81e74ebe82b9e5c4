"""Floor occupancy metrics over time, all computed on deduplicated frames."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    least,
    lit,
    sequence,
    size,
    struct,
    transform,
    unix_micros,
    weekday,
    when,
    zeroifnull,
)

from floorstream.distributed.lookups import with_group_aggregates
from floorstream.distributed.sequences import assign_overlapping_chunks, label_runs
from floorstream.functions import evaluate_once, struct_of
from floorstream.functions.text import class_label
from floorstream.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    micros_between,
    period_number,
    period_start,
    shifted,
    utc_date,
    utc_hour,
)
from floorstream.operators.frames import (
    CAMERA_FRAME_ORDER,
    VIEW_KEY,
    distinct_frames,
    frame_sample_predicate,
)
from floorstream.storage.scratch import materialize

TRAILING_WINDOW = 59 * MINUTE
TICK_INTERVAL = 5 * SECOND
# Number of ticks a frame stays valid for, unless its camera sends a newer one.
TICKS_PER_FRAME = 2
# Minimum objects per frame, and minimum consecutive frames, for a crowding episode.
MIN_CROWD_SIZE = 5
MIN_CROWDED_FRAMES = 3


def occupancy_by_minute(frames: DataFrame) -> DataFrame:
    """Compute occupancy per floor and minute, with a rolling mean over the trailing hour.

    ``occupancy`` sums each camera's mean object count, so it is not biased by frame rate. Minutes
    without frames have no row and don't count as zero.
    """
    per_minute = (
        distinct_frames(frames)
        .groupBy(*VIEW_KEY, period_start("frame_time", MINUTE).alias("minute_start"))
        .agg(
            count("*").alias("frames"),
            avg("object_count").alias("mean_count"),
            F.max("object_count").alias("peak_count"),
        )
        .groupBy("floor_id", "minute_start")
        .agg(
            count("*").alias("cameras"),
            F.sum("frames").alias("frames"),
            F.sum("mean_count").alias("occupancy"),
            F.max("peak_count").alias("peak_count"),
        )
    )
    micros = unix_micros("minute_start")
    day_window = Window.partitionBy("floor_id", "chunk").orderBy(micros)
    rolling_mean = avg("occupancy").over(
        day_window.rangeBetween(-TRAILING_WINDOW, Window.currentRow)
    )
    return (
        assign_overlapping_chunks(per_minute, micros, DAY, look_back=TRAILING_WINDOW)
        .withColumn("trailing_occupancy", rolling_mean)
        .filter("at_home")
        .drop("chunk", "at_home")
    )


def traffic_rollup(frames: DataFrame) -> DataFrame:
    """Roll up daily traffic by camera, floor, location and estate; ``ALL`` marks a rolled-up ID."""
    id_cols = ["location_id", "floor_id", "camera_id"]
    count_cols = ["frames", "empty_frames", "detections"]
    per_minute = (
        distinct_frames(frames)
        .withColumn("frame_day", utc_date("frame_time"))
        .groupBy(
            "frame_day", period_number("frame_time", MINUTE).alias("minute"), *id_cols
        )
        .agg(
            count("*").alias("frames"),
            count_if(col("object_count") == 0).alias("empty_frames"),
            F.sum("object_count").alias("detections"),
        )
    )
    grouping_sets = [
        ["frame_day", *id_cols[:depth]] for depth in range(len(id_cols) + 1)
    ]
    rolled_up = per_minute.groupingSets(grouping_sets, "frame_day", *id_cols).agg(
        *(F.sum(name).alias(name) for name in count_cols),
        count_distinct("camera_id").alias("cameras"),
        count_distinct("minute").alias("active_minutes"),
    )
    scope = (
        when(isnotnull("camera_id"), "camera")
        .when(isnotnull("floor_id"), "floor")
        .when(isnotnull("location_id"), "location")
        .otherwise("estate")
    )
    return rolled_up.select(
        "frame_day",
        scope.alias("scope"),
        *id_cols,
        *count_cols,
        "cameras",
        "active_minutes",
    ).fillna("ALL", id_cols)


def weekly_profile(frames: DataFrame) -> DataFrame:
    """Compute each floor's mean, median and p95 detections per frame for all 168 hours of the week.

    Percentiles are exact. They are computed from a histogram, so each window partition holds one
    row per distinct count rather than one per frame. Weekday 1 is Monday.
    """
    slot_key = ["floor_id", "weekday", "hour_of_day"]
    histogram = materialize(
        distinct_frames(frames)
        .withColumns(
            {"day": utc_date("frame_time"), "hour_of_day": utc_hour("frame_time")}
        )
        .groupBy("floor_id", "day", "hour_of_day", "object_count")
        .agg(count("*").alias("seen"))
        .withColumn("weekday", weekday("day") + 1)
    )

    def percentile(percent: int) -> Column:
        meets_threshold = 100 * col("so_far") >= percent * col("total")
        return F.min(when(meets_threshold, col("object_count")))

    slot_window = Window.partitionBy(*slot_key)
    statistics = (
        histogram.groupBy(*slot_key, "object_count")
        .agg(F.sum("seen").alias("seen"))
        .withColumn("so_far", F.sum("seen").over(slot_window.orderBy("object_count")))
        .withColumn("total", F.sum("seen").over(slot_window))
        .groupBy(*slot_key)
        .agg(
            F.sum("seen").alias("frames"),
            (F.sum(col("seen") * col("object_count")) / F.sum("seen")).alias(
                "mean_count"
            ),
            percentile(50).alias("median_count"),
            percentile(95).alias("p95_count"),
        )
    )
    observed_days = histogram.groupBy(*slot_key).agg(
        count_distinct("day").alias("observed_days")
    )
    return (
        histogram.select("floor_id")
        .distinct()
        .withColumn("weekday", explode(sequence(lit(1), lit(7))))
        .withColumn("hour_of_day", explode(sequence(lit(0), lit(23))))
        .join(statistics.join(observed_days, slot_key), slot_key, "left")
        .fillna(0, ["frames", "observed_days"])
        .select(
            *slot_key,
            "frames",
            "observed_days",
            "mean_count",
            "median_count",
            "p95_count",
        )
    )


def snapshots(frames: DataFrame) -> DataFrame:
    """Snapshot each floor every 5 seconds, using each camera's latest frame in the last 10 seconds.

    Each frame is exploded to the two ticks it is valid for, which avoids an as-of join.
    """
    first_tick = period_start(shifted("frame_time", TICK_INTERVAL - 1), TICK_INTERVAL)
    ticks = array(
        *(shifted(first_tick, i * TICK_INTERVAL) for i in range(TICKS_PER_FRAME))
    )
    return (
        distinct_frames(frames)
        .withColumn("tick", explode(ticks))
        .groupBy("tick", *VIEW_KEY)
        .agg(F.max(struct(*CAMERA_FRAME_ORDER, "object_count")).alias("shown"))
        .groupBy("floor_id", "tick")
        .agg(
            count("*").alias("cameras"),
            F.sum("shown.object_count").alias("detections"),
            F.min("shown.frame_time").alias("oldest_frame_time"),
            F.max("shown.frame_time").alias("newest_frame_time"),
        )
    )


def crowding_episodes(
    frames: DataFrame,
    min_objects: int = MIN_CROWD_SIZE,
    max_gap: int = 5 * SECOND,
    min_frames: int = MIN_CROWDED_FRAMES,
) -> DataFrame:
    """Find runs of consecutive frames per view that each contain at least ``min_objects`` objects."""
    both_crowded = least("previous.object_count", "object_count") >= min_objects
    runs = label_runs(
        distinct_frames(frames).select(*VIEW_KEY, *CAMERA_FRAME_ORDER, "object_count"),
        VIEW_KEY,
        CAMERA_FRAME_ORDER,
        compared=("frame_time", "object_count"),
        continues=both_crowded
        & (micros_between("previous.frame_time", "frame_time") <= max_gap),
        name=col("record_id"),
        sample=frame_sample_predicate(),
    )
    return (
        runs.filter(col("object_count") >= min_objects)
        .groupBy(col("run").alias("first_record_id"), *VIEW_KEY)
        .agg(
            F.min("frame_time").alias("started_at"),
            F.max("frame_time").alias("ended_at"),
            count("*").alias("frames"),
            F.max("object_count").alias("peak_count"),
            avg("object_count").alias("mean_count"),
        )
        .filter(col("frames") >= min_frames)
    )


def class_mix(frames: DataFrame) -> DataFrame:
    """Count detections and the frames containing them per floor, UTC day, class and event type."""

    def get_category(detection: Column) -> Column:
        unknown = lit("unknown")
        return struct_of(
            object_type=coalesce(class_label(detection["type"]), unknown),
            event_type=coalesce(class_label(detection["event_type"]["type"]), unknown),
        )

    day_key = ["floor_id", "frame_day"]
    # Count within each frame first to avoid a distinct count of frames and its extra shuffle.
    count_in_frame = size("kinds") - size(array_remove("kinds", col("kind")))
    category_counts = (
        distinct_frames(frames, "type", "event_type")
        .withColumn("frame_day", utc_date("frame_time"))
        .withColumn("kinds", evaluate_once(transform("objects", get_category)))
        .withColumn("kind", explode(array_distinct("kinds")))
        .groupBy(*day_key, "kind.object_type", "kind.event_type")
        .agg(F.sum(count_in_frame).alias("detections"), count("*").alias("frames"))
    )
    with_totals = with_group_aggregates(
        category_counts, day_key, F.sum("detections").alias("total")
    )
    return with_totals.withColumn("share", col("detections") / col("total")).drop(
        "total"
    )


def hourly_detections(frames: DataFrame, *keys: str) -> DataFrame:
    """Return total ``detections`` and a ``by_hour`` array of 24 UTC hourly counts per group.

    Each grouping key must be a column of a valid frame, or ``frame_day``.
    """
    hour, detections = col("hour"), col("seen")
    by_hour = array(
        *(zeroifnull(F.sum(when(hour == h, detections))) for h in range(24))
    )
    return (
        distinct_frames(frames)
        .withColumn("frame_day", utc_date("frame_time"))
        .groupBy(*keys, utc_hour("frame_time").alias("hour"))
        .agg(F.sum("object_count").alias("seen"))
        .groupBy(*keys)
        .agg(F.sum(detections).alias("detections"), by_hour.alias("by_hour"))
    )
