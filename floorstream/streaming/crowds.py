"""Real-time crowd alerts.

A frame's event time alone doesn't show whether it is current, because camera clocks can run slow
or weeks ahead. Clock skew shifts all of a camera's arrival delays equally, so a frame is *fresh* if
its delay is at most slightly above that camera's baseline, or if its event time is close to its
arrival time.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    isnotnull,
    least,
    sequence,
    shiftright,
    size,
    sort_array,
)
from pyspark.sql.streaming import StreamingQuery

from floorstream.distributed.lookups import join_lookup
from floorstream.distributed.sequences import max_before, scan
from floorstream.functions.times import DAY, HOUR, MINUTE, period_number, period_start
from floorstream.operators.frames import VIEW_KEY, arrival_delay, timed_frames
from floorstream.operators.occupancy import MIN_CROWD_SIZE, MIN_CROWDED_FRAMES
from floorstream.storage.scratch import materialize
from floorstream.storage.store import Table, TableStore, Transaction, by_day
from floorstream.streaming.runner import commit_each_batch

MAX_EXTRA_DELAY = MINUTE
DELAY_LOOKBACK_DAYS = 7

_MINUTE_KEY = (*VIEW_KEY, "minute_start")
_MINUTE_COLUMNS = """floor_id string, camera_id string, minute_start timestamp,
                     crowded_frames bigint, peak_count int"""
_HOUR_KEY = ("camera_id", "hour_start")

CROWD_ALERTS = Table(
    "crowd_alerts", _MINUTE_COLUMNS, _MINUTE_KEY, partitioning=by_day("minute_start")
)
# Every minute with a fresh crowded frame, including those still below the alert threshold.
CROWDED_MINUTES = Table(
    "crowded_minutes", _MINUTE_COLUMNS, _MINUTE_KEY, partitioning=by_day("minute_start")
)
MIN_DELAYS = Table(
    "least_delays",
    "camera_id string, hour_start timestamp, delay bigint",
    key=_HOUR_KEY,
    partitioning=by_day("hour_start"),
)


def start_crowd_alerts(
    frames: DataFrame, store: TableStore, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain :data:`CROWD_ALERTS`: the minutes in which several fresh frames show a crowd.

    Minutes and hours are based on broker time. A camera's baseline delay is the median of its
    hourly minimum delays over the previous week, falling back to the current hour's running
    minimum. Counts are persisted in a table, so a batch can be arbitrarily late.
    """
    return commit_each_batch(frames, _update_crowd_alerts, store, checkpoint, interval)


def _update_crowd_alerts(frames: DataFrame, changes: Transaction) -> None:
    delay = col("delay")
    hour = period_start("received_at", HOUR).alias("hour_start")
    arrival_order = ("received_at", "record_id")
    timed = timed_frames(frames).select(
        *VIEW_KEY, *arrival_order, hour, "object_count", arrival_delay().alias("delay")
    )
    frame_delays = scan(
        timed, _HOUR_KEY, arrival_order, greatest_lead=max_before(-delay)
    )
    crowded = frame_delays.filter(col("object_count") >= MIN_CROWD_SIZE)
    baseline_delay = coalesce("median", least("stored", -col("greatest_lead"), delay))
    agg_exprs = (F.sum("crowded_frames"), F.max("peak_count"))
    updates = materialize(
        join_lookup(crowded, _update_min_delays(frame_delays, changes), _HOUR_KEY)
        .filter(
            (delay <= baseline_delay + MAX_EXTRA_DELAY)
            | (F.abs(delay) <= MAX_EXTRA_DELAY)
        )
        .groupBy(*VIEW_KEY, period_start("received_at", MINUTE).alias("minute_start"))
        .agg(
            count("*").alias("crowded_frames"),
            F.max("object_count").alias("peak_count"),
        )
    )
    existing = changes.read(CROWDED_MINUTES, matching=updates.select(*_MINUTE_KEY))
    merged = (
        updates.unionByName(existing)
        .groupBy(*_MINUTE_KEY)
        .agg(*agg_exprs)
        .toDF(*updates.columns)
    )
    changes.upsert(CROWDED_MINUTES, merged)
    changes.upsert(
        CROWD_ALERTS, merged.filter(col("crowded_frames") >= MIN_CROWDED_FRAMES)
    )


def _update_min_delays(frame_delays: DataFrame, changes: Transaction) -> DataFrame:
    """Upsert the minimum delay per camera and hour.

    Return each hour's previous minimum (``stored``) and the ``median`` over the preceding week.
    """
    updates = frame_delays.groupBy(*_HOUR_KEY).agg(F.min("delay").alias("delay"))
    day = period_number("hour_start", DAY)
    days = updates.select(explode(sequence(day - DELAY_LOOKBACK_DAYS, day)))
    cameras = updates.select("camera_id")
    partitions = changes.partitions_among(MIN_DELAYS, days)
    existing = changes.read(MIN_DELAYS, cameras, partitions).withColumnRenamed(
        "delay", "stored"
    )
    camera_window = Window.partitionBy("camera_id").orderBy(
        period_number("hour_start", HOUR)
    )
    lookback_window = camera_window.rangeBetween(-DELAY_LOOKBACK_DAYS * DAY // HOUR, -1)
    prior_delays = sort_array(
        collect_list(least("delay", "stored")).over(lookback_window)
    )
    hourly_delays = materialize(
        updates.join(existing, list(_HOUR_KEY), "full")
        .withColumn("median", get(prior_delays, shiftright(size(prior_delays) - 1, 1)))
        .filter(isnotnull("delay"))
    )
    changes.upsert(
        MIN_DELAYS, hourly_delays.withColumn("delay", least("delay", "stored"))
    )
    return hourly_delays.drop("delay")
