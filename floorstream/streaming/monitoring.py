"""Monitor feed health, camera inactivity and consistency with the registry."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lead,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from floorstream.distributed.intervals import merge_intervals
from floorstream.functions.times import DAY, HOUR, MINUTE, period_start
from floorstream.operators.frames import (
    arrival_delay,
    check_messages,
    valid_frames,
    valid_messages,
)
from floorstream.operators.parsing import CORRUPT, EMPTY
from floorstream.operators.stored import registry_findings
from floorstream.storage.scratch import materialize
from floorstream.storage.store import (
    NULL_TIME_PARTITION,
    Table,
    TableStore,
    Transaction,
    by_day,
)
from floorstream.streaming.runner import commit_each_batch

MAX_SILENCE = 6 * HOUR
MAX_DELAY = MINUTE

FEED_HEALTH = Table(
    "feed_health",
    """topic string, hour_start timestamp, messages bigint, payload_bytes bigint,
       empty_messages bigint, corrupt_messages bigint, invalid_frames bigint, valid_frames bigint,
       untimed_frames bigint, late_frames bigint, future_frames bigint""",
    key=("topic", "hour_start"),
    partitioning=by_day("hour_start"),
)
# Message ids are unique only within a topic, so (topic, message_id) identifies a message.
FINDINGS = Table(
    "registry_findings",
    """topic string, message_id bigint, camera_id string, floor_id string, frame_time timestamp,
       finding string, stored_floor_id string""",
)
ALERTS = Table(
    "silence_alerts",
    """camera_id string, silent_since timestamp, resumed_at timestamp,
       silence_us bigint, status string""",
    key=("camera_id", "silent_since"),
    partitioning=by_day("resumed_at"),
)
# Periods in which a camera's frames arrived without a long gap. Alerts are the gaps between them.
ACTIVE_PERIODS = Table(
    "heard_spells",
    "camera_id string, started_at timestamp, ended_at timestamp, resumed_at timestamp",
    key=("camera_id", "started_at"),
    partitioning=by_day("resumed_at"),
)
ARRIVAL_CLOCK = Table("arrival_clock", "newest_micros bigint")


def start_feed_health(
    messages: DataFrame, store: TableStore, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain :data:`FEED_HEALTH`: volume, invalid messages and lateness by server and hour."""
    return commit_each_batch(messages, _update_health, store, checkpoint, interval)


def start_registry_check(
    messages: DataFrame,
    store: TableStore,
    checkpoint: str,
    interval: str | None = None,
    *,
    floors: DataFrame,
    cameras: DataFrame,
) -> StreamingQuery:
    """Append to :data:`FINDINGS` each frame that conflicts with the floor and camera documents."""
    update_fn = partial(_update_findings, floors, cameras)
    return commit_each_batch(messages, update_fn, store, checkpoint, interval)


def start_silence_alerts(
    frames: DataFrame, store: TableStore, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain :data:`ALERTS`: gaps of over six hours without a valid frame from a camera.

    The current time is the latest arrival time of any row, never a camera's clock or the wall
    clock. An alert is ``open`` once the gap exceeds the threshold, and ``closed`` when the camera
    resumes.
    """
    return commit_each_batch(frames, _update_alerts, store, checkpoint, interval)


def _update_health(messages: DataFrame, changes: Transaction) -> None:
    reason = col("reason")
    is_valid = isnull("reason")
    delay = arrival_delay()
    metrics = {
        "messages": count("*"),
        "payload_bytes": F.sum("payload_bytes"),
        "empty_messages": count_if(reason == EMPTY),
        "corrupt_messages": count_if(reason == CORRUPT),
        "invalid_frames": count_if(~reason.isin(EMPTY, CORRUPT)),
        "valid_frames": count_if(is_valid),
        "untimed_frames": count_if(is_valid & isnull("frame_time")),
        "late_frames": count_if(is_valid & (delay > MAX_DELAY)),
        "future_frames": count_if(is_valid & (delay < -MAX_DELAY)),
    }
    updates = materialize(
        check_messages(messages)
        .groupBy("topic", period_start("received_at", HOUR).alias("hour_start"))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    existing = changes.read(FEED_HEALTH, matching=updates.select(*FEED_HEALTH.key))
    grouped = updates.unionByName(existing).groupBy(*FEED_HEALTH.key)
    changes.upsert(
        FEED_HEALTH, grouped.agg(*(F.sum(name).alias(name) for name in metrics))
    )


def _update_findings(
    floors: DataFrame, cameras: DataFrame, messages: DataFrame, changes: Transaction
) -> None:
    changes.append(
        FINDINGS, registry_findings(valid_messages(messages), floors, cameras)
    )


def _update_alerts(frames: DataFrame, changes: Transaction) -> None:
    batch_start, now = (
        frames.select(unix_micros("received_at").alias("arrived"))
        .unionByName(changes.read(ARRIVAL_CLOCK), allowMissingColumns=True)
        .agg(F.min("arrived"), F.max(coalesce("arrived", "newest_micros")))
        .first()
    )
    if batch_start is None:
        return
    # A gap that ended before this batch's earliest arrival is final.
    silent_until = coalesce(unix_micros("resumed_at"), lit(now))
    recent = changes.read(
        ACTIVE_PERIODS, partitions=range(batch_start // DAY, NULL_TIME_PARTITION + 1)
    )
    reopened = materialize(recent.filter(silent_until >= batch_start))
    arrivals = valid_frames(frames).selectExpr(
        "camera_id", "received_at AS started_at", "received_at AS ended_at"
    )
    camera_window = Window.partitionBy("camera_id").orderBy("started_at")
    active_periods = materialize(
        merge_intervals(
            arrivals.unionByName(reopened.drop("resumed_at")), "camera_id", MAX_SILENCE
        )
        .drop("slot")
        .distinct()
        .withColumn("resumed_at", lead("started_at").over(camera_window))
    )
    alerts = active_periods.select(
        "camera_id",
        col("ended_at").alias("silent_since"),
        "resumed_at",
        (silent_until - unix_micros("ended_at")).alias("silence_us"),
        when(isnull("resumed_at"), "open").otherwise("closed").alias("status"),
    ).filter(col("silence_us") > MAX_SILENCE)
    clock = changes.spark.range(now, now + 1, numPartitions=1).toDF("newest_micros")
    changes.upsert(ACTIVE_PERIODS, active_periods, replacing=reopened)
    changes.upsert(
        ALERTS, alerts, replacing=reopened.withColumnRenamed("ended_at", "silent_since")
    )
    changes.replace(ARRIVAL_CLOCK, clock)
