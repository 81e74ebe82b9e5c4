"""Merge time intervals separated by no more than a maximum gap."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from floorstream.functions import is_true
from floorstream.functions.times import micros_between, period_number


def time_slot(time_col: str, max_gap: int) -> Column:
    """Bucket a timestamp into a ``slot``. Timestamps in one slot are at most ``max_gap`` apart."""
    return period_number(time_col, max_gap).alias("slot")


def merge_intervals(intervals: DataFrame, key: str, max_gap: int) -> DataFrame:
    """Return the merged interval for each key and ``slot`` in which an interval starts.

    Intervals run from ``started_at`` to ``ended_at``. They are pre-aggregated to one per slot, so
    each window partition grows with the time span covered rather than with the row count.
    """
    window = Window.partitionBy(key).orderBy("slot")
    previous_max_end = F.max("latest").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = is_true(micros_between(previous_max_end, "earliest") <= max_gap)
    return (
        intervals.groupBy(key, time_slot("started_at", max_gap))
        .agg(F.min("started_at").alias("earliest"), F.max("ended_at").alias("latest"))
        .withColumn("opening", when(~is_within_gap, col("earliest")))
        .withColumn("started_at", F.max("opening").over(window))
        .withColumn(
            "ended_at", F.max("latest").over(Window.partitionBy(key, "started_at"))
        )
        .select(key, "slot", "started_at", "ended_at")
    )
