"""Forecast the hourly load of each floor.

Log load is modelled as a sum of hour and weekday effects shared by all floors, plus per-floor
effects, both overall and by part of day. Each effect is the mean residual after the preceding
effects, shrunk towards zero when based on few hours. Fitting in log space forecasts a typical load
rather than a mean that a few spikes would inflate.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    expm1,
    get,
    greatest,
    lit,
    log1p,
    weekday,
    when,
    zeroifnull,
)

from floorstream.distributed.lookups import join_lookup
from floorstream.functions.times import HOUR, period_start, utc_date, utc_hour
from floorstream.operators.frames import distinct_frames

# Number of observed hours at which an effect is shrunk by half.
HOUR_SHRINKAGE = 2
WEEKDAY_SHRINKAGE = 20
FLOOR_SHRINKAGE = 4
PART_OF_DAY_SHRINKAGE = 8
PARTS_OF_DAY = 6


def hourly_loads(frames: DataFrame) -> DataFrame:
    """Compute ``load`` (mean detections per distinct frame) per floor and UTC hour with frames."""
    hour = period_start("frame_time", HOUR).alias("hour_start")
    grouped = distinct_frames(frames).groupBy("floor_id", hour)
    return grouped.agg(avg("object_count").alias("load"))


def forecast_loads(history: DataFrame, targets: DataFrame) -> DataFrame:
    """Add a ``forecast`` to each target ``floor_id`` and ``hour_start``, fitted on past loads."""
    seasonality = get(lit(_fit_weekly_seasonality(history)), _hour_of_week())
    floor_effect = zeroifnull(get("effects", _part_of_day()))
    return (
        join_lookup(
            targets, _fit_floor_effects(history, seasonality), ["floor_id"], "left"
        )
        .withColumn("forecast", greatest(expm1(seasonality + floor_effect), lit(0)))
        .drop("effects")
    )


def _hour_of_week() -> Column:
    return weekday(utc_date("hour_start")) * 24 + utc_hour("hour_start")


def _part_of_day() -> Column:
    return (utc_hour("hour_start") * PARTS_OF_DAY / 24).cast("int")


def _fit_weekly_seasonality(history: DataFrame) -> np.ndarray:
    """Fit the baseline log load across all floors for each of the week's 168 hours."""
    totals, counts = np.zeros((2, 7, 24))
    hourly_stats = history.groupBy(_hour_of_week()).agg(
        F.sum(log1p("load")), F.count("*")
    )
    for hour, total, count in hourly_stats.collect():
        totals.flat[hour], counts.flat[hour] = total, count
    seasonality = np.full((7, 24), totals.sum() / max(counts.sum(), 1))
    for axis, shrinkage in ((0, HOUR_SHRINKAGE), (1, WEEKDAY_SHRINKAGE)):
        residuals = (totals - counts * seasonality).sum(axis, keepdims=True)
        seasonality += residuals / (counts.sum(axis, keepdims=True) + shrinkage)
    return seasonality.ravel()


def _fit_floor_effects(history: DataFrame, seasonality: Column) -> DataFrame:
    """Fit each floor's ``effects``: its offset from the seasonal baseline in each part of day."""
    residual = col("unexplained")
    overall_effect = F.sum(residual) / (F.count(residual) + FLOOR_SHRINKAGE)

    def estimate_effect(part: int) -> Column:
        part_residual = when(col("part") == part, residual)
        adjusted_sum = (
            zeroifnull(F.sum(part_residual)) - F.count(part_residual) * overall_effect
        )
        return overall_effect + adjusted_sum / (
            F.count(part_residual) + PART_OF_DAY_SHRINKAGE
        )

    return (
        history.withColumns(
            {"unexplained": log1p("load") - seasonality, "part": _part_of_day()}
        )
        .groupBy("floor_id")
        .agg(array(*map(estimate_effect, range(PARTS_OF_DAY))).alias("effects"))
    )
