"""Forecasting each pickup zone's hourly tips for the coming week.

A zone's usual level is its mean hourly total, in logarithms so that single
large tips weigh little. The rhythm of the week is shared: how far each of the
168 hours lies above or below the mean over all zones. The forecast is the
zone's level times the rhythm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.functions.rides import DROPOFF
from ridepulse.operators.windows import tumbling_tip_totals
from ridepulse.schema import ZONE_MAX, ZONE_MIN

# Hours of a week. Hours are counted since the epoch, so clock changes don't matter.
WEEK = 168


def _hour_of_week() -> Column:
    return F.pmod(F.expr("unix_seconds(hour_start) div 3600"), F.lit(WEEK)).cast("int")


def hours_end(trips: DataFrame) -> int | None:
    """End of the hour holding the latest drop-off, in hours since the epoch."""
    latest = trips.agg(F.unix_micros(F.max(DROPOFF))).first()[0]
    return None if latest is None else latest // 3_600_000_000 + 1


def hourly_tips(trips: DataFrame, start: int, end: int) -> DataFrame:
    """``location_id, hour_start, total_tip`` of every zone and hour in range, 0.0 without rides."""
    first, last, until = (F.timestamp_seconds(F.lit(hour * 3600)) for hour in (start, end - 1, end))
    hours = F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))
    grid = trips.sparkSession.range(ZONE_MIN, ZONE_MAX + 1).select(
        F.col("id").cast("int").alias("location_id"), F.explode(hours).alias("hour_start")
    )
    in_range = trips.where((F.col(DROPOFF) >= first) & (F.col(DROPOFF) < until))
    totals = tumbling_tip_totals(in_range, "1 hour").select(
        "location_id", (F.col("window_end") - F.expr("INTERVAL 1 HOUR")).alias("hour_start"), "total_tip"
    )
    joined = grid.join(totals, ["location_id", "hour_start"], "left")
    return joined.select("location_id", "hour_start", F.coalesce("total_tip", F.lit(0.0)).alias("total_tip"))


def learn_rhythm(hourly: DataFrame) -> DataFrame:
    """The model: ``location_id, hour_of_week, predicted`` from the hours of whole weeks."""
    sizes = hourly.select("location_id", _hour_of_week().alias("hour_of_week"), F.log1p(F.greatest("total_tip", F.lit(0.0))).alias("size"))
    # One row per zone and hour of the week from here on, at most 263 x 168.
    slots = sizes.groupBy("location_id", "hour_of_week").agg(F.avg("size").alias("size"))
    level, busy, mean = (F.avg("size").over(Window.partitionBy(key)) for key in ("location_id", "hour_of_week", F.lit(0)))
    size = F.when(mean > 0, level * busy / mean).otherwise(0.0)
    return slots.select("location_id", "hour_of_week", F.expm1(size).alias("predicted"))


def forecast(model: DataFrame, hourly: DataFrame) -> DataFrame:
    """``location_id, hour_start, actual, predicted`` for the zones and hours of ``hourly``."""
    hours = hourly.withColumn("hour_of_week", _hour_of_week())
    return hours.join(model, ["location_id", "hour_of_week"]).select(
        "location_id", "hour_start", F.col("total_tip").alias("actual"), "predicted"
    )
