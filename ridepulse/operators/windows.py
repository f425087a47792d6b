"""Event-time windows and window totals over a ride table.

Windows start at every multiple of the slide since the epoch (UTC) and are
half-open, so a drop-off on a boundary belongs to the windows starting there.
Totals are plain sums: zero and negative tips count, and rides repeating
another ride's content under a new ``seq`` count again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.functions.exact import exact_sum
from ridepulse.functions.rides import usable_rides
from ridepulse.functions.time import interval_micros
from ridepulse.schema import WINDOW_SIZE, WINDOW_SLIDE


def assign_windows(
    rides: DataFrame,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
    time_col: str = "event_time",
) -> DataFrame:
    """One row per ride and window containing its event time (size / slide rows per ride).

    Adds ``window_start`` and ``window_end``; Spark expands each row into its
    windows in the same stage, with no shuffle.

    The windows are exploded from the newest one's start. A sliding ``F.window``
    gives the same rows, but Spark doesn't recognise two uses of it as equal, so
    stored results and shuffles that depend on it would be worked out again.
    """
    windows = -(-interval_micros(size) // interval_micros(slide))
    starts = F.array(*[F.col("_newest.start") - F.expr(f"INTERVAL {slide}") * i for i in range(windows)])
    return (
        rides.withColumn("_newest", F.window(time_col, slide))
        .withColumn("window_start", F.explode(starts))
        .withColumn("window_end", F.col("window_start") + F.expr(f"INTERVAL {size}"))
        .where(F.col("window_end") > F.col(time_col))
        .drop("_newest")
    )


def sliding_window_assign(
    trips: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE
) -> DataFrame:
    """``seq, location_id, tip, window_start, window_end`` for every usable ride and window."""
    return assign_windows(usable_rides(trips), size, slide).select(
        "seq", "location_id", "tip", "window_start", "window_end"
    )


def window_tip_totals(
    trips: DataFrame,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
    zone_col: str = "PULocationID",
) -> DataFrame:
    """Tip total and last ``seq`` per zone and window, with no late filter.

    The aggregate is partial before the shuffle, so a busy zone costs one
    partial row per task and window rather than one row per ride.
    """
    pairs = assign_windows(usable_rides(trips, zone_col), size, slide)
    return pairs.groupBy("location_id", "window_end").agg(
        exact_sum("tip").alias("total_tip"), F.max("seq").alias("last_seq")
    )


def sliding_tip_totals(trips: DataFrame) -> DataFrame:
    """Per pickup zone and 1 h window sliding by 30 min."""
    return window_tip_totals(trips, WINDOW_SIZE, WINDOW_SLIDE, "PULocationID")


def short_window_tip_totals(trips: DataFrame) -> DataFrame:
    """Per pickup zone and 15 min window sliding by 5 min."""
    return window_tip_totals(trips, "15 minutes", "5 minutes", "PULocationID")


def dropoff_tip_totals(trips: DataFrame) -> DataFrame:
    """Per drop-off zone and 1 h window sliding by 30 min."""
    return window_tip_totals(trips, WINDOW_SIZE, WINDOW_SLIDE, "DOLocationID")


def tumbling_tip_totals(trips: DataFrame, size: str = WINDOW_SIZE) -> DataFrame:
    """Per pickup zone and non-overlapping window: each ride counts once."""
    pairs = assign_windows(usable_rides(trips), size, size)
    return pairs.groupBy("location_id", "window_end").agg(
        exact_sum("tip").alias("total_tip"), F.count(F.lit(1)).alias("rides")
    )


def window_hour(window_end: str = "window_end"):
    """The UTC hour holding the instant just before a window's end."""
    return F.date_trunc("hour", F.col(window_end) - F.expr("INTERVAL 1 MICROSECOND"))


def best_per_hour(totals: DataFrame) -> DataFrame:
    """The zone and window with the highest total in each hour.

    Ties go to the lower zone id, then the earlier window end. ``max`` over a
    struct is an ordinary partial aggregate, so the busiest hour is combined
    map-side before the shuffle.
    """
    ranked = totals.withColumn("hour_start", window_hour()).groupBy("hour_start").agg(
        F.max(
            F.struct(
                F.col("total_tip").alias("t"),
                (-F.col("location_id").cast("long")).alias("neg_id"),
                (-F.unix_micros("window_end")).alias("neg_end"),
                F.col("location_id").alias("location_id"),
                F.col("window_end").alias("window_end"),
            )
        ).alias("best")
    )
    return ranked.select(
        "hour_start",
        F.col("best.location_id").alias("location_id"),
        F.col("best.window_end").alias("window_end"),
        F.col("best.t").alias("total_tip"),
    )


def hourly_best_zone(trips: DataFrame) -> DataFrame:
    """For every hour, the zone and sliding window with the highest tip total."""
    return best_per_hour(sliding_tip_totals(trips))


def rank_top(df: DataFrame, n: int, value: str = "total_tip", key: str = "location_id") -> DataFrame:
    """The ``n`` rows with the highest ``value`` (ties to the lower ``key``), ranked 1..n.

    ``orderBy().limit()`` plans as a top-k (``TakeOrderedAndProject``): every
    task keeps only its best ``n`` rows, so only ``n`` rows per task move.
    """
    top = df.orderBy(F.col(value).desc(), F.col(key).asc()).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.col(value).desc(), F.col(key).asc())).alias("rank"),
        F.col(key).cast("int").alias(key),
        F.col(value).alias(value),
    )
