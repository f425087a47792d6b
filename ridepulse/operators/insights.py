"""Tip patterns: typical and high tips, and whether a current total is a spike.

A driver deciding whether a zone is worth a detour needs its current total
next to what is normal for it. Normal comes from history's final window
totals (one per zone and window) and from single-ride tips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.functions.rides import usable_rides
from ridepulse.operators.history import window_final_totals
from ridepulse.schema import ZONE_MAX, ZONE_MIN

# Rank accuracy of the percentile sketches: the returned value's rank is
# within 1/QUANTILE_ACCURACY of the exact one (the reports allow 1%).
QUANTILE_ACCURACY = 10_000


def ride_tip_quantiles(trips: DataFrame) -> DataFrame:
    """``location_id, rides, p50, p90, p99`` of single-ride tips per pickup zone.

    Percentile sketches merge map-side, so a busy zone is never gathered into
    one task.
    """
    q = F.percentile_approx("tip", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_zone = usable_rides(trips).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("rides"), q.alias("q")
    )
    return per_zone.select(
        "location_id", "rides", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def window_total_quantiles(history: DataFrame) -> DataFrame:
    """``location_id, windows, p50, p95, p99`` of each zone's final window totals."""
    q = F.percentile_approx("total_tip", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    per_zone = window_final_totals(history).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("windows"), q.alias("q")
    )
    return per_zone.select(
        "location_id", "windows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")
    )


def past_pattern(history: DataFrame, cutoff=None) -> DataFrame:
    """``location_id, windows, avg_total, stddev_total, max_total`` of final totals before ``cutoff``."""
    finals = window_final_totals(history)
    if cutoff is not None:
        finals = finals.where(F.col("window_end") < F.lit(cutoff).cast("timestamp"))
    return finals.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("windows"),
        F.avg("total_tip").alias("avg_total"),
        F.stddev_samp("total_tip").alias("stddev_total"),
        F.max("total_tip").alias("max_total"),
    )


def spike_context(current: DataFrame, history: DataFrame, threshold: float, cutoff=None) -> DataFrame:
    """Zones whose current total is at least ``threshold``, with their past pattern.

    ``current`` has ``location_id, total_tip``. The pattern table has one row
    per zone, so the join moves only per-zone rows.
    """
    hot = current.where(F.col("total_tip") >= F.lit(threshold))
    joined = hot.join(past_pattern(history, cutoff), "location_id", "left")
    return joined.select(
        "location_id",
        "total_tip",
        F.coalesce(F.col("windows"), F.lit(0)).cast("long").alias("windows"),
        "avg_total",
        F.when(F.col("windows") >= 2, F.col("stddev_total")).alias("stddev_total"),
        "max_total",
    )


def spike_model(
    current: DataFrame,
    history: DataFrame,
    z_threshold: float = 2.0,
    quantile: float = 0.95,
    min_windows: int = 3,
) -> DataFrame:
    """Score each zone's current total against its learned normal pattern.

    The pattern per zone: the number of past windows, mean and sample standard
    deviation of their final totals, and the ``quantile`` of them. A current
    total is a spike when the zone has at least ``min_windows`` windows, the
    total is above that quantile and its z-score reaches ``z_threshold``.
    Zones with too little history are scored but never flagged.
    """
    finals = window_final_totals(history)
    pattern = finals.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("windows"),
        F.avg("total_tip").alias("mean_total"),
        F.stddev_samp("total_tip").alias("stddev_total"),
        F.percentile_approx("total_tip", quantile, QUANTILE_ACCURACY).alias("high_total"),
    )
    scored = current.join(pattern, "location_id", "left").withColumn(
        "z_score",
        F.when(
            F.col("stddev_total") > 0,
            (F.col("total_tip") - F.col("mean_total")) / F.col("stddev_total"),
        ),
    )
    spike = (
        (F.coalesce(F.col("windows"), F.lit(0)) >= min_windows)
        & (F.col("total_tip") > F.col("high_total"))
        & (F.col("z_score") >= z_threshold)
    )
    return scored.select(
        "location_id",
        "total_tip",
        F.coalesce(F.col("windows"), F.lit(0)).cast("long").alias("windows"),
        "mean_total",
        "stddev_total",
        "high_total",
        "z_score",
        F.coalesce(spike, F.lit(False)).alias("is_spike"),
    )


EARTH_RADIUS_KM = 6371.0


def nearby_best_zones(current: DataFrame, zones: DataFrame, radius_km: float = 5.0, n: int = 3) -> DataFrame:
    """``origin_id, rank, location_id, total_tip, distance_km``: where to go next from each zone.

    The ``n`` zones with the highest current total whose centres lie at most
    ``radius_km`` away, itself included; ties go to the nearer zone, then the
    lower id. Zones are matched by latitude band as high as the radius, so a
    zone meets only those of its own and the two neighbouring bands.
    """
    centres = zones.where(F.col("location_id").between(ZONE_MIN, ZONE_MAX)).select(
        "location_id",
        F.radians("lat").alias("lat"),
        F.radians("lon").alias("lon"),
        F.floor(F.radians("lat") * EARTH_RADIUS_KM / radius_km).alias("band"),
    )
    origins = centres.select(
        F.col("location_id").alias("origin_id"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), "band"
    )
    targets = centres.join(current.select("location_id", "total_tip"), "location_id").withColumn(
        "band", F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1))
    )
    half_chord = F.pow(F.sin((F.col("lat") - F.col("_lat")) / 2), 2) + F.cos("lat") * F.cos("_lat") * F.pow(
        F.sin((F.col("lon") - F.col("_lon")) / 2), 2
    )
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half_chord, F.lit(1.0))))
    near = origins.join(targets, "band").withColumn("distance_km", distance).where(F.col("distance_km") <= radius_km)
    best = Window.partitionBy("origin_id").orderBy(F.desc("total_tip"), "distance_km", "location_id")
    return (
        near.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= n)
        .select("origin_id", "rank", "location_id", "total_tip", "distance_km")
    )
