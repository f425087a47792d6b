"""The live job's per-ride changelog, computed over a whole ride table.

The live job emits a result on every ride: for each of the ride's windows that
is still open, the zone's tip total so far. This module gives the same rows in
batch, so history can be rebuilt and the streaming job can be checked.

* The watermark a ride meets is the latest drop-off among rides with a smaller
  ``seq``, minus the delay (null for the first ride).
* A (ride, window) pair is late when the window ends at or before that
  watermark (plus an optional grace period); a ride can lose one window and
  keep the other.
* Running totals add the tips of the pairs that are kept, in ``seq`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.exact import EXACT_TYPE, exact_part, large_part
from ridepulse.functions.rides import usable_rides
from ridepulse.functions.time import interval_micros
from ridepulse.operators.ordered import Span, prior_max, running_sums, seq_span
from ridepulse.operators.windows import assign_windows
from ridepulse.schema import WATERMARK_DELAY, WINDOW_SIZE, WINDOW_SLIDE


def _interval(text: str):
    return F.expr(f"INTERVAL {text}")


def rides_with_watermark(
    rides: DataFrame,
    delay: str = WATERMARK_DELAY,
    span: Span | None = None,
    prior_event_time=None,
) -> DataFrame:
    """Add ``watermark`` to usable rides (``seq, location_id, tip, event_time``).

    ``prior_event_time`` is the latest event time seen before these rides, in
    epoch microseconds, used when the table continues an earlier stream.
    ``span`` says how to divide them for scans; it is looked up if not given.
    """
    out = prior_max(rides, "event_time", "_prior", span or seq_span(rides))
    if prior_event_time is not None:
        out = out.withColumn(
            "_prior", F.greatest("_prior", F.timestamp_micros(F.lit(int(prior_event_time))))
        )
    return out.withColumn("watermark", F.col("_prior") - _interval(delay)).drop("_prior")


def event_time_watermark(trips: DataFrame, delay: str = WATERMARK_DELAY, span: Span | None = None) -> DataFrame:
    """``seq, event_time, watermark`` for every usable ride."""
    return rides_with_watermark(usable_rides(trips), delay, span).select("seq", "event_time", "watermark")


def judged_pairs(
    rides: DataFrame,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
    delay: str = WATERMARK_DELAY,
    grace: str = "0 seconds",
    span: Span | None = None,
    prior_event_time=None,
) -> DataFrame:
    """Every (ride, window) pair with its watermark and a ``late`` flag."""
    marked = rides_with_watermark(rides, delay, span, prior_event_time)
    pairs = assign_windows(marked, size, slide)
    late = F.col("watermark").isNotNull() & (
        (F.col("window_end") + _interval(grace)) <= F.col("watermark")
    )
    return pairs.withColumn("late", F.coalesce(late, F.lit(False)))


def late_ride_filter(trips: DataFrame, span: Span | None = None) -> DataFrame:
    """``seq, location_id, window_end`` of the pairs that are not late."""
    return (
        judged_pairs(usable_rides(trips), span=span)
        .where(~F.col("late"))
        .select("seq", "location_id", "window_end")
    )


def running_totals(
    rides: DataFrame,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
    delay: str = WATERMARK_DELAY,
    grace: str = "0 seconds",
    span: Span | None = None,
    prior_event_time=None,
    opening_totals: DataFrame | None = None,
) -> DataFrame:
    """One row per kept pair of usable rides: ``seq, location_id, window_end, total_tip``.

    ``exact_total`` and ``large_total`` follow, the parts that ``total_tip`` is
    made of. ``opening_totals`` carries them (with ``location_id, window_end``)
    for windows left open by earlier rides, when this table continues a stream.
    """
    span = span or seq_span(rides)
    kept = judged_pairs(rides, size, slide, delay, grace, span, prior_event_time).where(~F.col("late"))
    return totals_of_pairs(kept, span, opening_totals)


def totals_of_pairs(kept: DataFrame, span: Span, opening_totals: DataFrame | None = None) -> DataFrame:
    """The running totals of (ride, window) pairs that are already judged; see :func:`running_totals`."""
    parts = kept.select(
        "seq",
        "location_id",
        "window_end",
        exact_part(F.col("tip")).alias("exact_tip"),
        large_part(F.col("tip")).alias("large_tip"),
    )
    summed = running_sums(
        parts, ["location_id", "window_end"], {"exact_total": "exact_tip", "large_total": "large_tip"}, span
    )
    if opening_totals is not None:
        opening = opening_totals.select(
            "location_id",
            "window_end",
            F.col("exact_total").alias("_exact"),
            F.col("large_total").alias("_large"),
        )
        summed = summed.join(opening, ["location_id", "window_end"], "left").withColumns(
            {
                "exact_total": (F.col("exact_total") + F.coalesce("_exact", F.lit(0).cast(EXACT_TYPE))).cast(EXACT_TYPE),
                "large_total": F.col("large_total") + F.coalesce("_large", F.lit(0.0)),
            }
        )
    total = F.col("exact_total").cast("double") + F.col("large_total")
    return summed.select("seq", "location_id", "window_end", total.alias("total_tip"), "exact_total", "large_total")


def running_tip_totals(trips: DataFrame, span: Span | None = None) -> DataFrame:
    """The per-ride changelog over a ride table, with the job's defaults."""
    return running_totals(usable_rides(trips), span=span).drop("exact_total", "large_total")


def late_grace_period(trips: DataFrame, grace: str = "10 seconds", span: Span | None = None) -> DataFrame:
    """Running totals with windows kept open ``grace`` past the watermark."""
    return running_totals(usable_rides(trips), grace=grace, span=span).drop("exact_total", "large_total")


def late_ride_counts(
    trips: DataFrame, grace: str = "0 seconds", span: Span | None = None
) -> DataFrame:
    """How many usable rides lose none, one or both of their windows.

    The count is worked out per ride from its watermark and the first window
    end after its drop-off, so the pairs never need regrouping by ride.
    """
    size_us = interval_micros(WINDOW_SIZE)
    slide_us = interval_micros(WINDOW_SLIDE)
    marked = rides_with_watermark(usable_rides(trips), span=span)
    t_us = F.unix_micros("event_time")
    first_end = t_us - F.pmod(t_us, F.lit(slide_us)) + F.lit(slide_us)
    gap = F.unix_micros("watermark") - F.lit(interval_micros(grace)) - first_end
    late = (
        F.when(F.col("watermark").isNull() | (gap < 0), F.lit(0))
        .otherwise(F.least(F.expr(f"_gap div {slide_us}") + 1, F.lit(size_us // slide_us)))
        .cast("int")
    )
    per_ride = marked.withColumn("_gap", gap).select(late.alias("late_windows"))
    return per_ride.groupBy("late_windows").agg(F.count(F.lit(1)).alias("rides"))
