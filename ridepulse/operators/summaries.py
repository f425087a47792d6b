"""Daily summaries of the tip history, from which longer periods are put together.

A summary holds what one zone's documents of one day add up to: their number and
exact total, by location text too, and the pattern of the zone's final window
totals, with a quantile sketch. All of it can be merged, so a report over whole
days reads one row per zone and day instead of every stored document, and gives
the same result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.exact import EXACT_TYPE, exact_part, large_part
from ridepulse.operators.history import PERIODS, window_final_totals

# Size of the quantile sketches; their rank error is about 0.4 %.
SKETCH_SIZE = 800


def _parts(name: str) -> list[Column]:
    """Aggregates: the exact total of a column, and that of amounts too large for it."""
    amount = F.col(name)
    return [F.sum(exact_part(amount)).cast(EXACT_TYPE).alias("exact"), F.sum(large_part(amount)).alias("large")]


def daily_summaries(history: DataFrame) -> DataFrame:
    """One row per ``date`` and ``location_id`` of the stored documents.

    ``documents`` counts every stored row, repeats included, and ``exact`` and
    ``large`` are the parts of its total; ``places`` has the same by location
    text. ``finals`` describes the final totals of the windows that end on the
    day, in which each document counts once.
    """
    day = F.to_date("time").alias("date")
    places = history.groupBy(day, "location_id", "location").agg(F.count(F.lit(1)).alias("documents"), *_parts("total_tip"))
    per_zone = places.groupBy("date", "location_id").agg(
        F.sum("documents").alias("documents"),
        F.sum("exact").cast(EXACT_TYPE).alias("exact"),
        F.sum("large").alias("large"),
        F.collect_list(F.struct("location", "documents", "exact", "large")).alias("places"),
    )
    finals = (
        window_final_totals(history)
        .groupBy(F.to_date("window_end").alias("date"), "location_id")
        .agg(
            F.count(F.lit(1)).alias("windows"),
            *_parts("total_tip"),
            F.max("total_tip").alias("highest"),
            F.kll_sketch_agg_double("total_tip", SKETCH_SIZE).alias("sketch"),
        )
        .select("date", "location_id", F.struct("windows", "exact", "large", "highest", "sketch").alias("finals"))
    )
    return per_zone.join(finals, ["date", "location_id"])


def in_days(summaries: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Summaries of the days from ``start`` until before ``end``; a null bound is open."""
    if start is not None:
        summaries = summaries.where(F.col("date") >= F.lit(start))
    return summaries if end is None else summaries.where(F.col("date") < F.lit(end))


def _total(exact: str, large: str) -> Column:
    return F.sum(exact).cast("double") + F.sum(large)


def _pattern() -> list[Column]:
    """Aggregates: number, mean, highest and quantiles of final window totals."""
    windows = F.sum("finals.windows")
    quantiles = F.kll_sketch_get_quantile_double(F.kll_merge_agg_double("finals.sketch", SKETCH_SIZE), F.array(F.lit(0.5), F.lit(0.95)))
    return [
        windows.alias("windows"),
        (_total("finals.exact", "finals.large") / windows).alias("avg_final"),
        F.max("finals.highest").alias("max_final"),
        quantiles.alias("quantiles"),
    ]


def tip_by_location(summaries: DataFrame) -> DataFrame:
    """``location, total_tip, documents`` over the given days, as the map report sums them."""
    places = summaries.select(F.explode("places").alias("p")).where("p.location is not null")
    return places.groupBy("p.location").agg(
        _total("p.exact", "p.large").alias("total_tip"), F.sum("p.documents").alias("documents")
    )


def zone_patterns(summaries: DataFrame) -> DataFrame:
    """``location_id, windows, avg_final, max_final, p50, p95`` over the given days."""
    merged = summaries.groupBy("location_id").agg(*_pattern())
    return merged.select("*", F.col("quantiles")[0].alias("p50"), F.col("quantiles")[1].alias("p95")).drop("quantiles")


def tip_patterns(summaries: DataFrame) -> DataFrame:
    """Tips and normal pattern of every zone for each day, week and month.

    ``period, period_start, location_id, documents, total_tip, windows,
    avg_final, max_final, p50, p95``; weeks begin on Monday.
    """
    kinds = [F.struct(F.lit(k).alias("period"), F.to_date(F.date_trunc(k, "date")).alias("period_start")) for k in PERIODS]
    dated = summaries.select("*", F.explode(F.array(*kinds)).alias("p"))
    merged = dated.groupBy("p.period", "p.period_start", "location_id").agg(
        F.sum("documents").alias("documents"), _total("exact", "large").alias("total_tip"), *_pattern()
    )
    return merged.select("*", F.col("quantiles")[0].alias("p50"), F.col("quantiles")[1].alias("p95")).drop("quantiles")
