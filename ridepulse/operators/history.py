"""Reports over the stored tip history.

History holds one document per ride and open window: the zone's running
total after that ride. The dashboard-style reports sum every stored document,
so they count a tip again in every later running total and overstate tips;
that is what the history map shows. The *final totals* and *disjoint*
reports recover one total per zone and window so each tip counts once.

Stored rows may repeat (retried writes): rows equal in ``seq`` and ``time``
are one document. Reports that sum stored documents count repeats, as the
store does; reports built on final totals count each document once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridepulse.functions.exact import exact_sum
from ridepulse.functions.geo import geohash, location_lat_lon
from ridepulse.functions.text import double_text
from ridepulse.operators.latest import latest_per_zone, leaderboard
from ridepulse.operators.windows import rank_top
from ridepulse.operators.zones import enrich
from ridepulse.schema import TOP_N, ZONE_MAX, ZONE_MIN

PERIODS = ("day", "week", "month")


def _instant(value):
    return F.lit(value).cast("timestamp")


def time_range(
    history: DataFrame,
    start=None,
    end=None,
    as_of=None,
    length: str = "15 minutes",
    time_col: str = "time",
) -> DataFrame:
    """Rows with ``start <= time < end``; a null bound is open.

    With ``as_of`` the range is the trailing ``length`` before it. The
    predicate is on a plain column, so it reaches the Parquet scan; on a
    history table partitioned by ``date`` (the day of ``time``) a matching
    predicate on ``date`` prunes whole day folders too.
    """
    if as_of is not None:
        end = as_of
        start_col = _instant(as_of) - F.expr(f"INTERVAL {length}")
    else:
        start_col = _instant(start) if start is not None else None
    end_col = _instant(end) if end is not None else None
    cond = F.lit(True)
    if start_col is not None:
        cond = cond & (F.col(time_col) >= start_col)
    if end_col is not None:
        cond = cond & (F.col(time_col) < end_col)
    if time_col == "time" and "date" in history.columns:
        if start_col is not None:
            cond = cond & (F.col("date") >= F.to_date(start_col))
        if end_col is not None:
            cond = cond & (F.col("date") <= F.to_date(end_col))
    return history.where(cond)


MEASURES = ("emitted", "disjoint")


def measured_rows(history: DataFrame, start=None, end=None, measure: str = "emitted") -> DataFrame:
    """``location_id, location, total_tip, time`` rows that a history report sums.

    ``emitted`` is every stored row in range, as the history dashboard sums
    them (each tip counted again in every later running total). ``disjoint``
    is the final total of each non-overlapping hourly window, ranged and
    bucketed by the window start, so each on-time tip counts once.
    """
    if measure == "emitted":
        return time_range(history, start, end).select("location_id", "location", "total_tip", "time")
    if measure != "disjoint":
        raise ValueError(f"measure must be one of {MEASURES}")
    finals = window_final_totals(history).where(
        F.col("window_end") == F.date_trunc("hour", F.col("window_end"))
    )
    finals = finals.withColumn("time", F.col("window_end") - F.expr("INTERVAL 1 HOUR"))
    return time_range(finals, start, end).select("location_id", "location", "total_tip", "time")


def history_document(history: DataFrame) -> DataFrame:
    """Each stored row as the four-field, all-string document the store receives."""
    rendered = history.select(
        "seq",
        F.unix_millis("time").cast("string").alias("time_ms"),
        F.col("location_id").cast("string").alias("location_id"),
        F.col("location"),
        double_text(F.col("total_tip")).alias("total_tip"),
    )
    return rendered.withColumn(
        "document",
        F.to_json(
            F.struct(
                F.col("time_ms").alias("time"),
                "location_id",
                "location",
                "total_tip",
            ),
            {"ignoreNullFields": "false"},
        ),
    )


def tip_by_location(history: DataFrame, start=None, end=None, measure: str = "emitted") -> DataFrame:
    """``location, total_tip, documents``: totals in range summed per location text."""
    rows = measured_rows(history, start, end, measure).where(F.col("location").isNotNull())
    return rows.groupBy("location").agg(
        F.sum("total_tip").alias("total_tip"), F.count(F.lit(1)).alias("documents")
    )


def tip_by_geohash(
    history: DataFrame, start=None, end=None, precision: int = 5, measure: str = "emitted"
) -> DataFrame:
    """``cell, total_tip, documents``: the location sums bucketed by geohash cell.

    Rows are first summed per location text (a partial aggregate; there are
    only as many locations as zones), then each location is hashed once and
    the small table is summed per cell.
    """
    per_location = tip_by_location(history, start, end, measure)
    lat, lon = location_lat_lon(F.col("location"))
    located = per_location.select(lat.alias("lat"), lon.alias("lon"), "total_tip", "documents")
    cells = located.select(geohash("lat", "lon", precision).alias("cell"), "total_tip", "documents")
    summed = cells.groupBy("cell").agg(
        F.sum("total_tip").alias("total_tip"), F.sum("documents").cast("long").alias("documents")
    )
    # Locations that do not read as coordinates fall in the null cell. The
    # condition also names an aggregate (always true: every cell has rows),
    # so the optimizer keeps it here instead of pushing it below the sums,
    # where it would parse and hash every stored row.
    return summed.where(F.col("cell").isNotNull() | (F.col("documents") < 0))


def period_start(kind: str, time_col: str = "time"):
    """First day of the UTC day, Monday week or month containing ``time_col``."""
    if kind not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}")
    return F.to_date(F.date_trunc(kind, F.col(time_col)))


def tip_by_period(history: DataFrame, start=None, end=None, measure: str = "emitted") -> DataFrame:
    """``period, period_start, location_id, total_tip, documents`` for days, weeks and months.

    Each row is expanded into its three periods in the scan stage, so one
    partial aggregate and one shuffle serve all three kinds.
    """
    rows = measured_rows(history, start, end, measure)
    kinds = F.array(
        *[F.struct(F.lit(k).alias("period"), period_start(k).alias("period_start")) for k in PERIODS]
    )
    expanded = rows.select(F.explode(kinds).alias("p"), "location_id", "total_tip").select(
        "p.period", "p.period_start", "location_id", "total_tip"
    )
    return expanded.groupBy("period", "period_start", "location_id").agg(
        F.sum("total_tip").alias("total_tip"), F.count(F.lit(1)).alias("documents")
    )


def window_final_totals(history: DataFrame) -> DataFrame:
    """``location_id, window_end, total_tip, last_seq, updates, location`` per zone and window.

    Repeated documents are merged first on (zone, window, seq), which spreads
    a busy window over many tasks; the second aggregate then keeps the row of
    the highest ``seq`` and counts distinct updates.
    """
    documents = history.groupBy("location_id", "time", "seq").agg(
        F.max(F.struct("total_tip", "location")).alias("d")
    )
    finals = documents.groupBy("location_id", "time").agg(
        F.max(F.struct("seq", "d")).alias("last"), F.count(F.lit(1)).alias("updates")
    )
    return finals.select(
        F.col("location_id").cast("int").alias("location_id"),
        F.col("time").alias("window_end"),
        F.col("last.d.total_tip").alias("total_tip"),
        F.col("last.seq").alias("last_seq"),
        "updates",
        F.col("last.d.location").alias("location"),
    )


def disjoint_tip_by_location(history: DataFrame, start=None, end=None) -> DataFrame:
    """``location, total_tip, windows``: final totals of non-overlapping windows per location.

    Only windows ending on a whole UTC hour are kept, so each on-time tip
    counts once. The range bounds the window start.
    """
    return tip_by_location(history, start, end, "disjoint").withColumnRenamed("documents", "windows")


def top_zones(history: DataFrame, start=None, end=None, n: int = TOP_N) -> DataFrame:
    """``rank, location_id, total_tip``: zones 1-263 with the highest summed stored totals."""
    rows = time_range(history, start, end).where(F.col("location_id").between(ZONE_MIN, ZONE_MAX))
    sums = rows.groupBy("location_id").agg(exact_sum("total_tip").alias("total_tip"))
    return rank_top(sums, n)


def top_zones_by_period(history: DataFrame, period: str = "day", n: int = TOP_N) -> DataFrame:
    """``period_start, rank, location_id, total_tip``: the best zones of every period.

    Sums are per (period, zone); the ranking window then sees at most one row
    per zone in each period.
    """
    rows = history.where(F.col("location_id").between(ZONE_MIN, ZONE_MAX))
    sums = rows.groupBy(period_start(period).alias("period_start"), "location_id").agg(
        exact_sum("total_tip").alias("total_tip")
    )
    order = Window.partitionBy("period_start").orderBy(F.col("total_tip").desc(), F.col("location_id").asc())
    return (
        sums.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select("period_start", F.col("rank").cast("int").alias("rank"), "location_id", "total_tip")
    )


def restamp(history: DataFrame, zone_table: DataFrame) -> DataFrame:
    """Every document once, with its zone's current centre (null for unknown zones)."""
    documents = history.select("seq", "time", "location_id", "total_tip").dropDuplicates(["seq", "time"])
    return enrich(documents, zone_table).select("seq", "time", "location_id", "location", "total_tip")


def leaderboard_replay(
    spark: SparkSession, history: DataFrame, upto=None, n: int = TOP_N
) -> DataFrame:
    """The live leaderboard as it stood after ride ``upto`` (null = all rows)."""
    rows = history if upto is None else history.where(F.col("seq") <= F.lit(upto))
    return leaderboard(spark, latest_per_zone(rows, time_col="time"), n)
