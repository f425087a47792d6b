"""Laws the reports obey, and the shape of their physical plans."""

from __future__ import annotations

import datetime as dt
import os

from conftest import folder
from oracle import assert_same_rows, spark_rows
from pyspark.sql import functions as F

from ridepulse.functions.rides import usable_rides
from ridepulse.operators import changelog, history, windows, zones
from ridepulse.operators.ordered import seq_span
from ridepulse.plans import jobs
from ridepulse.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_totals_add_up_to_twice_the_tips(spark):
    trips = tables.trips(spark, folder("odd"))
    tips = usable_rides(trips).agg(F.sum("tip")).first()[0]
    assert windows.sliding_tip_totals(trips).agg(F.sum("total_tip")).first()[0] == __import__("pytest").approx(2 * tips)
    assert windows.short_window_tip_totals(trips).agg(F.sum("total_tip")).first()[0] == __import__("pytest").approx(3 * tips)
    assert windows.tumbling_tip_totals(trips).agg(F.sum("total_tip")).first()[0] == __import__("pytest").approx(tips)


def test_repartitioning_changes_nothing(spark):
    trips = tables.trips(spark, folder("sf0.01"))
    base = spark_rows(changelog.running_tip_totals(trips))
    shuffled = trips.repartition(13, F.rand(seed=5))
    assert_same_rows(spark_rows(changelog.running_tip_totals(shuffled, span=seq_span(shuffled)._replace(bits=16))), base)


def test_grace_keeps_more_pairs(spark):
    trips = tables.trips(spark, folder("sf0.01"))
    plain = changelog.running_tip_totals(trips).count()
    graced = changelog.late_grace_period(trips).count()
    zero = changelog.late_grace_period(trips, grace="0 seconds").count()
    assert zero == plain <= graced


def test_changelog_runs_without_python(spark):
    plan = _plan(changelog.running_tip_totals(tables.trips(spark, folder("sf0.001"))))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_enrichment_broadcasts_the_zone_table(spark):
    zone_table = zones.zone_table(tables.zone_geojson(spark, folder("sf0.001")))
    df = zones.enrich(windows.sliding_tip_totals(tables.trips(spark, folder("sf0.001"))), zone_table)
    assert "BroadcastHashJoin" in _plan(df)


def test_time_range_prunes_day_partitions(spark, scratch_dir):
    where = folder("sf0.001")
    out = os.path.join(scratch_dir, "history")
    jobs.backfill_history(spark, tables.table_path(where, "trips"), tables.table_path(where, "zone_geojson"), out)
    stored = spark.read.parquet(out)
    start = dt.datetime(2025, 3, 10, tzinfo=dt.timezone.utc)
    end = dt.datetime(2025, 3, 11, tzinfo=dt.timezone.utc)
    ranged = history.time_range(stored, start, end)
    plan = _plan(ranged)
    assert "PartitionFilters: [isnotnull(date" in plan
    want = stored.where((F.col("time") >= F.lit(start)) & (F.col("time") < F.lit(end)))
    assert ranged.count() == want.count() > 0


def test_disjoint_measure_counts_each_on_time_tip_once(spark):
    hist = tables.tip_history(spark, folder("sf0.01"))
    by_location = history.tip_by_location(hist, measure="disjoint").agg(F.sum("total_tip")).first()[0]
    by_period = history.tip_by_period(hist, measure="disjoint").where(F.col("period") == "day").agg(F.sum("total_tip")).first()[0]
    finals = history.window_final_totals(hist).where(
        (F.col("window_end") == F.date_trunc("hour", "window_end"))
    )
    assert by_period == __import__("pytest").approx(finals.agg(F.sum("total_tip")).first()[0])
    assert by_location == __import__("pytest").approx(
        finals.where(F.col("location").isNotNull()).agg(F.sum("total_tip")).first()[0]
    )


def test_windows_equal_those_of_spark(spark):
    rides = spark.sql(
        "SELECT timestamp_micros(id * 977777777777 - 40000000000000000) AS event_time FROM range(9000)"
        " UNION ALL SELECT null UNION ALL SELECT timestamp'2025-03-01 01:00:00' UNION ALL SELECT timestamp'2025-03-01 01:00:00'"
    )
    for size, slide in (("1 hour", "30 minutes"), ("15 minutes", "5 minutes"), ("1 hour", "1 hour"), ("50 minutes", "20 minutes")):
        want = rides.select("event_time", F.window("event_time", size, slide).alias("w")).select("event_time", "w.start", "w.end")
        got = windows.assign_windows(rides, size, slide)
        assert got.count() == want.count() and not got.exceptAll(want).count()
