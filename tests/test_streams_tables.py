"""The streaming jobs over a table equal the table reports."""

from __future__ import annotations

from conftest import folder
from oracle import assert_same_rows, spark_rows
from pyspark.sql import Window
from pyspark.sql import functions as F

from ridepulse.operators import changelog, decode, history, latest, windows, zones
from ridepulse.plans import catalog, streams
from ridepulse.sources import tables

SMALL = "sf0.001"


def _changelog(spark):
    return changelog.running_tip_totals(tables.trips(spark, folder(SMALL)))


def test_running_totals(spark):
    assert_same_rows(spark_rows(streams.stream_running_totals(spark, folder(SMALL))), spark_rows(_changelog(spark)))


def test_window_totals_closed_windows_and_hours(spark):
    rows = _changelog(spark)
    last = Window.partitionBy("location_id", "window_end").orderBy(F.col("seq").desc())
    finals = rows.withColumn("r", F.row_number().over(last)).where("r = 1").select("location_id", "window_end", "total_tip")
    assert_same_rows(spark_rows(streams.stream_tip_totals(spark, folder(SMALL))), spark_rows(finals))
    wm = tables.trips(spark, folder(SMALL)).agg(F.max("tpep_dropoff_datetime")).first()[0]
    closed = finals.where(F.col("window_end") <= F.lit(wm) - F.expr("INTERVAL 10 SECONDS"))
    assert_same_rows(spark_rows(streams.closed_window_tip_totals(spark, folder(SMALL))), spark_rows(closed))
    hours = windows.best_per_hour(closed).where(
        F.col("hour_start") + F.expr("INTERVAL 1 HOUR") <= F.lit(wm) - F.expr("INTERVAL 10 SECONDS")
    )
    assert_same_rows(spark_rows(streams.stream_hourly_best_zone(spark, folder(SMALL))), spark_rows(hours))


def test_leaderboard(spark):
    assert_same_rows(spark_rows(streams.stream_top_zones(spark, folder(SMALL))), spark_rows(catalog.top_zones(spark, folder(SMALL))))


def test_live_job_over_messages(spark):
    messages = tables.ride_messages(spark, folder(SMALL))
    rides = decode.valid_rides(decode.decode_messages(decode.one_per_seq(messages)))
    rows = changelog.running_tip_totals(rides)
    zone_table = zones.zone_table(tables.zone_geojson(spark, folder(SMALL)))
    want = zones.enrich(rows, zone_table).select("seq", "location_id", F.col("window_end").alias("time"), "location", "total_tip")
    assert_same_rows(spark_rows(streams.live_zone_tips(spark, folder(SMALL))), spark_rows(want))
    view = latest.latest_per_zone(rows).select(
        F.concat(F.lit("L"), F.col("location_id").cast("string")).alias("key"), "location_id", "total_tip", "window_end"
    )
    assert_same_rows(spark_rows(streams.live_latest_view(spark, folder(SMALL))), spark_rows(view))


def test_spike_alerts(spark):
    threshold = 10.0
    rows = _changelog(spark).where(F.col("total_tip") >= threshold)
    first = Window.partitionBy("location_id", "window_end").orderBy("seq")
    hits = rows.withColumn("r", F.row_number().over(first)).where("r = 1").drop("r")
    finals = history.window_final_totals(tables.tip_history(spark, folder(SMALL)))
    past = (
        hits.alias("h").join(finals.alias("f"), "location_id")
        .where(F.col("f.window_end") < F.col("h.window_end"))
        .groupBy("location_id", F.col("h.window_end").alias("window_end"))
        .agg(F.count(F.lit(1)).alias("windows"), F.avg("f.total_tip").alias("avg_total"), F.max("f.total_tip").alias("max_total"))
    )
    want = hits.join(past, ["location_id", "window_end"], "left").select(
        "seq", "location_id", "window_end", "total_tip",
        F.coalesce("windows", F.lit(0)).cast("long").alias("windows"), "avg_total", "max_total",
    )
    got = streams.stream_tip_spike_alerts(spark, folder(SMALL), threshold=threshold)
    assert_same_rows(spark_rows(got), spark_rows(want))
