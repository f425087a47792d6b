"""Reports read what a live run over several micro-batches wrote."""

from __future__ import annotations

import math

from conftest import folder
from oracle import assert_same_rows, spark_rows
from pyspark.sql import Window
from pyspark.sql import functions as F

from ridepulse.__main__ import main
from ridepulse.operators import changelog, decode, history, insights, latest, windows, zones
from ridepulse.plans import catalog, jobs
from ridepulse.sources import tables
from ridepulse.streaming import live, store

SMALL = "sf0.001"


def test_leaderboard_map_and_feeds_of_a_live_run(spark, scratch_dir):
    messages = tables.ride_messages(spark, folder(SMALL)).dropDuplicates(["seq"]).cache()
    middle = messages.agg(F.expr("percentile(seq, 0.5)")).first()[0]
    for part in (F.col("seq") <= middle, F.col("seq") > middle):
        messages.where(part).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/messages")
    out = f"{scratch_dir}/live"
    zone_path = tables.table_path(folder(SMALL), "zone_geojson")
    main(["live", f"{scratch_dir}/messages", zone_path, out, f"{scratch_dir}/checkpoint", "--available-now",
          "--batch-limit", "1", "--feeds", "--alert-at", "10"])
    outputs = live.LiveOutputs(out)

    rides = decode.valid_rides(decode.decode_messages(messages))
    rows = changelog.running_tip_totals(rides).cache()
    board = latest.leaderboard(spark, latest.latest_per_zone(rows), 5)
    main(["leaderboard", out, f"{scratch_dir}/board", "--n", "5"])
    assert_same_rows(spark_rows(spark.read.parquet(f"{scratch_dir}/board")), spark_rows(board))

    located = zones.enrich(rows.withColumnRenamed("window_end", "time"), zones.zone_table(tables.zone_geojson(spark, folder(SMALL))))
    start = rows.agg(F.date_trunc("day", F.expr("percentile_approx(window_end, 0.5)"))).first()[0]
    main(["map-report", outputs.history, f"{scratch_dir}/map", "--start", f"{start:%Y-%m-%d}"])
    assert_same_rows(spark_rows(spark.read.parquet(f"{scratch_dir}/map")), spark_rows(history.tip_by_location(located, start)))

    by_seq = Window.partitionBy("location_id", "window_end").orderBy("seq")
    first = rows.where("total_tip >= 10").withColumn("r", F.row_number().over(by_seq)).where("r = 1").drop("r")
    alerts = live.read_appended(spark, outputs.alerts).select(first.columns)
    assert_same_rows(spark_rows(alerts), spark_rows(first))
    end = F.lit(rides.agg(F.max("tpep_dropoff_datetime")).first()[0]) - F.expr("INTERVAL 10 SECONDS")
    last = rows.groupBy("location_id", "window_end").agg(F.max_by("total_tip", "seq").alias("total_tip"))
    closed = last.where(F.col("window_end") <= end)
    assert_same_rows(spark_rows(live.read_appended(spark, outputs.closed)), spark_rows(closed))
    hours = windows.best_per_hour(closed).where(F.col("hour_start") + F.expr("INTERVAL 1 HOUR") <= end)
    best = live.read_appended(spark, outputs.hourly_best).select(hours.columns)
    assert_same_rows(spark_rows(best), spark_rows(hours))
    assert live.read_appended(spark, outputs.published).count() == rows.count()


def test_forecast_beats_the_mean_and_ignores_the_forecast_week(spark):
    got = catalog.zone_tip_forecast(spark, folder("sf0.01")).toPandas()
    assert len(got) == 263 * 168 and (got.predicted >= 0).all()
    trips = tables.trips(spark, folder("sf0.01"))
    start = got.hour_start.min().value // 3_600_000_000_000
    from ridepulse.operators import forecast

    past = forecast.hourly_tips(trips, start - 3 * forecast.WEEK, start)
    size = F.log1p(F.greatest("total_tip", F.lit(0.0)))
    means = {r.location_id: r.m for r in past.groupBy("location_id").agg(F.avg(size).alias("m")).collect()}
    actual = got.actual.clip(lower=0).map(math.log1p)
    error = ((actual - got.predicted.map(math.log1p)) ** 2).sum()
    assert error < ((actual - got.location_id.map(means)) ** 2).sum()


def test_nearby_zones_equal_all_pairs(spark):
    current = latest.store_totals(tables.latest_kv(spark, folder("sf0.01")))
    centres = zones.zone_table(tables.zone_geojson(spark, folder("sf0.01"))).where("location_id between 1 and 263")
    totals = {r.location_id: r.total_tip for r in current.collect()}
    places = {r.location_id: (math.radians(r.lat), math.radians(r.lon)) for r in centres.collect()}
    want = set()
    for origin, (lat, lon) in places.items():
        near = []
        for zone in places.keys() & totals.keys():
            lat2, lon2 = places[zone]
            chord = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
            away = 2 * 6371 * math.asin(math.sqrt(chord))
            if away <= 5:
                near.append((-totals[zone], away, zone))
        want |= {(origin, rank, zone) for rank, (_, _, zone) in enumerate(sorted(near)[:3], 1)}
    got = insights.nearby_best_zones(current, centres).collect()
    assert {(r.origin_id, r.rank, r.location_id) for r in got} == want and want


def test_latest_view_is_made_from_one_row_for_each_window(spark, scratch_dir, monkeypatch):
    rides = spark.range(1, 41).selectExpr(
        "id AS seq", "7 AS PULocationID", "1.0D AS tip_amount", "timestamp'2024-01-01 10:05:00' AS tpep_dropoff_datetime"
    )
    taken = []
    per_zone = latest.latest_per_zone
    monkeypatch.setattr(latest, "latest_per_zone", lambda rows: taken.append(rows.count()) or per_zone(rows))
    outputs = live.LiveOutputs(f"{scratch_dir}/live")
    live.LiveTipJob(spark, outputs, "rides").process(rides, 0)
    assert taken == [2]
    assert [(r.location_id, r.total_tip, r.seq) for r in live.read_latest(spark, outputs).collect()] == [(7, 40.0, 40)]


def test_open_windows_are_kept_from_stored_totals(spark, scratch_dir, monkeypatch):
    rides = spark.range(1, 41).selectExpr(
        "id AS seq", "7 AS PULocationID", "1.0D AS tip_amount", "timestamp'2024-01-01 10:05:00' AS tpep_dropoff_datetime"
    )
    sources = []
    write = store.write_batch

    def written(df, table, batch_id):
        if table.endswith("_state/open"):
            leaves = df._jdf.queryExecution().withCachedData().collectLeaves()
            sources.extend(leaves.apply(i).nodeName() for i in range(leaves.size()))
        write(df, table, batch_id)

    monkeypatch.setattr(store, "write_batch", written)
    job = live.LiveTipJob(spark, live.LiveOutputs(f"{scratch_dir}/live"), "rides")
    job.process(rides, 0)
    # The batch's totals, the windows open before, and the totals again, to leave out what changed.
    assert [source for source in sources if source == "InMemoryRelation"] == ["InMemoryRelation"] * 2
    assert len(sources) == 3


def test_results_are_stored_before_outputs_share_them(spark, scratch_dir, monkeypatch):
    rides = spark.range(1, 41).selectExpr(
        "id AS seq", "7 AS PULocationID", "1.0D AS tip_amount", "timestamp'2024-01-01 10:05:00' AS tpep_dropoff_datetime"
    )
    steps = []
    write = store.write_batch

    class Pool(live.ThreadPoolExecutor):
        def submit(self, job, *args):
            steps.append(f"{job.__name__} started")
            return super().submit(job, *args)

    def written(df, table, batch_id):
        write(df, table, batch_id)
        steps.append(f"{table.rsplit('/', 1)[1]} written")

    monkeypatch.setattr(live, "ThreadPoolExecutor", Pool)
    monkeypatch.setattr(store, "write_batch", written)
    live.LiveTipJob(spark, live.LiveOutputs(f"{scratch_dir}/live"), "rides").process(rides, 0)
    # The history is the output written by "parquet".
    assert steps.index("latest written") < steps.index("parquet started")
