"""Jobs that repair stored rides and history, run more than once."""

from __future__ import annotations

import pytest
from conftest import folder
from oracle import assert_same_rows, spark_rows
from pyspark.sql import functions as F

from ridepulse.functions.exact import exact_sum
from ridepulse.functions.rides import usable_rides
from ridepulse.operators import changelog, decode, history, resends, summaries, zones
from ridepulse.plans import catalog, jobs
from ridepulse.sources import tables
from ridepulse.streaming import history_table, live, store

SMALL = "sf0.001"


def _same(got, want):
    assert_same_rows(spark_rows(got.select(*want.columns)), spark_rows(want))


@pytest.mark.parametrize("streamed", [True, False])
def test_recovered_rides_are_added_once(spark, scratch_dir, streamed):
    messages = f"{scratch_dir}/messages"
    tables.ride_messages(spark, folder("odd")).write.parquet(messages)
    jobs.ingest_messages(spark, messages, f"{scratch_dir}/in", f"{scratch_dir}/checkpoint").awaitTermination()
    rides, quarantine = (f"{scratch_dir}/in/{name}" for name in ("rides", "quarantine"))
    if not streamed:
        spark.read.parquet(rides).drop("batch").write.parquet(f"{scratch_dir}/flat")
        rides = f"{scratch_dir}/flat"
    recovered = catalog.quarantine_replay(spark, folder("odd")).cache()
    before = spark.read.parquet(rides).select(recovered.columns)
    before = spark.createDataFrame(before.toArrow())
    assert recovered.count() and before.count()
    for _ in range(2):
        rest = jobs.replay_quarantine(spark, quarantine, rides, f"{scratch_dir}/rest")
        _same(spark.read.parquet(rides), before.unionByName(recovered))
        assert rest.count() == spark.read.parquet(quarantine).count() - recovered.count()
    assert decode.valid_rides(decode.decode_again(rest)).isEmpty()


def test_restamped_history_counts_each_document_once(spark, scratch_dir):
    path, places = f"{scratch_dir}/history", tables.table_path(folder("odd"), "zone_geojson")
    stored = tables.tip_history(spark, folder("odd"))
    stored.write.parquet(path)
    wanted = history.restamp(stored, zones.zone_table(spark.read.parquet(places))).cache()
    for _ in range(2):
        _same(jobs.restamp_history(spark, path, places), wanted)
        _same(jobs.map_report(spark, path), history.tip_by_location(wanted))
    assert wanted.groupBy("location_id").agg(F.count_distinct(F.coalesce("location", F.lit(""))).alias("n")).where("n > 1").isEmpty()
    # A run that stops before its marker is written leaves the history as it was.
    store.write_batch(wanted.limit(5).withColumn("date", F.to_date("time")), f"{path}/_versions", 9, ["date"])
    _same(jobs.read_history_table(spark, path), wanted)


def test_live_job_in_four_batches_with_repairs_between(spark, scratch_dir):
    messages = tables.ride_messages(spark, folder(SMALL)).dropDuplicates(["seq"]).cache()
    limits = messages.agg(F.percentile_approx("seq", [0.0, 0.25, 0.5, 0.75, 1.0])).first()[0]
    places = tables.table_path(folder(SMALL), "zone_geojson")
    out, daily = f"{scratch_dir}/live", f"{scratch_dir}/daily"
    outputs = live.LiveOutputs(out)
    for first in (0, 2):
        for low, high in zip(limits[first : first + 2], limits[first + 1 : first + 3], strict=True):
            part = messages.where(F.col("seq").between(low if low == limits[0] else low + 1, high))
            part.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/messages")
        jobs.run_live(
            spark, f"{scratch_dir}/messages", places, out, f"{scratch_dir}/checkpoint", available_now=True, max_per_trigger=1,
            grace="10 minutes", keep_late=True, hourly_best=True, kept_versions=1,
        ).awaitTermination()
        jobs.summarise_history(spark, outputs.history, daily)
        if first == 0:
            jobs.restamp_history(spark, outputs.history, places)
            jobs.summarise_history(spark, outputs.history, daily)

    pairs = changelog.judged_pairs(usable_rides(decode.valid_rides(decode.decode_messages(messages))), grace="10 minutes").cache()
    rows = changelog.totals_of_pairs(pairs.where("not late"), changelog.seq_span(pairs)).cache()
    wanted = zones.enrich(rows.withColumnRenamed("window_end", "time"), zones.zone_table(spark.read.parquet(places)))
    stored = live.read_history(spark, outputs)
    assert history_table.current_version(spark, outputs.history) == (1, 1)
    _same(stored, wanted.select("seq", "location_id", "time", "location", "total_tip"))

    # Each of the two runs leaves one version of a snapshot.
    for table in (outputs.latest, f"{outputs.state}/open", f"{outputs.state}/pending_closed"):
        assert store.finished_batches(spark, table) == [1, 3]
    hours = live.read_appended(spark, outputs.hourly_best)
    assert hours.count() == hours.select("hour_start").distinct().count() > 0

    _same(summaries.tip_patterns(jobs.read_summaries(spark, daily)), summaries.tip_patterns(summaries.daily_summaries(stored)))
    days = [row[0] for row in stored.select(F.to_date("time")).distinct().orderBy(F.to_date("time")).collect()]
    start, end = days[len(days) // 3], days[-2]
    _same(jobs.map_report(spark, outputs.history, start, end, daily), jobs.map_report(spark, outputs.history, start, end))

    every = pairs.groupBy("location_id", "window_end").agg(F.sum(F.col("late").cast("long")).alias("late_rides"), exact_sum("tip").alias("corrected_total"))
    newest = rows.groupBy("location_id", "window_end").agg(F.max_by("total_tip", "seq").alias("live_total"))
    corrected = every.where("late_rides > 0").join(newest, ["location_id", "window_end"], "left")
    assert corrected.count()
    for _ in range(2):
        _same(jobs.correct_late_tips(spark, out, f"{scratch_dir}/corrected"), corrected)


@pytest.mark.parametrize("scale", [SMALL, "odd"])
def test_resent_rides_are_removed(spark, scratch_dir, scale):
    path = tables.table_path(folder(scale), "trips")
    trips = spark.read.parquet(path)
    clean = jobs.remove_resends(spark, path, f"{scratch_dir}/clean", f"{scratch_dir}/removed")
    fields = [name for name in trips.columns if name != "seq"]
    first: dict = {}
    for row in sorted(trips.collect(), key=lambda r: r.seq):
        first.setdefault(tuple(row[name] for name in fields), []).append(row.seq)
    assert {r.seq: r.resends for r in clean.collect()} == {seqs[0]: len(seqs) - 1 for seqs in first.values()}
    removed = {r.seq: r.kept_seq for r in spark.read.parquet(f"{scratch_dir}/removed").collect()}
    assert removed == {seq: seqs[0] for seqs in first.values() for seq in seqs[1:]} and removed
    assert resends.distinct_rides(clean).where("resends > 0").isEmpty()
