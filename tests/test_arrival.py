"""Messages and tables as clusters deliver them: files out of order, tables as folders."""

from __future__ import annotations

import os

import pytest
from conftest import folder
from pyspark.sql import functions as F
from ridepulse.operators.latest import store_totals
from ridepulse.operators.zones import usable_zone_id
from ridepulse.plans import streams
from ridepulse.sources import rides, tables
from ridepulse.streaming import live, store
from ridepulse.streaming.ingest import IngestJob
from test_trace import trace


@pytest.mark.parametrize("kind", ["ingest", "live"])
def test_files_in_the_wrong_order_lose_and_repeat_nothing(spark, scratch_dir, kind):
    messages = tables.ride_messages(spark, folder("sf0.001")).dropDuplicates(["seq"]).cache()
    middle = messages.agg(F.expr("percentile(seq, 0.5)")).first()[0]
    late, early = messages.where(F.col("seq") > middle), messages.where(F.col("seq") <= middle)
    outputs = live.LiveOutputs(scratch_dir)
    job = IngestJob(spark, scratch_dir) if kind == "ingest" else live.LiveTipJob(spark, outputs, keep_rides=True)
    for batch_id, batch in enumerate([late, early, early.limit(50).union(late.limit(50))]):
        job.process(batch, batch_id)
    stored = [store.read_all(spark, table).select("seq") for table in (outputs.rides, outputs.quarantine)]
    assert sorted(r.seq for r in stored[0].union(stored[1]).collect()) == sorted(r.seq for r in messages.select("seq").collect())


def test_a_ride_behind_the_others_adds_to_the_open_windows(spark, scratch_dir):
    outputs = live.LiveOutputs(scratch_dir)
    job = live.LiveTipJob(spark, outputs, "rides", window_updates=True)
    for batch_id, seqs in enumerate([{2}, {1}, {1, 2}]):
        job.process(trace(spark, seqs), batch_id)
    assert [r.total_tip for r in live.read_latest(spark, outputs).collect()] == [5.0]
    assert [r.total_tip for r in live.read_window_totals(spark, outputs).collect()] == [5.0, 5.0]


def test_a_table_stored_as_a_folder_is_streamed(spark, scratch_dir):
    messages = tables.ride_messages(spark, folder("sf0.001"))
    messages.repartition(3).write.parquet(f"{scratch_dir}/ride_messages.parquet")
    assert streams.ride_stream_source(spark, scratch_dir).count() == streams.ride_stream_source(spark, folder("sf0.001")).count() > 0


def test_keys_and_ids_with_white_space(spark):
    keys = spark.createDataFrame([("L12\n", '{"total_tip": "1"}'), ("L13", '{"location_id": "13", "total_tip": "2"}')], "key string, value string")
    assert [r.location_id for r in store_totals(keys).collect()] == [13]
    ids = spark.createDataFrame([("\t57 \n",)], "id string")
    assert ids.select(usable_zone_id(F.col("id"))).first()[0] == 57


def test_csv_files_of_the_same_name_in_two_folders(spark, scratch_dir):
    trips = tables.trips(spark, folder("sf0.001")).drop("seq").limit(20).toPandas()
    for name in ("a", "b"):
        target = f"{scratch_dir}/{name}"
        os.makedirs(target)
        trips.to_csv(f"{target}/part-0.csv", index=False)
    read = rides.read_ride_csv(spark, f"{scratch_dir}/*")
    assert sorted(r.line for r in read.select("line").collect()) == list(range(1, 41))
