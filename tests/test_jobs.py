"""Jobs with paths: zone loads, history backfill, message ingestion."""

from __future__ import annotations

import json
import os

from conftest import folder
from pyspark.sql import functions as F

from ridepulse.operators import decode
from ridepulse.plans import jobs
from ridepulse.schema import MESSAGE_SCHEMA
from ridepulse.sources import tables


def _geojson(path, features):
    with open(path, "w") as f:
        json.dump({"type": "FeatureCollection", "features": features}, f, indent=1)


def _feature(zone_id, bbox):
    return {"type": "Feature", "properties": {"locationid": zone_id, "zone": "z", "borough": "b", "bbox": bbox},
            "geometry": {"type": "Polygon", "coordinates": [[[0.0, 0.0], [1.0, 1.0]]]}}


def test_zone_files_upsert_in_versions(spark, scratch_dir):
    first, second = os.path.join(scratch_dir, "in1"), os.path.join(scratch_dir, "in2")
    os.makedirs(first)
    os.makedirs(second)
    _geojson(os.path.join(first, "zones_a.geojson"), [_feature("10", [0.0, 0.0, 2.0, 2.0]), _feature("10", [-74.0, 40.5, -73.5, 41.0]), _feature("20", [-74.0, 40.75, -73.75, 41.0])])
    _geojson(os.path.join(first, "zones_b.geojson"), [_feature("30", [-74.5, 40.25, -74.0, 40.75]), _feature(None, None)])
    table = os.path.join(scratch_dir, "zones")
    got = {r.location_id: (r.location, r.load_id) for r in jobs.load_zones(spark, first, table).collect()}
    assert got == {10: ("40.75,-73.75", 1), 20: ("40.875,-73.875", 1), 30: ("40.5,-74.25", 2)}
    _geojson(os.path.join(second, "zones_c.geojson"), [_feature("20.0", [-74.0, 40.0, -73.0, 41.0])])
    got = {r.location_id: (r.location, r.load_id) for r in jobs.load_zones(spark, second, table).collect()}
    assert got == {10: ("40.75,-73.75", 1), 20: ("40.5,-73.5", 3), 30: ("40.5,-74.25", 2)}
    assert jobs.read_zone_table(spark, table).count() == 3


def test_backfill_rerun_replaces(spark, scratch_dir):
    where = folder("sf0.001")
    out = os.path.join(scratch_dir, "history")
    for _ in range(2):
        jobs.backfill_history(spark, tables.table_path(where, "trips"), tables.table_path(where, "zone_geojson"), out)
    history = jobs.read_history_table(spark, out)
    assert history.count() == history.dropDuplicates(["seq", "time"]).count() > 0
    assert any(name.startswith("date=") for name in os.listdir(out))


def test_ingest_stream_skips_redeliveries_and_resumes(spark, scratch_dir):
    messages = tables.ride_messages(spark, folder("sf0.001")).orderBy("seq").collect()
    source = os.path.join(scratch_dir, "source")
    half = len(messages) // 2
    # The second file repeats a few messages of the first (redeliveries).
    parts = [messages[:half], messages[half - 5:]]
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    for i, part in enumerate(parts):
        spark.createDataFrame([(r.seq, r.value) for r in part], MESSAGE_SCHEMA).coalesce(1).write.parquet(
            os.path.join(source, f"part{i}")
        )
        jobs.ingest_messages(spark, os.path.join(source, "*"), out, ckpt).awaitTermination()
    from ridepulse.streaming.ingest import IngestJob

    job = IngestJob(spark, out)
    decoded = decode.decode_messages(decode.one_per_seq(tables.ride_messages(spark, folder("sf0.001"))))
    assert job.read_rides().count() == decode.valid_rides(decoded).count()
    assert job.read_quarantine().count() == decode.quarantine(decoded).count()
    got = {r.error: r.messages for r in job.read_counts().collect()}
    want = {r.error: r.messages for r in decode.outcome_counts(decoded).collect()}
    assert got == want
    assert job.read_rides().where(F.col("seq").isNull()).count() == 0


def test_live_job_from_paths_resumes_and_matches_the_table(spark, scratch_dir):
    from oracle import assert_same_rows, spark_rows

    from ridepulse.operators import changelog, zones
    from ridepulse.streaming import live

    where = folder("sf0.001")
    messages = tables.ride_messages(spark, where).orderBy("seq").collect()
    zone_files = os.path.join(scratch_dir, "zone-files")
    os.makedirs(zone_files)
    loads = tables.zone_geojson(spark, where).orderBy("load_id").collect()
    for load in loads:
        features = [
            {"type": f.type, "properties": f.properties.asDict() if f.properties else None, "geometry": None}
            for f in load.features
        ]
        _geojson(os.path.join(zone_files, f"load-{load.load_id}.geojson"), features)
    zone_table = os.path.join(scratch_dir, "zones")
    jobs.load_zones(spark, zone_files, zone_table)
    source, out, ckpt = (os.path.join(scratch_dir, p) for p in ("source", "out", "ckpt"))
    half = len(messages) // 2
    for i, part in enumerate([messages[:half], messages[half:]]):
        spark.createDataFrame([(r.seq, r.value) for r in part], MESSAGE_SCHEMA).coalesce(1).write.parquet(
            os.path.join(source, f"part{i}")
        )
        jobs.run_live(spark, os.path.join(source, "*"), zone_table, out, ckpt, available_now=True).awaitTermination()
    got = live.read_history(spark, live.LiveOutputs(out))
    rides = decode.valid_rides(decode.decode_distinct(tables.ride_messages(spark, where)))
    want = zones.enrich(changelog.running_tip_totals(rides), zones.zone_table(tables.zone_geojson(spark, where)))
    want = want.select("seq", "location_id", F.col("window_end").alias("time"), "location", "total_tip")
    assert_same_rows(spark_rows(got), spark_rows(want))
