"""Ride and result messages, and the zone table."""

from __future__ import annotations

import json

from conftest import folder
from pyspark.sql import functions as F

from ridepulse.operators import changelog, decode, export, zones
from ridepulse.schema import GEOJSON_SCHEMA, RIDE_FIELD_NAMES
from ridepulse.sources import tables


def test_ride_messages_decode_back_to_the_trips(spark):
    trips = tables.trips(spark, folder("odd"))
    messages = export.ride_messages(trips)
    decoded = decode.decode_messages(messages).drop("value")
    joined = decoded.alias("d").join(trips.alias("t"), "seq")
    assert joined.count() == trips.count()
    numbers = [n for n in RIDE_FIELD_NAMES if n not in ("tpep_pickup_datetime", "tpep_dropoff_datetime", "store_and_fwd_flag", "congestion_surcharge")]
    mismatch = joined.where(
        F.col("d.error").isNull()
        & (
            F.lit(False)
            | F.expr(" OR ".join(f"NOT (d.{n} <=> coalesce(t.{n}, 0))" for n in numbers))
            | ~F.col("d.store_and_fwd_flag").eqNullSafe(F.col("t.store_and_fwd_flag"))
            | ~F.col("d.tpep_pickup_datetime").eqNullSafe(F.col("t.tpep_pickup_datetime"))
        )
    )
    assert mismatch.count() == 0
    errors = {r.error for r in joined.select("d.error").distinct().collect()}
    assert errors <= {None, "missing_event_time"}
    assert joined.where(F.col("d.error").isNotNull() & F.col("t.tpep_dropoff_datetime").isNotNull()).count() == 0


def test_first_rows_by_seq(spark):
    trips = tables.trips(spark, folder("sf0.001"))
    got = [r.seq for r in export.ride_messages(trips, rows=5).orderBy("seq").collect()]
    assert got == [r.seq for r in trips.orderBy("seq").limit(5).collect()]
    first = json.loads(export.ride_messages(trips, rows=1).first().value)
    assert set(first) == set(RIDE_FIELD_NAMES)


def test_result_messages(spark):
    rows = export.result_messages(changelog.running_tip_totals(tables.trips(spark, folder("sf0.001")))).collect()
    for r in rows:
        value = json.loads(r.value)
        assert set(value) == {"location_id", "total_tip"}
        assert r.key == "L" + value["location_id"]
        assert "." in value["total_tip"] or "E" in value["total_tip"]


def _collection(spark, features):
    return spark.createDataFrame([("FeatureCollection", features)], GEOJSON_SCHEMA)


def _feature(zone_id, bbox):
    return ("Feature", (zone_id, "z", "b", bbox), None)


def test_zone_upsert_overwrites_in_order_and_skips_unusable(spark):
    load1 = _collection(spark, [
        _feature("10", [0.0, 0.0, 2.0, 2.0]),
        _feature("10", [-74.0, 40.5, -73.5, 41.0]),
        _feature("20", [-74.0, 40.75, -73.75, 41.0]),
        _feature(" 30", [-74.5, 40.25, -74.0, 40.75]),
        _feature("N/A", [1.0, 1.0, 2.0, 2.0]),
        _feature(None, None),
        _feature("40", [1.0, 2.0]),
        ("Feature", None, None),
    ]).select(F.lit(1).alias("load_id"), "features")
    load2 = _collection(spark, [_feature("20.0", [-74.0, 40.0, -73.0, 41.0])]).select(F.lit(2).alias("load_id"), "features")
    got = {r.location_id: (r.location, r.load_id) for r in zones.zone_table(load1.unionByName(load2)).collect()}
    assert got == {10: ("40.75,-73.75", 1), 20: ("40.5,-73.5", 2), 30: ("40.5,-74.25", 1)}


def test_zone_text_is_shortest(spark):
    for r in zones.zone_table(tables.zone_geojson(spark, folder("sf0.01"))).collect():
        assert r.location == f"{r.lat!r},{r.lon!r}"


def test_enrich_same_rows_broadcast_or_shuffled(spark):
    results = spark.createDataFrame(
        [(1, 10, 1.5), (2, 20, 2.0), (3, 99, 0.5), (4, None, 1.0), (5, 10, 3.0)],
        "seq long, location_id int, total_tip double",
    )
    dim = spark.createDataFrame(
        [(10, "40.7,-73.9"), (20, "40.8,-73.95")], "location_id int, location string"
    )
    small = zones.enrich(results, dim)
    large = zones.enrich(results, dim, broadcast_rows=0)
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
    plan = large._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    expected = {(1, 10, "40.7,-73.9"), (2, 20, "40.8,-73.95"), (3, 99, None), (4, None, None), (5, 10, "40.7,-73.9")}
    for got in (small, large):
        assert {(r.seq, r.location_id, r.location) for r in got.collect()} == expected
