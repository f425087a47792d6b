"""History reports that SQL cannot state exactly: documents, ranges, cells, quantiles."""

from __future__ import annotations

import datetime as dt
import json

from conftest import folder
from pyspark.sql import functions as F
from test_geo import brute_geohash

from ridepulse.functions.text import jvm_style_text
from ridepulse.operators import history, insights
from ridepulse.plans import catalog
from ridepulse.sources import tables

UTC = dt.timezone.utc


def _epoch_ms(ts):
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=UTC)
    return int(round(ts.timestamp() * 1000))


def test_documents_parse_back(spark):
    rows = catalog.history_document(spark, folder("odd")).collect()
    stored = tables.tip_history(spark, folder("odd")).count()
    assert len(rows) == stored
    for r in rows[:5000]:
        doc = json.loads(r.document)
        assert set(doc) == {"time", "location_id", "location", "total_tip"}
        assert doc["time"] == r.time_ms and doc["location_id"] == r.location_id
        assert doc["location"] == r.location and doc["total_tip"] == r.total_tip
        assert float(r.total_tip) == float(r.total_tip)


def test_document_values(spark):
    hist = spark.createDataFrame(
        [(1, dt.datetime(2019, 1, 1, 1, 30), 10, "40.75,-73.75", 6.0), (2, dt.datetime(2019, 1, 1, 1, 0), 264, None, 1e-13)],
        "seq long, time timestamp, location_id int, location string, total_tip double",
    )
    got = {r.seq: r for r in history.history_document(hist).collect()}
    assert json.loads(got[1].document) == {"time": "1546306200000", "location_id": "10", "location": "40.75,-73.75", "total_tip": "6.0"}
    assert json.loads(got[2].document) == {"time": "1546304400000", "location_id": "264", "location": None, "total_tip": "1.0E-13"}
    assert got[2].total_tip == jvm_style_text(1e-13)


def test_time_ranges(spark):
    hist = tables.tip_history(spark, folder("sf0.01"))
    start, end = dt.datetime(2025, 3, 10, tzinfo=UTC), dt.datetime(2025, 3, 12, tzinfo=UTC)
    got = history.time_range(hist, start, end).count()
    want = hist.where((F.col("time") >= F.lit(start)) & (F.col("time") < F.lit(end))).count()
    assert got == want > 0
    trailing = history.time_range(hist, as_of=end, length="1 day").count()
    want = hist.where((F.col("time") >= F.lit(end - dt.timedelta(days=1))) & (F.col("time") < F.lit(end))).count()
    assert trailing == want
    assert history.time_range(hist, None, start).count() + history.time_range(hist, start, None).count() == hist.count()


def test_geohash_report_matches_brute(spark):
    hist = tables.tip_history(spark, folder("sf0.01"))
    got = {r.cell: (r.total_tip, r.documents) for r in history.tip_by_geohash(hist, precision=5).collect()}
    want = {}
    for r in hist.where(F.col("location").isNotNull()).select("location", "total_tip").collect():
        parts = r.location.replace("np.float64(", "").replace(")", "").split(",")
        cell = brute_geohash(float(parts[0]), float(parts[1]), 5)
        t, n = want.get(cell, (0.0, 0))
        want[cell] = (t + r.total_tip, n + 1)
    assert set(got) == set(want)
    for cell, (t, n) in want.items():
        assert got[cell][1] == n and abs(got[cell][0] - t) < 1e-6


def _within_rank(values, q, v):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_ride_tip_quantiles_within_rank_error(spark):
    trips = tables.trips(spark, folder("sf0.01"))
    got = {r.location_id: r for r in insights.ride_tip_quantiles(trips).collect()}
    tips = {}
    for r in trips.where(F.col("tpep_dropoff_datetime").isNotNull()).select("PULocationID", "tip_amount").collect():
        tips.setdefault(r.PULocationID or 0, []).append(r.tip_amount if r.tip_amount is not None else 0.0)
    assert set(got) == set(tips)
    for zone, values in tips.items():
        row = got[zone]
        assert row.rides == len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _within_rank(values, q, v), (zone, q, v)


def test_window_total_quantiles_within_rank_error(spark):
    hist = tables.tip_history(spark, folder("sf0.01"))
    got = {r.location_id: r for r in insights.window_total_quantiles(hist).collect()}
    finals = {}
    for r in history.window_final_totals(hist).collect():
        finals.setdefault(r.location_id, []).append(r.total_tip)
    for zone, values in finals.items():
        row = got[zone]
        assert row.windows == len(values)
        for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert _within_rank(values, q, v), (zone, q, v)


def test_spike_model_flags_only_zones_above_their_pattern(spark):
    rows = catalog.tip_spike_model(spark, folder("sf0.01")).collect()
    assert rows
    for r in rows:
        if r.is_spike:
            assert r.windows >= 3 and r.total_tip > r.high_total and r.z_score >= 2.0


def test_leaderboard_replay_after_a_given_ride(spark):
    hist = tables.tip_history(spark, folder("odd"))
    rows = hist.collect()
    seqs = sorted({r.seq for r in rows})
    upto = seqs[len(seqs) // 2]
    latest = {}
    for r in rows:
        if r.seq > upto or not 1 <= r.location_id <= 263:
            continue
        key = (r.seq, -_epoch_ms(r.time))
        if r.location_id not in latest or key > latest[r.location_id][0]:
            latest[r.location_id] = (key, r.total_tip)
    totals = {z: latest[z][1] if z in latest else 0.0 for z in range(1, 264)}
    want = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:7]
    got = history.leaderboard_replay(spark, hist, upto=upto).orderBy("rank").collect()
    assert [(r.location_id, r.total_tip) for r in got] == want
    assert [r["rank"] for r in got] == list(range(1, 8))
