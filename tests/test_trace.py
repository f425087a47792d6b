"""The nine-ride trace: running totals, late rides, the latest view and the leaderboard.

All rides are on 2019-01-01 with 1 h windows sliding by 30 min and a 10 s
watermark delay. Rides 5 (out of order within the delay), 7 (late for one
window) and 8 (late for both) exercise the late filter; zone 264 has no
centre.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ridepulse.operators import changelog, history, latest, windows
from ridepulse.operators.ordered import Span
from ridepulse.schema import RIDE_SCHEMA
from ridepulse.streaming import live

UTC = dt.timezone.utc
DAY = dt.datetime(2019, 1, 1, tzinfo=UTC)

# seq, zone, drop-off (h, m, s), tip
TRACE = [
    (1, 10, (0, 5, 0), 2.0),
    (2, 10, (0, 20, 0), 3.0),
    (3, 20, (0, 25, 0), 4.0),
    (4, 10, (0, 30, 0), 1.0),
    (5, 20, (0, 29, 55), 2.0),
    (6, 30, (1, 0, 20), 6.0),
    (7, 10, (0, 45, 0), 5.0),
    (8, 20, (0, 10, 0), 9.0),
    (9, 264, (1, 5, 0), 7.0),
]

# (seq, window end "HH:MM", running total), in write order.
EXPECTED = [
    (1, "01:00", 2.0), (1, "00:30", 2.0),
    (2, "01:00", 5.0), (2, "00:30", 5.0),
    (3, "01:00", 4.0), (3, "00:30", 4.0),
    (4, "01:30", 1.0), (4, "01:00", 6.0),
    (5, "01:00", 6.0), (5, "00:30", 6.0),
    (6, "02:00", 6.0), (6, "01:30", 6.0),
    (7, "01:30", 6.0),
    (9, "02:00", 7.0), (9, "01:30", 7.0),
]


def _at(h, m, s=0):
    return DAY + dt.timedelta(hours=h, minutes=m, seconds=s)


def trace_rows(seqs=None):
    rows = []
    for seq, zone, (h, m, s), tip in TRACE:
        if seqs is not None and seq not in seqs:
            continue
        drop = _at(h, m, s)
        rows.append(
            (seq, 1, drop - dt.timedelta(minutes=5), drop, 1, 1.5, zone, 20, 1, "N", 1,
             7.0, 0.5, 0.5, tip, 0.0, 0.3, 10.3, None)
        )
    return rows


def trace(spark, seqs=None):
    return spark.createDataFrame(trace_rows(seqs), RIDE_SCHEMA)


def _hm(ts):
    return ts.astimezone(UTC).strftime("%H:%M") if ts.tzinfo else ts.strftime("%H:%M")


def _rows(df):
    return sorted(
        (r["seq"], _hm(r["window_end"]), r["total_tip"]) for r in df.collect()
    )


def test_running_totals_give_the_fifteen_rows(spark):
    got = _rows(changelog.running_tip_totals(trace(spark)))
    assert got == sorted(EXPECTED)


def test_running_totals_do_not_depend_on_seq_blocks(spark):
    for bits in range(5):
        assert _rows(changelog.running_tip_totals(trace(spark), span=Span(1, 9, bits))) == sorted(EXPECTED)


def test_totals_are_exact(spark):
    tips = {1: 0.1, 2: 0.2, 3: 0.3}
    rides = spark.createDataFrame([(*r[:14], tips[r[0]], *r[15:]) for r in trace_rows({1, 2, 3})], RIDE_SCHEMA)
    rows = _rows(changelog.running_tip_totals(rides))
    assert rows == [(1, "00:30", 0.1), (1, "01:00", 0.1), (2, "00:30", 0.3), (2, "01:00", 0.3), (3, "00:30", 0.3), (3, "01:00", 0.3)]
    # Equal totals: the lower zone wins, and the earlier window.
    best = windows.hourly_best_zone(rides).first()
    assert (best.location_id, _hm(best.window_end), best.total_tip) == (10, "00:30", 0.3)
    large = rides.withColumn("tip_amount", F.lit(1e300))
    assert max(r.total_tip for r in windows.sliding_tip_totals(large).collect()) == 2e300


def test_window_totals_without_late_filter(spark):
    got = {
        (r.location_id, _hm(r.window_end)): r.total_tip
        for r in windows.sliding_tip_totals(trace(spark)).collect()
    }
    assert got == {
        (10, "00:30"): 5.0, (10, "01:00"): 11.0, (10, "01:30"): 6.0,
        (20, "00:30"): 15.0, (20, "01:00"): 15.0,
        (30, "01:30"): 6.0, (30, "02:00"): 6.0,
        (264, "01:30"): 7.0, (264, "02:00"): 7.0,
    }


def test_latest_value_comes_from_the_older_window(spark):
    got = {r.location_id: r.total_tip for r in latest.latest_per_zone(changelog.running_tip_totals(trace(spark))).collect()}
    assert got == {10: 6.0, 20: 6.0, 30: 6.0, 264: 7.0}
    first_four = latest.latest_per_zone(changelog.running_tip_totals(trace(spark, {1, 2, 3, 4})))
    assert {r.location_id: r.total_tip for r in first_four.collect()}[10] == 6.0


def test_leaderboard_ties_padding_and_unknown_zone(spark):
    board = latest.leaderboard(spark, latest.latest_per_zone(changelog.running_tip_totals(trace(spark))), n=4)
    assert [tuple(r) for r in board.orderBy("rank").collect()] == [(1, 10, 6.0), (2, 20, 6.0), (3, 30, 6.0), (4, 1, 0.0)]


def test_history_sums_overstate_and_disjoint_counts_once(spark):
    rows = changelog.running_tip_totals(trace(spark)).select(
        "seq", F.col("window_end").alias("time"), "location_id",
        F.concat(F.lit("loc"), F.col("location_id").cast("string")).alias("location"), "total_tip"
    )
    emitted = {r.location: r.total_tip for r in history.tip_by_location(rows).collect()}
    assert emitted == {"loc10": 27.0, "loc20": 20.0, "loc30": 12.0, "loc264": 14.0}
    disjoint = {r.location: r.total_tip for r in history.disjoint_tip_by_location(rows).collect()}
    assert disjoint == {"loc10": 6.0, "loc20": 6.0, "loc30": 6.0, "loc264": 7.0}


def _write_one_file_per_ride(spark, folder):
    """One Parquet file per ride, with increasing modification times."""
    base = 1_700_000_000
    for i, row in enumerate(trace_rows()):
        out = os.path.join(folder, f"ride-{row[0]:03d}")
        spark.createDataFrame([row], RIDE_SCHEMA).coalesce(1).write.parquet(out)
        for name in os.listdir(out):
            os.utime(os.path.join(out, name), (base + i, base + i))


@pytest.mark.parametrize("per_batch", [1, None])
def test_stream_equals_table(spark, scratch_dir, per_batch):
    source_dir = os.path.join(scratch_dir, "rides")
    _write_one_file_per_ride(spark, source_dir)
    outputs = live.LiveOutputs(os.path.join(scratch_dir, "out"))
    job = live.LiveTipJob(spark, outputs, "rides", window_updates=True, closed_windows=True, leaderboard=True, top_n=4)
    reader = spark.readStream.schema(RIDE_SCHEMA).option("recursiveFileLookup", "true")
    if per_batch:
        reader = reader.option("maxFilesPerTrigger", str(per_batch))
    query = live.start(job, reader.parquet(source_dir), os.path.join(scratch_dir, "ckpt"), trigger={"availableNow": True})
    query.awaitTermination()
    got = live.read_history(spark, outputs).withColumnRenamed("time", "window_end")
    assert _rows(got) == sorted(EXPECTED)
    totals = {(r.location_id, _hm(r.window_end)): r.total_tip for r in live.read_window_totals(spark, outputs).collect()}
    assert totals[(10, "01:00")] == 6.0 and totals[(20, "00:30")] == 6.0 and totals[(10, "01:30")] == 6.0
    view = {r.location_id: r.total_tip for r in live.read_latest(spark, outputs).collect()}
    assert view == {10: 6.0, 20: 6.0, 30: 6.0, 264: 7.0}
    # The final watermark is 01:04:50: windows ending at 00:30 and 01:00 are closed.
    closed = {(r.location_id, _hm(r.window_end)) for r in live.read_appended(spark, outputs.closed).collect()}
    assert closed == {(10, "00:30"), (10, "01:00"), (20, "00:30"), (20, "01:00")}


def test_restart_and_replay_change_nothing(spark, scratch_dir):
    source_dir = os.path.join(scratch_dir, "rides")
    _write_one_file_per_ride(spark, source_dir)
    outputs = live.LiveOutputs(os.path.join(scratch_dir, "out"))
    ckpt = os.path.join(scratch_dir, "ckpt")

    def run(max_batches):
        job = live.LiveTipJob(spark, outputs, "rides")
        reader = spark.readStream.schema(RIDE_SCHEMA).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", "2")
        query = live.start(job, reader.parquet(source_dir), ckpt, trigger={"availableNow": True} if max_batches is None else {"processingTime": "0 seconds"})
        if max_batches is None:
            query.awaitTermination()
        else:
            while query.lastProgress is None or query.lastProgress["batchId"] < max_batches - 1:
                query.awaitTermination(0.5)
            query.stop()
        return job

    run(max_batches=2)
    job = run(max_batches=None)
    assert _rows(live.read_history(spark, outputs).withColumnRenamed("time", "window_end")) == sorted(EXPECTED)
    # Replaying an early batch rewrites the same output.
    batch = trace(spark, {3, 4})
    job.process(batch, 1)
    assert _rows(live.read_history(spark, outputs).withColumnRenamed("time", "window_end")) == sorted(EXPECTED)
