"""Spark-held streaming state on the nine-ride trace, one ride per micro-batch."""

from __future__ import annotations

import os

from test_trace import EXPECTED, _hm, _write_one_file_per_ride

from ridepulse.schema import RIDE_SCHEMA
from ridepulse.streaming import native


def _run(spark, scratch_dir, frame_fn, mode):
    """Add one ride file at a time and let the query catch up after each.

    Spark advances the watermark in a batch of its own after the data batch,
    so each ride is judged against the watermark of all earlier rides.
    """
    staging = os.path.join(scratch_dir, "staging")
    source_dir = os.path.join(scratch_dir, "rides")
    os.makedirs(source_dir)
    _write_one_file_per_ride(spark, staging)
    stream = spark.readStream.schema(RIDE_SCHEMA).option("recursiveFileLookup", "true").parquet(source_dir)
    batches = []
    query = (
        frame_fn(stream)
        .writeStream.outputMode(mode)
        .foreachBatch(lambda df, batch_id: batches.append((batch_id, df.collect())))
        .option("checkpointLocation", os.path.join(scratch_dir, "ckpt"))
        .start()
    )
    try:
        for name in sorted(os.listdir(staging)):
            os.rename(os.path.join(staging, name), os.path.join(source_dir, name))
            query.processAllAvailable()
    finally:
        query.stop()
    return batches


def test_update_mode_totals(spark, scratch_dir):
    batches = _run(spark, scratch_dir, native.window_totals_stream, "update")
    final = {}
    for _, rows in sorted(batches, key=lambda b: b[0]):
        for r in rows:
            final[(r.location_id, _hm(r.window_end))] = r.total_tip
    assert final[(10, "01:00")] == 6.0  # ride 7 missed this window
    assert final[(10, "01:30")] == 6.0  # and counted in this one
    assert final[(20, "00:30")] == 6.0 and final[(20, "01:00")] == 6.0  # ride 8 missed both
    assert final[(264, "02:00")] == 7.0


def test_append_mode_emits_closed_windows_once(spark, scratch_dir):
    batches = _run(spark, scratch_dir, native.window_totals_stream, "append")
    rows = [(r.location_id, _hm(r.window_end), r.total_tip) for _, b in batches for r in b]
    assert len(rows) == len(set((a, b) for a, b, _ in rows))
    assert set(rows) <= {(10, "00:30", 5.0), (10, "01:00", 6.0), (20, "00:30", 6.0), (20, "01:00", 6.0)}
    assert (10, "00:30", 5.0) in rows


def test_running_totals_with_group_state(spark, scratch_dir):
    batches = _run(spark, scratch_dir, native.running_totals_stream, "append")
    rows = sorted((r.seq, _hm(r.window_end), r.total_tip) for _, b in batches for r in b)
    assert rows == sorted(EXPECTED)


def test_hourly_best_in_append_mode(spark, scratch_dir):
    batches = _run(spark, scratch_dir, native.hourly_best_stream, "append")
    rows = [(_hm(r.hour_start), r.location_id, _hm(r.window_end), r.total_tip) for _, b in batches for r in b]
    # The final watermark (01:04:50) closes only the hour from 00:00; its
    # windows tie at 6.0 and the lower zone wins.
    assert rows == [("00:00", 10, "01:00", 6.0)]
