"""One live run feeds history and the latest view; the two agree zone by zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridepulse.operators import latest
from ridepulse.plans import streams
from conftest import folder


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_view_holds_newest_history_row_of_every_zone(spark, scale):
    got = streams.stream_fan_out(spark, folder(scale))
    rows = got.collect()
    assert rows
    assert all(r.agrees for r in rows), [r for r in rows if not r.agrees][:3]
    # Every zone appears once, and the history row counts add up to one run's history.
    assert len({r.location_id for r in rows}) == len(rows)
    history = streams.live_zone_tips(spark, folder(scale))
    assert sum(r.history_rows for r in rows) == history.count()
    newest = latest.latest_per_zone(history.withColumnRenamed("time", "window_end"))
    expected = {(r.location_id, r.seq, r.total_tip) for r in newest.collect()}
    assert {(r.location_id, r.view_seq, r.view_total_tip) for r in rows} == expected


def test_fan_out_schema(spark):
    got = streams.stream_fan_out(spark, folder("sf0.001"))
    assert got.columns == [
        "location_id", "history_rows", "history_seq", "history_window_end", "history_total_tip",
        "view_seq", "view_window_end", "view_total_tip", "agrees",
    ]
    assert got.where(F.col("agrees").isNull()).count() == 0
