"""Each report equals its DuckDB SQL over the same tables."""

from __future__ import annotations

from functools import partial

import pytest
from conftest import folder
from oracle import assert_same_rows, duckdb_rows, spark_rows, sql_files

from ridepulse.plans import catalog, streams

SQL = sql_files()
# Streaming reports run a stream per call; the small scale keeps them quick.
STREAMED = {name for name in SQL if hasattr(streams, name) and not hasattr(catalog, name)}


# What the SQL takes as the threshold of reports that need one.
THRESHOLDS = {"tip_spike_context": 100.0, "stream_tip_spike_alerts": 25.0}


def _report(name):
    report = getattr(catalog, name, None) or getattr(streams, name)
    return partial(report, threshold=THRESHOLDS[name]) if name in THRESHOLDS else report


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, name, scale):
    if name in STREAMED and scale == "odd":
        scale = "sf0.001"
    where = folder(scale)
    got = spark_rows(_report(name)(spark, where))
    want = duckdb_rows(where, SQL[name].read_text())
    assert_same_rows(got, want)
