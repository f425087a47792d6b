"""Blocked scans in seq order equal a plain ordered scan."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridepulse.operators import ordered
from ridepulse.operators.ordered import Span, prior_max, running_sums, seq_span

rows_strategy = st.lists(
    st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(-50, 50))), min_size=1, max_size=40
)


@settings(max_examples=15, deadline=None)
@given(rows_strategy, st.integers(0, 7), st.integers(-50, 1 << 40))
def test_prior_max_and_running_sum(spark, rows, bits, offset):
    data = [(offset + i * 3, k, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, k int, v long")
    # Few bits make many blocks, which need blocks of blocks at 3 bits a level.
    ordered.BLOCK_BITS, span = 3, seq_span(df)._replace(bits=bits)
    got_max = {r.seq: r.pm for r in prior_max(df, "v", "pm", span).collect()}
    got_sum = {r.seq: r.rs for r in running_sums(df.fillna(0, ["v"]), ["k"], {"rs": "v"}, span).collect()}
    best = None
    sums = {}
    for seq, k, v in data:
        assert got_max[seq] == best
        if v is not None:
            best = v if best is None else max(best, v)
        sums[k] = sums.get(k, 0) + (v or 0)
        assert got_sum[seq] == sums[k]


def test_blocks_hold_as_many_rows_in_any_table(spark):
    for rows, apart in ((300_000, 1), (1_200_000, 1), (300_000, 100)):
        df = spark.range(rows).selectExpr(f"if(id = 0, 1000000000000000, id * {apart}) as seq")
        blocks = df.groupBy(F.shiftright("seq", seq_span(df).bits)).count()
        assert 16_000 < blocks.agg(F.max("count")).first()[0] <= 65_536
        far = Span(0, 10**15, 15)
        assert prior_max(df.limit(1000), "seq", "m", far).where("m is null").count() == 1


def test_rows_are_sorted_once_for_a_running_sum(spark):
    df = spark.range(1000).selectExpr("id as seq", "id % 3 as k", "id as v")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = running_sums(df, ["k"], {"rs": "v"}, Span(0, 999, 8))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    ordered_rows = [line for line in plan.splitlines() if "Sort [" in line and "seq_block" in line]
    # One sort of the rows, one of the blocks for their own scan, and one of those for the join.
    assert len(ordered_rows) == 3


def test_more_rows_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ordered, "TASK_ROWS", 500)
    df = spark.range(20_000).selectExpr("id as seq", "id % 50 as k", "1L as v")
    summed = running_sums(df, ["k"], {"rs": "v"}, seq_span(df)._replace(bits=10))
    assert summed.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 2000
    assert summed.where("rs != seq div 50 + 1").count() == 0
