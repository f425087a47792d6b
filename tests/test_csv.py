"""Ride CSV files: columns bound by header name, line numbers across file splits."""

from __future__ import annotations

import os
import random

from ridepulse.schema import RIDE_FIELD_NAMES
from ridepulse.sources.rides import read_ride_csv


def _write_csv(path, order, rows):
    with open(path, "w") as f:
        f.write(",".join(order) + "\n")
        for row in rows:
            f.write(",".join(row[name] for name in order) + "\n")


def _rows(n, seed):
    # Made-up rides for the test, with odd values: spaces, blanks, junk numbers.
    rng = random.Random(seed)
    out = []
    for i in range(n):
        row = {name: str(rng.randint(1, 9)) for name in RIDE_FIELD_NAMES}
        row["tpep_pickup_datetime"] = "2025-03-01 00:00:%02d" % (i % 60)
        row["tpep_dropoff_datetime"] = "2025-03-01 01:%02d:00" % (i % 60)
        row["store_and_fwd_flag"] = rng.choice(["N", "Y", "N ", "", "jsonParseError"])
        row["tip_amount"] = rng.choice(["1.5", "", "abc", "-2.25", str(i)])
        row["congestion_surcharge"] = rng.choice(["2.5", "2.50", " 2.5", "0", ""])
        out.append(row)
    return out


def test_lines_follow_file_then_line_order_across_splits(spark, scratch_dir):
    first = _rows(3000, 1)
    second = _rows(2000, 2)
    order_a = list(RIDE_FIELD_NAMES)
    order_b = list(reversed(RIDE_FIELD_NAMES))
    _write_csv(os.path.join(scratch_dir, "part-a.csv"), order_a, first)
    _write_csv(os.path.join(scratch_dir, "part-b.csv"), order_b, second)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = read_ride_csv(spark, scratch_dir)
        assert df.rdd.getNumPartitions() > 4
        got = {r.line: r for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    expected = first + second
    assert sorted(got) == list(range(1, len(expected) + 1))
    for line, row in enumerate(expected, start=1):
        r = got[line]
        assert r.tip_amount == (float(row["tip_amount"]) if row["tip_amount"] not in ("", "abc") else None)
        assert r.store_and_fwd_flag == (row["store_and_fwd_flag"] or None)
        assert r.congestion_surcharge == (row["congestion_surcharge"] or None)
        assert r.VendorID == int(row["VendorID"])
        assert r.tpep_pickup_datetime.strftime("%Y-%m-%d %H:%M:%S") == row["tpep_pickup_datetime"]


def test_rows_of_a_file_stay_in_their_splits(spark, scratch_dir):
    _write_csv(os.path.join(scratch_dir, "part-a.csv"), list(RIDE_FIELD_NAMES), _rows(100, 3))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As with large files, whose offsets Spark takes for a large table.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = read_ride_csv(spark, scratch_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_files_are_read_once_for_their_lines_and_once_for_the_rides(spark, scratch_dir):
    _write_csv(os.path.join(scratch_dir, "part-a.csv"), list(RIDE_FIELD_NAMES), _rows(10, 4))
    plan = read_ride_csv(spark, scratch_dir)._jdf.queryExecution().sparkPlan()
    leaves = plan.collectLeaves()
    assert [leaves.apply(i).nodeName().strip() for i in range(leaves.size())] == ["Scan csv", "Scan text"]


def test_blank_lines_and_unusual_headers(spark, scratch_dir):
    # Made up for the test: blank lines, quoted names, missing and unknown columns, no header at all.
    files = {
        "a.csv": '\n \r\n" tip_amount ",other,VendorID\n\n1.5,x,2\n\t\n2.5,y\n',
        "b.csv": "1,2,3\n4,5,6\nVendorID,7,8\n",
        "c.csv": "",
        "d.csv": "VendorID\ntip_amount,9\n3",
    }
    for name, text in files.items():
        with open(os.path.join(scratch_dir, name), "w", newline="") as f:
            f.write(text)
    got = read_ride_csv(spark, scratch_dir).orderBy("line").select("line", "VendorID", "tip_amount").collect()
    assert [tuple(r) for r in got] == [(1, 2, 1.5), (2, None, 2.5), (3, None, None), (4, None, None), (5, None, None), (6, 3, None)]
