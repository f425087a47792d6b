"""The command line runs reports and jobs against paths."""

from __future__ import annotations

import os

from conftest import folder

from ridepulse.__main__ import main
from ridepulse.sources import tables


def test_report_and_export(spark, scratch_dir):
    out = os.path.join(scratch_dir, "top")
    main(["report", "top_zones", folder("sf0.001"), out])
    assert spark.read.parquet(out).count() == 7
    messages = os.path.join(scratch_dir, "messages")
    main(["export", tables.table_path(folder("sf0.001"), "trips"), messages, "--rows", "100"])
    got = [r.seq for r in spark.read.parquet(messages).collect()]
    want = [r.seq for r in tables.trips(spark, folder("sf0.001")).orderBy("seq").limit(100).collect()]
    assert got == want
