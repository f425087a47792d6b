"""The stored history as one table, whichever jobs wrote it.

The live job appends to history with every micro-batch. A repair replaces it as
a whole: the new rows are written beside the old ones, and a marker then makes
them the current version. The marker names the last micro-batch they contain, so
what the live job appends later still counts. Until the marker is there, readers
keep the version before.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridepulse.schema import HISTORY_SCHEMA
from ridepulse.streaming import store

# History as stored: the declared document fields plus the partition columns.
HISTORY_TABLE_SCHEMA = T.StructType(
    list(HISTORY_SCHEMA.fields) + [T.StructField("date", T.DateType()), T.StructField("batch", T.LongType())]
)
FIELDS = ["seq", "location_id", "time", "location", "total_tip"]


def _versions(path: str) -> str:
    return f"{path.rstrip('/')}/_versions"


def current_version(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """The newest version that replaced the history, and the last micro-batch in it."""
    names = [name for name in store.file_names(spark, _versions(path)) if name.endswith(".json")]
    for version in sorted((int(name.removesuffix(".json")) for name in names), reverse=True):
        marker = store.read_text(spark, f"{_versions(path)}/{version}.json")
        # A stop while the marker was written leaves it empty.
        if marker:
            return version, json.loads(marker)["through"]
    return None


def last_batch(spark: SparkSession, path: str) -> int:
    """The last micro-batch that the live job writing to ``path`` has finished; -1 if there is none.

    The job's state, which lies beside its history, is written after everything else of a batch.
    """
    newest = store.newest_batch(spark, f"{path.rstrip('/').rsplit('/', 1)[0]}/_state/scalars")
    return -1 if newest is None else newest


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Every current row with ``date`` and ``batch``; ``batch`` is null outside the live job's own."""
    schema = store.declared_schema(spark, path) or HISTORY_TABLE_SCHEMA
    appended = spark.read.schema(schema).parquet(path)
    by_date = any(name.startswith("date=") for name in store.file_names(spark, path))
    columns = [*FIELDS, F.col("date") if by_date else F.to_date("time").alias("date"), "batch"]
    current = current_version(spark, path)
    if current is None:
        return appended.select(*columns)
    version, through = current
    replaced = spark.read.schema(schema).parquet(store.batch_path(_versions(path), version))
    return replaced.select(*FIELDS, "date", "batch").unionByName(appended.where(F.col("batch") > through).select(*columns))


def read(spark: SparkSession, path: str) -> DataFrame:
    """The history as it stands: ``seq, location_id, time, location, total_tip, date``."""
    return read_stored(spark, path).drop("batch")


def replace(spark: SparkSession, path: str, rows: DataFrame, through: int) -> None:
    """Make ``rows`` the whole history up to micro-batch ``through`` (-1 for none).

    Rows are partitioned by the date of the window end.
    """
    taken = [int(name.split("=")[1]) for name in store.file_names(spark, _versions(path)) if name.startswith("batch=")]
    version = max(taken, default=0) + 1
    dated = rows.select(*FIELDS, F.to_date("time").alias("date")).hint("rebalance", "date")
    store.write_batch(dated, _versions(path), version, partition_by=["date"])
    store.write_text(spark, f"{_versions(path)}/{version}.json", json.dumps({"through": through}))
