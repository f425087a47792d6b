"""Batch-keyed folders for streaming sinks and job state.

Every micro-batch writes its outputs under ``<table>/batch=<id>/``, replacing
whatever an earlier attempt at the same batch left there, so a replayed batch
changes nothing. Snapshot tables (the latest view, the job state) are read
from the newest batch folder that finished (has ``_SUCCESS``) before the
batch being written.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridepulse.session import remove_run_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def finished_batches(spark: SparkSession, table: str) -> list[int]:
    """Batch ids with a complete folder under ``table``, ascending."""
    fs, root, jvm = _fs(spark, table)
    if not fs.exists(root):
        return []
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(done):
                ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def batch_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch={int(batch_id)}"


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Replace batch ``batch_id`` of ``table`` with ``df`` (Parquet)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(table, batch_id))


def newest_batch(spark: SparkSession, table: str, before: int | None = None) -> int | None:
    """The newest finished batch of ``table`` below ``before`` (any batch when None).

    A running job asks for the batch just before its own, which is looked up
    directly, so the cost doesn't grow with the number of batches.
    """
    fs, _, jvm = _fs(spark, table)
    if before and fs.exists(jvm.org.apache.hadoop.fs.Path(batch_path(table, before - 1), "_SUCCESS")):
        return before - 1
    return max((b for b in finished_batches(spark, table) if before is None or b < before), default=None)


def read_snapshot(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """The newest finished batch of ``table`` below ``before`` (any batch when None)."""
    newest = newest_batch(spark, table, before)
    return None if newest is None else spark.read.parquet(batch_path(table, newest))


def without_stored(fresh: DataFrame, tables: list[str], max_seq: int | None, before: int) -> DataFrame:
    """Drop the rows of ``fresh`` whose ``seq`` a batch below ``before`` stored in ``tables``.

    Nothing above ``max_seq``, the highest ``seq`` of those batches, is stored
    yet. Files may arrive out of order, so rows up to it are compared with the
    stored ones; the lowest of them bounds how far back the tables are read.
    """
    if max_seq is None:
        return fresh
    behind = fresh.where(F.col("seq") <= max_seq)
    lowest = behind.agg(F.min("seq")).first()[0]
    ahead = fresh.where(F.col("seq") > max_seq)
    if lowest is None:
        return ahead
    for table in tables:
        stored = read_all(fresh.sparkSession, table)
        if stored is not None:
            known = stored.where((F.col("batch") < before) & F.col("seq").between(lowest, max_seq))
            behind = behind.join(known.select("seq"), "seq", "left_anti")
    return ahead.unionByName(behind)


def read_all(spark: SparkSession, table: str) -> DataFrame | None:
    """Every finished batch of ``table``, with a ``batch`` column."""
    ids = finished_batches(spark, table)
    if not ids:
        return None
    return spark.read.option("basePath", table).parquet(*[batch_path(table, b) for b in ids])


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it doesn't exist."""
    fs, path, _ = _fs(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that doesn't exist yet."""
    fs, target, _ = _fs(spark, path)
    out = fs.create(target, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None if there is no such file."""
    fs, source, jvm = _fs(spark, path)
    if not fs.exists(source):
        return None
    stream = fs.open(source)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def declare_schema(spark: SparkSession, table: str, schema: StructType) -> None:
    """Write ``table/_schema.json`` with the table's declared schema, unless it exists.

    Files and folders starting with ``_`` are not data to Spark's readers, so
    the declaration sits beside the data; :func:`declared_schema` reads it back.
    """
    path = f"{table}/_schema.json"
    if read_text(spark, path) is None:
        write_text(spark, path, schema.json())


def declared_schema(spark: SparkSession, table: str) -> StructType | None:
    """The schema written by :func:`declare_schema`, or None."""
    text = read_text(spark, f"{table}/_schema.json")
    return None if text is None else StructType.fromJson(json.loads(text))


class Snapshots:
    """The versions of snapshot tables that one run of a job has written.

    Readers take the newest version. Each new one makes the oldest superfluous,
    but a reader may still be at it, so the last ``kept`` stay. Versions of
    earlier runs are left alone.
    """

    def __init__(self, spark: SparkSession, kept: int) -> None:
        self.spark, self.kept = spark, kept
        self._written: dict[str, list[int]] = {}

    def wrote(self, table: str, batch_id: int) -> None:
        """Note a finished version and remove the one that drops out."""
        versions = self._written.setdefault(table, [])
        if batch_id not in versions:
            versions.append(batch_id)
        while len(versions) > self.kept:
            remove_run_dir(self.spark, batch_path(table, versions.pop(0)))
