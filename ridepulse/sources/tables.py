"""Reading the stored tables the tip jobs work on.

Every table is one Parquet dataset named after the table inside a folder.
Column pruning and filters reach the Parquet scan, so a job that needs two
columns of ``trips`` reads only those two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridepulse.session import ensure_utc


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; instants are read as UTC."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(folder, name))


def trips(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rides: ``seq`` plus the 18 ride fields."""
    return read_table(spark, folder, "trips")


def ride_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Ride messages as delivered: ``seq, value``."""
    return read_table(spark, folder, "ride_messages")


def tip_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stored results of the live job: ``seq, time, location_id, location, total_tip``."""
    return read_table(spark, folder, "tip_history")


def zone_geojson(spark: SparkSession, folder: str) -> DataFrame:
    """Zone GeoJSON files as loaded, one row per load."""
    return read_table(spark, folder, "zone_geojson")


def latest_kv(spark: SparkSession, folder: str) -> DataFrame:
    """A snapshot of the latest-value store: ``key, value``."""
    return read_table(spark, folder, "latest_kv")
