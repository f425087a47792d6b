"""Reading zone GeoJSON files as load rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridepulse.schema import GEOJSON_SCHEMA


def read_geojson(spark: SparkSession, path: str, first_load_id: int = 1) -> DataFrame:
    """One row per GeoJSON file: ``load_id, file_name, loaded_at, type, features``.

    Files are feature collections read with a fixed schema (never inferred);
    only each feature's properties and geometry type are kept. Files are
    loaded in file-name order, numbered from ``first_load_id``; one row per
    file, so numbering them is a small ordered task.
    """
    collections = (
        spark.read.schema(GEOJSON_SCHEMA)
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .json(path)
        .select(
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("loaded_at"),
            "type",
            "features",
        )
    )
    order = Window.orderBy("file_name")
    return collections.select(
        (F.row_number().over(order) + F.lit(first_load_id - 1)).cast("int").alias("load_id"),
        "file_name",
        "loaded_at",
        "type",
        "features",
    )
