"""Intermediate results that outlive a lost executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridepulse.session import shared_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the shared checkpoint folder and go on from there.

    Later steps read the stored rows instead of computing them again, also
    after an executor is lost. The shuffle files behind them are removed at
    once; otherwise those of all steps would pile up on the executors' disks.
    """
    spark = frame.sparkSession
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        return frame.select("*").checkpoint()
    finally:
        spark.conf.set(_CLEANUP, before)
