"""Removing rides that were sent again under a new ``seq``.

Two rows are the same ride when all their fields but ``seq`` are equal: numbers
and times by value, text exactly, and null only to null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.schema import RIDE_FIELD_NAMES


def distinct_rides(trips: DataFrame) -> DataFrame:
    """Each ride once, under its lowest ``seq``, with the number of its ``resends``.

    Copies are counted before the shuffle, so a ride sent very often costs one
    row per task.
    """
    content = [F.col(name).alias(f"_{name}") for name in RIDE_FIELD_NAMES]
    rides = trips.groupBy(*content).agg(
        F.min(F.struct("seq", *RIDE_FIELD_NAMES)).alias("kept"), (F.count(F.lit(1)) - 1).alias("resends")
    )
    return rides.select("kept.*", "resends")


def resent_rides(trips: DataFrame, rides: DataFrame) -> DataFrame:
    """The rows of ``trips`` that ``rides`` leaves out, with the ``kept_seq`` of their ride."""
    kept = rides.where("resends > 0").select(F.col("seq").alias("kept_seq"), *[F.col(name).alias(f"_{name}") for name in RIDE_FIELD_NAMES])
    same = reduce(lambda a, b: a & b, [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in RIDE_FIELD_NAMES])
    return trips.join(kept, same).where("seq != kept_seq").select("seq", *RIDE_FIELD_NAMES, "kept_seq")
