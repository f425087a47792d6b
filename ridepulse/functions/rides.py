"""Column expressions for reading ride rows the way the tip job does."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DROPOFF = "tpep_dropoff_datetime"


def zone(col: str = "PULocationID") -> Column:
    """Zone id of a ride; a missing id is zone 0, as the live job stores it."""
    return F.coalesce(F.col(col), F.lit(0)).cast("int")


def tip(col: str = "tip_amount") -> Column:
    """Tip of a ride; a missing tip counts as 0.0."""
    return F.coalesce(F.col(col), F.lit(0.0)).cast("double")


def usable_rides(trips: DataFrame, zone_col: str = "PULocationID") -> DataFrame:
    """Rides that carry an event time, as ``seq, location_id, tip, event_time``.

    Rides without a drop-off instant cannot be placed in a window and never
    move the watermark.
    """
    return trips.where(F.col(DROPOFF).isNotNull()).select(
        F.col("seq").cast("long").alias("seq"),
        zone(zone_col).alias("location_id"),
        tip().alias("tip"),
        F.col(DROPOFF).alias("event_time"),
    )
