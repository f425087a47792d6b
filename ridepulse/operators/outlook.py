"""What a driver can expect to earn in tips over the next rides, by where a shift begins.

Passengers decide where the next ride starts, so a zone with modest tips can pay
if its rides lead to better ones. Rides are first counted per pair of start and
end zone. Everything after works on that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.exact import exact_sum
from ridepulse.functions.rides import DROPOFF, tip, zone

RIDES = 8


def zone_moves(trips: DataFrame) -> DataFrame:
    """``location_id, end_id, rides, tips`` for every pair of zones that usable rides connect."""
    rides = trips.where(F.col(DROPOFF).isNotNull()).select(
        zone("PULocationID").alias("location_id"), zone("DOLocationID").alias("end_id"), tip().alias("tip")
    )
    return rides.groupBy("location_id", "end_id").agg(F.count(F.lit(1)).alias("rides"), exact_sum("tip").alias("tips"))


def tip_outlook(moves: DataFrame, k: int = RIDES) -> DataFrame:
    """``location_id, rides, next_tip, outlook``: expected tips of the next ride and the next ``k``.

    Each ride starts where the last one ended. A zone where no ride starts
    earns nothing more.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    expected = moves.groupBy("location_id").agg(
        F.sum("rides").alias("rides"), (F.sum("tips") / F.sum("rides")).alias("next_tip")
    )
    outlook = expected.select("location_id", F.col("next_tip").alias("outlook"))
    for _ in range(k - 1):
        after = outlook.select(F.col("location_id").alias("end_id"), "outlook")
        income = F.col("tips") + F.col("rides") * F.coalesce("outlook", F.lit(0.0))
        outlook = moves.join(after, "end_id", "left").groupBy("location_id").agg((F.sum(income) / F.sum("rides")).alias("outlook"))
    return expected.join(outlook, "location_id")
