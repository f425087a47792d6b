"""The latest value per zone and the zero-filled leaderboard built on it.

The live view keeps one value per zone and overwrites it on every result. A
ride's two results are written newest window first, so the value left behind
is the total of the ride's older (fuller) window. A zone keeps its value
however long ago it was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.functions.text import double_text
from ridepulse.operators.windows import rank_top
from ridepulse.schema import TOP_N, ZONE_MAX, ZONE_MIN


def latest_per_zone(changelog: DataFrame, time_col: str = "window_end") -> DataFrame:
    """``location_id, total_tip, window_end, seq``: the last result written per zone.

    The last one written has the highest ``seq`` and, of that ride's results,
    the earlier window end. ``max`` over a struct is a partial aggregate, so a
    busy zone is reduced map-side before the shuffle.
    """
    best = changelog.groupBy("location_id").agg(
        F.max(
            F.struct(
                F.col("seq").alias("seq"),
                (-F.unix_micros(time_col)).alias("neg_end"),
                F.col("total_tip").alias("total_tip"),
                F.col(time_col).alias("window_end"),
            )
        ).alias("last")
    )
    return best.select(
        F.col("location_id").cast("int").alias("location_id"),
        F.col("last.total_tip").alias("total_tip"),
        F.col("last.window_end").alias("window_end"),
        F.col("last.seq").alias("seq"),
    )


def zero_filled(
    spark: SparkSession,
    latest: DataFrame,
    zone_min: int = ZONE_MIN,
    zone_max: int = ZONE_MAX,
) -> DataFrame:
    """Every zone of the domain with its latest total, or 0.0 when it has none.

    Ids outside the domain are left out. The domain is a parameter-sized range
    and ``latest`` has one row per zone id, so both sides stay small.
    """
    domain = spark.range(zone_min, zone_max + 1).select(F.col("id").cast("int").alias("location_id"))
    values = latest.select("location_id", "total_tip").where(
        F.col("location_id").between(zone_min, zone_max)
    )
    return domain.join(F.broadcast(values), "location_id", "left").select(
        "location_id", F.coalesce(F.col("total_tip"), F.lit(0.0)).alias("total_tip")
    )


def leaderboard(
    spark: SparkSession,
    latest: DataFrame,
    n: int = TOP_N,
    zone_min: int = ZONE_MIN,
    zone_max: int = ZONE_MAX,
) -> DataFrame:
    """``rank, location_id, total_tip``: the ``n`` best zones, zero-filled over the domain.

    Ties go to the lower zone id, so zero-filled zones pad a short list and
    negative totals rank below them.
    """
    return rank_top(zero_filled(spark, latest, zone_min, zone_max), n)


_KV_KEY = r"^L([1-9][0-9]*)\z"


def store_totals(
    latest_kv: DataFrame, zone_min: int = ZONE_MIN, zone_max: int = ZONE_MAX
) -> DataFrame:
    """``location_id, total_tip`` from a snapshot of the latest-value store.

    Only keys ``L<id>`` with ``id`` written plainly in the zone domain count;
    the value must be one JSON object whose ``total_tip`` is a number or a
    numeric string with a finite value. Anything else is treated as missing.
    """
    from ridepulse.operators.decode import single_json_object

    parsed = latest_kv.select(
        F.regexp_extract("key", _KV_KEY, 1).alias("_id"),
        F.from_json("value", "map<string,variant>", {"allowNonNumericNumbers": "false"}).alias("_m"),
        single_json_object(F.col("value")).alias("_single"),
    )
    tip = F.col("_m")["total_tip"]
    typ = F.expr("schema_of_variant(_m['total_tip'])")
    numeric = typ.isin("BIGINT", "DOUBLE", "FLOAT", "STRING") | typ.startswith("DECIMAL")
    value = F.when(numeric & F.col("_single"), tip.cast("string").try_cast("double"))
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    zone_id = F.when(F.length("_id") <= 9, F.col("_id").try_cast("int"))
    return parsed.select(zone_id.alias("location_id"), F.when(finite, value).alias("total_tip")).where(
        F.col("location_id").between(zone_min, zone_max) & F.col("total_tip").isNotNull()
    )


def store_rows(view: DataFrame) -> DataFrame:
    """``view`` with the ``key`` and ``value`` under which the latest-value store holds each zone.

    The key is ``L<zone>``; the value is a JSON object with ``location_id``
    and ``total_tip``, both strings. The window is not part of the value.
    """
    value = F.struct(
        F.col("location_id").cast("string").alias("location_id"), double_text(F.col("total_tip")).alias("total_tip")
    )
    return view.select(F.concat(F.lit("L"), F.col("location_id").cast("string")).alias("key"), F.to_json(value).alias("value"), "*")


def kv_pairs(view: DataFrame) -> DataFrame:
    """``key, value``: each zone's latest total as the latest-value store holds it."""
    return store_rows(view).select("key", "value")
