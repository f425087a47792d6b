"""Publishing rides and results as messages.

Rides are sent to the live job as one JSON object per ride with all 18
fields, nulls included, instants as ``yyyy-MM-dd HH:mm:ss`` UTC. Results go
to downstream consumers keyed by ``L<zone>`` with the zone and its running
total as JSON strings; the window is not part of the message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.text import double_text
from ridepulse.schema import RIDE_FIELDS

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def ride_messages(trips: DataFrame, rows: int | None = None) -> DataFrame:
    """``seq, value``: each ride as one JSON message, in ``seq`` order.

    ``rows`` takes the first rides by ``seq`` (all by default); the limit is a
    top-k, so each task keeps only its first ``rows`` rides.
    """
    source = trips if rows is None else trips.orderBy("seq").limit(int(rows))
    fields = []
    for name, kind in RIDE_FIELDS:
        col = F.col(name)
        if kind == "timestamp":
            col = F.date_format(col, TIME_FORMAT)
        elif kind == "double":
            # JSON has no NaN or infinity; such amounts are written as null.
            col = F.when(~F.isnan(col) & (F.abs(col) != F.lit(float("inf"))), col)
        fields.append(col.alias(name))
    return source.select(
        F.col("seq").cast("long").alias("seq"),
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("value"),
    )


def result_messages(changelog: DataFrame) -> DataFrame:
    """``seq, window_end, key, value`` for every running total of the changelog."""
    return changelog.select(
        "seq",
        "window_end",
        F.concat(F.lit("L"), F.col("location_id").cast("string")).alias("key"),
        F.to_json(
            F.struct(
                F.col("location_id").cast("string").alias("location_id"),
                double_text(F.col("total_tip")).alias("total_tip"),
            )
        ).alias("value"),
    )


def write_messages(
    messages: DataFrame,
    path: str,
    partitions: int | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Write messages in ``seq`` order: range-partitioned on ``seq`` and sorted in each file.

    File ``part-00000`` holds the lowest offsets, so reading the files by
    name replays the stream in order. ``fmt="kafka"`` with broker options
    publishes instead (needs the Kafka connector on the classpath).
    """
    # Without a partition count the range exchange uses the shuffle setting
    # and adaptive execution merges small ranges, so file size follows the data.
    ranged = messages.repartitionByRange(partitions, "seq") if partitions else messages.repartitionByRange("seq")
    ordered = ranged.sortWithinPartitions("seq")
    writer = ordered.write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("overwrite").save(path)
