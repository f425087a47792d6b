"""Data-quality counts when every n-th message is replaced by a foreign object."""

from __future__ import annotations

import pytest
from conftest import folder
from pyspark.sql import Window
from pyspark.sql import functions as F

from ridepulse.operators import decode, export
from ridepulse.sources import tables

# A well-formed JSON object that is not a ride, made up for the test.
FOREIGN = '{"SomeRandom": "Data"}'


@pytest.mark.parametrize("err", [5, 10, 15])
def test_counts_follow_the_replacement_interval(spark, err):
    trips = tables.trips(spark, folder("sf0.01"))
    rows = trips.count()
    bad = int(rows * (err / 100))
    interval = int(rows / bad)
    position = F.row_number().over(Window.orderBy("seq"))
    messages = (
        export.ride_messages(trips)
        .withColumn("_pos", position)
        .withColumn("value", F.when(F.col("_pos") % interval == 0, F.lit(FOREIGN)).otherwise(F.col("value")))
        .drop("_pos")
    )
    counts = {r.error: r.messages for r in decode.outcome_counts(decode.decode_distinct(messages)).collect()}
    replaced = rows // interval
    no_dropoff = (
        trips.withColumn("_pos", position)
        .where((F.col("_pos") % interval != 0) & F.col("tpep_dropoff_datetime").isNull())
        .count()
    )
    assert counts["unknown_field"] == replaced
    assert counts.get("missing_event_time", 0) == no_dropoff
    assert counts[None] == rows - replaced - no_dropoff
    assert sum(counts.values()) == rows
