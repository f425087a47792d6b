"""Window operators written with Structured Streaming's own state.

These are the plain streaming forms of the tip windows, for pipelines that
want Spark to hold the state:

* :func:`window_totals_stream` - a watermarked ``groupBy(window, zone)``
  aggregation. In ``update`` mode it emits the changed totals of open windows
  every micro-batch; in ``append`` mode it emits each window once, when the
  watermark closes it. Pairs whose window the watermark has passed are dropped
  by Spark, so a ride can lose one window and keep the other.
* :func:`running_totals_stream` - one running total per ride and open window,
  with ``applyInPandasWithState`` keyed by zone.
* :func:`hourly_best_stream` - the best closed window of each hour, a second
  windowed aggregate chained on the first through ``window_time``.

Spark judges a micro-batch's rides against the watermark of earlier batches,
so with several rides per batch these keep a few more late pairs than
:mod:`ridepulse.streaming.live`, which works the watermark out ride by ride.
With one ride per micro-batch both give the same results.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ridepulse.functions.rides import usable_rides
from ridepulse.functions.time import interval_micros
from ridepulse.schema import WATERMARK_DELAY, WINDOW_SIZE, WINDOW_SLIDE

# Ship the state function to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def window_totals_stream(
    trips: DataFrame,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """``location_id, window_end, total_tip`` of a ride stream, watermarked on the drop-off."""
    rides = usable_rides(trips).withWatermark("event_time", delay)
    w = F.window("event_time", size, slide) if size != slide else F.window("event_time", size)
    return rides.groupBy(w.alias("window"), "location_id").agg(F.sum("tip").alias("total_tip")).select(
        "location_id", F.col("window.end").alias("window_end"), "total_tip"
    )


RUNNING_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("location_id", T.IntegerType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("total_tip", T.DoubleType()),
    ]
)

_STATE_SCHEMA = T.StructType(
    [
        T.StructField("ends", T.ArrayType(T.LongType())),
        T.StructField("totals", T.ArrayType(T.DoubleType())),
    ]
)


def _running_state_fn(size_us: int, slide_us: int):
    per_ride = size_us // slide_us

    def advance(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        zone = int(key[0])
        open_windows: dict[int, float] = {}
        if state.exists:
            ends, totals = state.get
            open_windows = dict(zip(ends, totals))
        watermark_us = state.getCurrentWatermarkMs() * 1000
        rides = pd.concat(list(chunks), ignore_index=True).sort_values("seq", kind="stable")
        out_seq, out_end, out_total = [], [], []
        for seq, t_us, tip in zip(rides["seq"], rides["t_us"], rides["tip"]):
            first_end = int(t_us) - int(t_us) % slide_us + slide_us
            for k in range(per_ride - 1, -1, -1):
                end = first_end + k * slide_us
                if watermark_us > 0 and end <= watermark_us:
                    continue
                open_windows[end] = open_windows.get(end, 0.0) + float(tip)
                out_seq.append(int(seq))
                out_end.append(end)
                out_total.append(open_windows[end])
        if watermark_us > 0:
            open_windows = {e: v for e, v in open_windows.items() if e > watermark_us}
        state.update((list(open_windows), list(open_windows.values())))
        yield pd.DataFrame(
            {
                "seq": pd.Series(out_seq, dtype="int64"),
                "location_id": pd.Series([zone] * len(out_seq), dtype="int32"),
                "window_end": pd.to_datetime(pd.Series(out_end, dtype="int64"), unit="us"),
                "total_tip": pd.Series(out_total, dtype="float64"),
            }
        )

    return advance


def running_totals_stream(
    trips: DataFrame,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """``seq, location_id, window_end, total_tip`` per ride and open window (append mode).

    State per zone is the totals of its open windows; a window is dropped
    from state once the watermark passes its end. Nothing more is emitted
    when a window closes.
    """
    rides = (
        usable_rides(trips)
        .withWatermark("event_time", delay)
        .select("seq", "location_id", "tip", "event_time", F.unix_micros("event_time").alias("t_us"))
    )
    return rides.groupBy("location_id").applyInPandasWithState(
        _running_state_fn(interval_micros(size), interval_micros(slide)),
        RUNNING_SCHEMA,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )


def hourly_best_stream(
    trips: DataFrame,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """``hour_start, location_id, window_end, total_tip``: the best closed window of each hour.

    Window totals are aggregated first; each closed window is then placed in
    the UTC hour holding the instant just before its end (``window_time``) and
    a second windowed aggregate keeps the largest total, ties to the lower
    zone and the earlier window end. Runs in append mode: an hour is emitted
    once the watermark has passed it.
    """
    rides = usable_rides(trips).withWatermark("event_time", delay)
    totals = rides.groupBy(F.window("event_time", size, slide).alias("window"), "location_id").agg(
        F.sum("tip").alias("total_tip")
    )
    ranked = totals.select(
        F.window_time("window").alias("window_time"),
        F.struct(
            F.col("total_tip").alias("t"),
            (-F.col("location_id").cast("long")).alias("neg_id"),
            (-F.unix_micros(F.col("window.end"))).alias("neg_end"),
            F.col("location_id").alias("location_id"),
            F.col("window.end").alias("window_end"),
        ).alias("candidate"),
    )
    best = ranked.groupBy(F.window("window_time", "1 hour").alias("hour")).agg(F.max("candidate").alias("best"))
    return best.select(
        F.col("hour.start").alias("hour_start"),
        F.col("best.location_id").alias("location_id"),
        F.col("best.window_end").alias("window_end"),
        F.col("best.t").alias("total_tip"),
    )
