"""The live tip job as a Structured Streaming query.

Rides (or raw ride messages, decoded first) arrive as a stream. For every
ride and each of its windows that is still open, the job emits the zone's
running tip total, appends it with the zone centre to history and overwrites
the zone's latest value. From the same results it can also publish window
totals as they change, windows once they close, the best zone of each closed
hour, spike alerts and a leaderboard snapshot per micro-batch.

How it runs. Each micro-batch goes through ``foreachBatch``. The batch's
rides are processed with the table operators of
:mod:`ridepulse.operators.changelog`, seeded with a small state table written
by the previous batch: the latest drop-off seen, the highest ``seq`` seen and
the exact totals of windows that are still open. Because the watermark and running
totals are worked out ride by ride in ``seq`` order, the results are the same
whether a batch holds one ride or a million. State stays small: a window
leaves it once the watermark passes its end.

Exactly once. Every output of batch ``N`` is written under ``batch=N``
(history under ``date=<day>/batch=N``) replacing any earlier attempt, and the
state read by batch ``N`` is the newest one written by an earlier batch. The
stream's checkpoint records which input each batch held, so after a stop the
query resumes where it left off and a replayed batch changes no output.
Messages that an earlier batch processed are redeliveries and are skipped.
Files that arrive out of ``seq`` order lose nothing: their rides are judged
and added when they arrive.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridepulse.functions.exact import EXACT_TYPE, exact_part, large_part
from ridepulse.functions.rides import usable_rides
from ridepulse.functions.time import interval_micros
from ridepulse.operators import changelog, decode, export, latest, windows, zones
from ridepulse.operators.history import window_final_totals
from ridepulse.operators.ordered import span_metrics, span_of
from ridepulse.schema import KEPT_VERSIONS, TOP_N, WATERMARK_DELAY, WINDOW_SIZE, WINDOW_SLIDE
from ridepulse.streaming import history_table, store

_OPEN_SCHEMA = (
    "location_id int, window_end timestamp, total_tip double, "
    f"exact_total {EXACT_TYPE}, large_total double, last_seq long"
)

_LATEST_SCHEMA = "key string, value string, location_id int, total_tip double, window_end timestamp, seq long"


@dataclass
class LiveOutputs:
    """Folders the live job writes, all under one root."""

    root: str

    def __post_init__(self) -> None:
        self.root = self.root.rstrip("/")

    @property
    def history(self) -> str:
        return f"{self.root}/history"

    @property
    def latest(self) -> str:
        return f"{self.root}/latest"

    @property
    def updates(self) -> str:
        return f"{self.root}/window_updates"

    @property
    def closed(self) -> str:
        return f"{self.root}/closed_windows"

    @property
    def hourly_best(self) -> str:
        return f"{self.root}/hourly_best"

    @property
    def alerts(self) -> str:
        return f"{self.root}/alerts"

    @property
    def leaderboard(self) -> str:
        return f"{self.root}/leaderboard"

    @property
    def rides(self) -> str:
        return f"{self.root}/rides"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def counts(self) -> str:
        return f"{self.root}/counts"

    @property
    def published(self) -> str:
        return f"{self.root}/published"

    @property
    def late(self) -> str:
        return f"{self.root}/late_pairs"

    @property
    def state(self) -> str:
        return f"{self.root}/_state"


class LiveTipJob:
    """The per-batch logic of the live job; pass :meth:`process` to ``foreachBatch``.

    ``source_kind`` is ``"messages"`` (``seq, value`` JSON text, decoded and
    quarantined first) or ``"rides"`` (typed rides with ``seq``). ``zones``
    is a zone table (``location_id, location``) read again every batch, so a
    reload of the zone files shows up in the next results. Optional outputs
    are switched on by their flags; ``spike_threshold`` with ``pattern`` (a
    stored history table) turns on alerts.
    """

    def __init__(
        self,
        spark: SparkSession,
        outputs: LiveOutputs,
        source_kind: str = "messages",
        zones_reader=None,
        size: str = WINDOW_SIZE,
        slide: str = WINDOW_SLIDE,
        delay: str = WATERMARK_DELAY,
        grace: str = "0 seconds",
        top_n: int = TOP_N,
        window_updates: bool = False,
        closed_windows: bool = False,
        hourly_best: bool = False,
        leaderboard: bool = False,
        spike_threshold: float | None = None,
        pattern: DataFrame | None = None,
        keep_rides: bool = False,
        publish: bool = False,
        keep_late: bool = False,
        kept_versions: int = KEPT_VERSIONS,
    ) -> None:
        if source_kind not in ("messages", "rides"):
            raise ValueError("source_kind must be 'messages' or 'rides'")
        self.spark = spark
        self.out = outputs
        self.source_kind = source_kind
        self.zones_reader = zones_reader
        self.size, self.slide, self.delay, self.grace = size, slide, delay, grace
        self.grace_us = interval_micros(grace)
        self.top_n = top_n
        self.window_updates = window_updates
        self.closed_windows = closed_windows
        self.hourly_best = hourly_best
        self.leaderboard = leaderboard
        self.spike_threshold = spike_threshold
        self.pattern = pattern
        self.keep_rides = keep_rides
        self.publish = publish
        self.keep_late = keep_late
        self.snapshots = store.Snapshots(spark, kept_versions)
        self._pattern_path = None
        # The history table exists with its declared schema before any write.
        store.declare_schema(spark, outputs.history, history_table.HISTORY_TABLE_SCHEMA)

    # --- state -------------------------------------------------------------

    def _state(self, batch_id: int):
        spark = self.spark
        scalars = store.read_snapshot(spark, f"{self.out.state}/scalars", before=batch_id)
        row = scalars.first() if scalars is not None else None
        max_event = row["max_event_us"] if row else None
        max_seq = row["max_seq"] if row else None
        open_windows = store.read_snapshot(spark, f"{self.out.state}/open", before=batch_id)
        if open_windows is None:
            open_windows = spark.createDataFrame([], _OPEN_SCHEMA)
        pending = store.read_snapshot(spark, f"{self.out.state}/pending_closed", before=batch_id)
        alerted = store.read_snapshot(spark, f"{self.out.state}/alerted", before=batch_id)
        latest_view = store.read_snapshot(spark, self.out.latest, before=batch_id)
        return max_event, max_seq, open_windows, pending, alerted, latest_view

    # --- one micro-batch ---------------------------------------------------

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Run one micro-batch.

        Independent outputs are written concurrently (each is its own Spark
        job, so their planning and commits overlap); the state for the next
        batch is written last, once every output of this batch has landed.
        """
        with ThreadPoolExecutor(max_workers=4) as pool:
            writes = []
            self._process(batch, batch_id, lambda fn, *args: writes.append(pool.submit(fn, *args)), writes)

    def _process(self, batch: DataFrame, batch_id: int, submit, writes) -> None:
        spark = self.spark
        max_event, max_seq, open_windows, pending, alerted, latest_view = self._state(batch_id)

        seen = f"{self.out.state}/seen"
        if self.source_kind == "messages":
            fresh = store.without_stored(batch.select("seq", "value"), [seen], max_seq, batch_id)
            decoded = decode.decode_distinct(fresh).persist()
            rides = decode.valid_rides(decoded)
            submit(store.write_batch, decode.quarantine(decoded), self.out.quarantine, batch_id)
            if self.keep_rides:
                submit(store.write_batch, rides, self.out.rides, batch_id)
        else:
            decoded = None
            # Only the columns the tip job reads travel through the shuffle
            # that drops redelivered copies.
            rides = batch.select("seq", "PULocationID", "tip_amount", "tpep_dropoff_datetime").dropDuplicates(["seq"])
            rides = store.without_stored(rides, [seen], max_seq, batch_id).persist()

        usable = usable_rides(rides).persist()
        # One pass gives the batch's event-time and seq statistics (for the
        # watermark, the redelivery mark and the scans) and counts outcomes.
        counted = decoded if decoded is not None else rides
        is_usable = F.col("tpep_dropoff_datetime").isNotNull()
        if decoded is not None:
            is_usable = is_usable & F.col("error").isNull()
        stats = counted.withColumn("_usable_seq", F.when(is_usable, F.col("seq"))).agg(
            F.max(F.when(is_usable, F.unix_micros("tpep_dropoff_datetime"))).alias("max_event_us"),
            *span_metrics("_usable_seq"),
            F.max("seq").alias("max_seq"),
            *(decode.outcome_metrics() if decoded is not None else []),
        ).first()
        if decoded is not None:
            submit(store.write_batch, decode.counted_outcomes(spark, stats.asDict()), self.out.counts, batch_id)
        submit(store.write_batch, counted.select("seq"), seen, batch_id)
        batch_max_seq = stats["max_seq"]

        if stats["many"]:
            span = span_of(stats)
            pairs = changelog.judged_pairs(usable, self.size, self.slide, self.delay, self.grace, span, max_event)
            if self.keep_late:
                pairs = pairs.persist()
                tip = F.col("tip")
                late = pairs.where("late").select("seq", "location_id", "window_end", exact_part(tip).alias("exact"), large_part(tip).alias("large"))
                submit(store.write_batch, late, self.out.late, batch_id)
            results = changelog.totals_of_pairs(pairs.where(~F.col("late")), span, open_windows).persist()
        else:
            results = spark.createDataFrame(
                [],
                "seq long, location_id int, window_end timestamp, total_tip double, "
                f"exact_total {EXACT_TYPE}, large_total double",
            )

        new_max_event = max((v for v in (max_event, stats["max_event_us"]) if v is not None), default=None)
        new_max_seq = max((v for v in (max_seq, batch_max_seq) if v is not None), default=None)
        watermark_us = None if new_max_event is None else new_max_event - interval_micros(self.delay)

        # History: every result with the zone centre, partitioned by day of window end.
        zone_table = self.zones_reader() if self.zones_reader else None
        if zone_table is not None:
            # Built once per batch: enrichment counts it, then joins it.
            zone_table = zone_table.persist()
        history = results.withColumnRenamed("window_end", "time")
        if zone_table is not None:
            history = zones.enrich(history, zone_table)
        else:
            history = history.withColumn("location", F.lit(None).cast("string"))
        history = history.select(
            "seq", "location_id", "time", "location", "total_tip", F.to_date("time").alias("date"), F.lit(batch_id).cast("long").alias("batch")
        )

        # Window totals changed in this batch: the last result per zone and window,
        # found by aggregates, so that the results are neither moved nor sorted for it.
        totals = [F.max_by(c, "seq").alias(c) for c in ("total_tip", "exact_total", "large_total")]
        updates = results.groupBy("location_id", "window_end").agg(*totals, F.max("seq").alias("last_seq")).persist()

        # Latest view: the previous snapshot, overwritten for zones with results in this batch.
        view = latest.latest_per_zone(updates.withColumnRenamed("last_seq", "seq"))
        if latest_view is not None:
            kept = latest_view.select(view.columns).join(view.select("location_id"), "location_id", "left_anti")
            view = view.unionByName(kept)
        view = latest.store_rows(view)
        view = view.persist()
        # Written before the other outputs start, so that it stores the results they
        # all read. Started together, they would work out the same results twice.
        store.write_batch(view, self.out.latest, batch_id)
        # Rebalance by day so each day gets few, evenly sized files (AQE
        # splits a busy day, e.g. today in a live stream, across tasks).
        submit(
            history.hint("rebalance", "date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date", "batch")
            .parquet,
            self.out.history,
        )
        if self.leaderboard:
            submit(store.write_batch, latest.leaderboard(spark, view, self.top_n), self.out.leaderboard, batch_id)

        if self.window_updates:
            submit(store.write_batch, updates.drop("exact_total", "large_total"), self.out.updates, batch_id)
        if self.publish:
            submit(store.write_batch, export.result_messages(results), self.out.published, batch_id)

        # Windows: still open, or closed by this batch's watermark.
        untouched = open_windows.join(updates, ["location_id", "window_end"], "left_anti")
        merged = updates.unionByName(untouched)
        end_us = F.unix_micros("window_end") + F.lit(self.grace_us)
        if watermark_us is None:
            still_open, closed_now = merged, merged.where(F.lit(False))
        else:
            still_open = merged.where(end_us > F.lit(watermark_us))
            closed_now = merged.where(end_us <= F.lit(watermark_us))
        if self.closed_windows or self.hourly_best:
            closed_now = closed_now.persist()
        if self.closed_windows:
            submit(store.write_batch, closed_now.select("location_id", "window_end", "total_tip"), self.out.closed, batch_id)

        if self.hourly_best:
            waiting = closed_now.select("location_id", "window_end", "total_tip")
            if pending is not None:
                waiting = pending.select("location_id", "window_end", "total_tip").unionByName(waiting)
            # An hour is over when the last window that ends in it has closed.
            hour_end_us = F.unix_micros(windows.window_hour()) + F.lit(3_600_000_000 + self.grace_us)
            wm = F.lit(watermark_us if watermark_us is not None else -(2**62))
            ready = waiting.where(hour_end_us <= wm)
            submit(store.write_batch, windows.best_per_hour(ready), self.out.hourly_best, batch_id)
            submit(store.write_batch, waiting.where(hour_end_us > wm), f"{self.out.state}/pending_closed", batch_id)

        if self.spike_threshold is not None:
            self._alerts(results, alerted, still_open, batch_id)

        # State for the next batch, once every output of this one is written.
        for write in writes:
            write.result()
        store.write_batch(still_open, f"{self.out.state}/open", batch_id)
        scalars = spark.createDataFrame([(new_max_event, new_max_seq)], "max_event_us long, max_seq long")
        store.write_batch(scalars, f"{self.out.state}/scalars", batch_id)
        state = {"open": True, "scalars": True, "pending_closed": self.hourly_best, "alerted": self.spike_threshold is not None}
        for table in [self.out.latest, *([self.out.leaderboard] if self.leaderboard else []), *(f"{self.out.state}/{t}" for t in state if state[t])]:
            self.snapshots.wrote(table, batch_id)

        for df in (decoded, rides if decoded is None else None, usable, results, updates, closed_now, view, zone_table):
            if df is not None:
                df.unpersist()

    def _pattern_finals(self, batch_id: int) -> DataFrame:
        """Final window totals of the stored history, worked out once per run.

        They are written under the job's folder by the run's first batch and read
        back by the later ones. A restarted job works them out anew.
        """
        if self._pattern_path is None:
            table = f"{self.out.state}/pattern_finals"
            finals = window_final_totals(self.pattern).select("location_id", "window_end", "total_tip")
            store.write_batch(finals, table, batch_id)
            self._pattern_path = store.batch_path(table, batch_id)
        return self.spark.read.parquet(self._pattern_path)

    def _with_pattern(self, hits: DataFrame, batch_id: int) -> DataFrame:
        """Alerts with the number, mean and maximum of the zone's totals of earlier windows.

        Both are put in one order of window ends per zone, so no alert is paired
        with every past window.
        """
        past = self._pattern_finals(batch_id).withColumnRenamed("total_tip", "_past")
        both = hits.withColumn("_hit", F.lit(True)).unionByName(past, allowMissingColumns=True)
        earlier = (
            Window.partitionBy("location_id")
            .orderBy(F.unix_micros("window_end"))
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        return both.withColumns(
            {
                "windows": F.count("_past").over(earlier),
                "avg_total": F.avg("_past").over(earlier),
                "max_total": F.max("_past").over(earlier),
            }
        ).where("_hit")

    def _alerts(self, results: DataFrame, alerted: DataFrame | None, still_open: DataFrame, batch_id: int) -> None:
        """First result per zone and window reaching the threshold, with the zone's past pattern."""
        reached = results.where(F.col("total_tip") >= F.lit(self.spike_threshold))
        hits = reached.groupBy("location_id", "window_end").agg(F.min_by("total_tip", "seq").alias("total_tip"), F.min("seq").alias("seq"))
        if alerted is not None:
            hits = hits.join(alerted, ["location_id", "window_end"], "left_anti")
        hits = hits.persist()
        if self.pattern is not None:
            out = self._with_pattern(hits, batch_id)
        else:
            out = hits.withColumn("windows", F.lit(None).cast("long")).withColumn(
                "avg_total", F.lit(None).cast("double")
            ).withColumn("max_total", F.lit(None).cast("double"))
        store.write_batch(
            out.select(
                "seq",
                "location_id",
                "window_end",
                "total_tip",
                F.coalesce(F.col("windows"), F.lit(0)).cast("long").alias("windows"),
                "avg_total",
                "max_total",
            ),
            self.out.alerts,
            batch_id,
        )
        # Alerts are kept only for windows that can still change.
        keep = hits.select("location_id", "window_end")
        if alerted is not None:
            keep = alerted.unionByName(keep)
        keep = keep.join(still_open.select("location_id", "window_end"), ["location_id", "window_end"])
        store.write_batch(keep, f"{self.out.state}/alerted", batch_id)
        hits.unpersist()


def start(
    job: LiveTipJob,
    source: DataFrame,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
):
    """Start the streaming query feeding ``source`` to ``job``; returns the ``StreamingQuery``."""
    writer = source.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


# --- readers of the job's outputs -------------------------------------------


def read_history(spark: SparkSession, outputs: LiveOutputs) -> DataFrame:
    """The history as it stands: ``seq, location_id, time, location, total_tip``."""
    return history_table.read(spark, outputs.history).drop("date")


def read_latest(spark: SparkSession, outputs: LiveOutputs) -> DataFrame:
    """The newest complete latest-view snapshot; empty before the first micro-batch."""
    view = store.read_snapshot(spark, outputs.latest)
    return view if view is not None else spark.createDataFrame([], _LATEST_SCHEMA)


def read_leaderboard(spark: SparkSession, outputs: LiveOutputs, n: int = TOP_N) -> DataFrame:
    """The ``n`` best zones by the latest-value store as the job last left it."""
    return latest.leaderboard(spark, latest.store_totals(read_latest(spark, outputs)), n)


def read_window_totals(spark: SparkSession, outputs: LiveOutputs) -> DataFrame:
    """The current total of every window that received a result: the newest update per window."""
    updates = store.read_all(spark, outputs.updates)
    order = Window.partitionBy("location_id", "window_end").orderBy(F.col("batch").desc(), F.col("last_seq").desc())
    return (
        updates.withColumn("_r", F.row_number().over(order))
        .where(F.col("_r") == 1)
        .select("location_id", "window_end", "total_tip")
    )


def read_appended(spark: SparkSession, table: str) -> DataFrame | None:
    """All rows an append-only output has received."""
    rows = store.read_all(spark, table)
    return rows.drop("batch") if rows is not None else None
