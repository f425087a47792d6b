"""Streaming jobs run over stored tables, for replays and reports.

Each function streams a table of the given folder through the live job
(:mod:`ridepulse.streaming.live`) until all of it is processed, into a fresh
folder under the cluster's shared folder (``spark.checkpoint.dir``), and
returns a DataFrame over the job's output. Results follow arrival order
(``seq``) ride by ride, so they do not depend on how the input is split into
micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.operators import history, latest, zones
from ridepulse.plans import jobs
from ridepulse.schema import MESSAGE_SCHEMA, TOP_N
from ridepulse.session import new_run_dir
from ridepulse.sources import tables
from ridepulse.streaming import live, store


def stream_table(spark: SparkSession, folder: str, name: str, schema=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``folder`` as a stream, read with a fixed schema.

    The table is one Parquet file or a folder of them. A pattern that matches
    only its name lets the file source take either.
    """
    schema = schema or tables.read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def run_to_end(
    spark: SparkSession,
    folder: str,
    source_kind: str,
    purpose: str,
    **options,
) -> live.LiveOutputs:
    """Stream ``ride_messages`` (or ``trips``) of ``folder`` through the live job to the end."""
    root = new_run_dir(spark, purpose)
    outputs = live.LiveOutputs(root)

    def zone_table():
        return zones.zone_table(tables.zone_geojson(spark, folder))

    job = live.LiveTipJob(spark, outputs, source_kind, zones_reader=zone_table, **options)
    if source_kind == "messages":
        source = stream_table(spark, folder, "ride_messages", MESSAGE_SCHEMA)
    else:
        source = stream_table(spark, folder, "trips")
    query = live.start(job, source, f"{root}/_checkpoint", trigger={"availableNow": True})
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"live job failed: {query.exception()}")
    return outputs


def live_zone_tips(spark: SparkSession, folder: str) -> DataFrame:
    """History written by the live job over the message stream."""
    outputs = run_to_end(spark, folder, "messages", "live-zone-tips")
    return live.read_history(spark, outputs)


def stream_fan_out(spark: SparkSession, folder: str) -> DataFrame:
    """Both sinks of one live run side by side, one row per zone either sink holds.

    The live job feeds history and the latest view from one result stream.
    For every zone this gives the number of history rows, the newest history
    row (highest ``seq``, then earlier window end) and the latest view's
    value; ``agrees`` is true when the view holds exactly that newest row.
    """
    outputs = run_to_end(spark, folder, "messages", "fan-out")
    written = live.read_history(spark, outputs).withColumnRenamed("time", "window_end")
    counts = written.groupBy("location_id").agg(F.count(F.lit(1)).alias("history_rows"))
    newest = latest.latest_per_zone(written).select(
        "location_id",
        F.col("seq").alias("history_seq"),
        F.col("window_end").alias("history_window_end"),
        F.col("total_tip").alias("history_total_tip"),
    )
    view = live.read_latest(spark, outputs)
    view = view.select(
        "location_id",
        F.col("seq").alias("view_seq"),
        F.col("window_end").alias("view_window_end"),
        F.col("total_tip").alias("view_total_tip"),
    )
    # Both sides hold at most one row per zone, so the joins are small and
    # keyed; neither grows with the number of rides.
    both = counts.join(newest, "location_id", "inner").join(view, "location_id", "full")
    agrees = (
        F.col("history_seq").eqNullSafe(F.col("view_seq"))
        & F.col("history_window_end").eqNullSafe(F.col("view_window_end"))
        & F.col("history_total_tip").eqNullSafe(F.col("view_total_tip"))
    )
    return both.select(
        F.col("location_id").cast("int").alias("location_id"),
        F.coalesce(F.col("history_rows"), F.lit(0)).cast("long").alias("history_rows"),
        "history_seq",
        "history_window_end",
        "history_total_tip",
        "view_seq",
        "view_window_end",
        "view_total_tip",
        agrees.alias("agrees"),
    )


def live_latest_view(spark: SparkSession, folder: str) -> DataFrame:
    """The latest view the live job leaves after the message stream."""
    outputs = run_to_end(spark, folder, "messages", "live-latest-view")
    return live.read_latest(spark, outputs).select("key", "location_id", "total_tip", "window_end")


def live_leaderboard(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """The drivers' view: the best zones by the latest-value store the live job wrote."""
    return live.read_leaderboard(spark, run_to_end(spark, folder, "messages", "live-leaderboard"), n)


def live_map_report(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Stored totals per zone location, from the history the live job wrote."""
    outputs = run_to_end(spark, folder, "messages", "live-map")
    return history.tip_by_location(live.read_history(spark, outputs), start, end)


def live_result_feeds(spark: SparkSession, folder: str, threshold: float) -> DataFrame:
    """Closed windows, best zones of the hour and spike alerts of one live run, by ``feed``."""
    outputs = run_to_end(
        spark, folder, "messages", "live-feeds",
        closed_windows=True, hourly_best=True, spike_threshold=threshold, publish=True,
    )
    feeds = {"closed": outputs.closed, "hour": outputs.hourly_best, "alert": outputs.alerts}
    rows = [
        live.read_appended(spark, table)
        .withColumn("seq", F.col("seq") if feed == "alert" else F.lit(None).cast("long"))
        .select(F.lit(feed).alias("feed"), "location_id", "window_end", "total_tip", "seq")
        for feed, table in feeds.items()
    ]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def late_tip_correction(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of the windows for which the live job dropped late rides, with their tips put back."""
    outputs = run_to_end(spark, folder, "messages", "late-tips", keep_late=True)
    return jobs.correct_late_tips(spark, outputs.root, f"{outputs.root}/corrected_totals")


def stream_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The per-ride changelog appended by the job over the ride stream."""
    outputs = run_to_end(spark, folder, "rides", "stream-running-totals")
    return live.read_history(spark, outputs).select(
        "seq", "location_id", F.col("time").alias("window_end"), "total_tip"
    )


def stream_tip_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Window totals as the ride stream leaves them (newest update per window)."""
    outputs = run_to_end(spark, folder, "rides", "stream-tip-totals", window_updates=True)
    return live.read_window_totals(spark, outputs)


def closed_window_tip_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Window totals emitted once, when the watermark closes each window."""
    outputs = run_to_end(spark, folder, "rides", "closed-windows", closed_windows=True)
    rows = live.read_appended(spark, outputs.closed)
    return rows.select("location_id", "window_end", "total_tip")


def stream_hourly_best_zone(spark: SparkSession, folder: str) -> DataFrame:
    """The best zone and window of every closed hour."""
    outputs = run_to_end(spark, folder, "rides", "hourly-best", hourly_best=True)
    rows = live.read_appended(spark, outputs.hourly_best)
    return rows.select("hour_start", "location_id", "window_end", "total_tip")


def stream_top_zones(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """The leaderboard snapshot published after the last micro-batch."""
    outputs = run_to_end(spark, folder, "rides", "stream-top-zones", leaderboard=True, top_n=n)
    return store.read_snapshot(spark, outputs.leaderboard).select("rank", "location_id", "total_tip")


def stream_tip_spike_alerts(spark: SparkSession, folder: str, threshold: float) -> DataFrame:
    """Alerts when a zone's running window total first reaches ``threshold``."""
    outputs = run_to_end(
        spark,
        folder,
        "rides",
        "spike-alerts",
        spike_threshold=threshold,
        pattern=tables.tip_history(spark, folder),
    )
    rows = live.read_appended(spark, outputs.alerts)
    return rows.select("seq", "location_id", "window_end", "total_tip", "windows", "avg_total", "max_total")


def ride_stream_source(spark: SparkSession, folder: str) -> DataFrame:
    """The messages a stream subscription delivers, one row per delivered message."""
    root = new_run_dir(spark, "stream-source")
    source = stream_table(spark, folder, "ride_messages", MESSAGE_SCHEMA)
    query = (
        source.writeStream.foreachBatch(lambda batch, batch_id: store.write_batch(batch, f"{root}/messages", batch_id))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return live.read_appended(spark, f"{root}/messages").select("seq", "value")


def history_sink(spark: SparkSession, folder: str) -> DataFrame:
    """History rebuilt from the ride table, written partitioned by day and read back."""
    path = new_run_dir(spark, "history")
    jobs.backfill_history(spark, tables.table_path(folder, "trips"), tables.table_path(folder, "zone_geojson"), path)
    return jobs.read_history_table(spark, path)
