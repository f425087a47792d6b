"""Jobs with paths in and tables out: what an operator schedules.

* :func:`load_zones` upserts zone centres from GeoJSON files.
* :func:`backfill_history` rebuilds the tip history from a ride table.
* :func:`export_rides` publishes rides as JSON messages in arrival order.
* :func:`scan_ride_csv` turns ride CSV files into a typed ride table.
* :func:`ingest_messages` decodes a message stream (or folder) into rides and
  a quarantine.
* :func:`run_live` starts the live tip job on a message stream.
* :func:`leaderboard` and :func:`map_report` read what the live job wrote.
* :func:`restamp_history`, :func:`replay_quarantine`, :func:`correct_late_tips`
  and :func:`remove_resends` repair stored results.
* :func:`summarise_history` keeps daily summaries of the history for reports.
* :func:`place_rides` finds the pickup zones of rides that come with coordinates.
* :func:`tip_outlook` tells where to begin a shift.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.functions.exact import EXACT_TYPE, exact_part, large_part
from ridepulse.operators import changelog, decode, export, history, outlook, resends, shapes, summaries, zones
from ridepulse.schema import TOP_N, WATERMARK_DELAY, WINDOW_SIZE, WINDOW_SLIDE
from ridepulse.session import ensure_utc, new_run_dir
from ridepulse.sources import rides as ride_sources
from ridepulse.sources.zones import read_geojson
from ridepulse.streaming import history_table, ingest, live, store


def _zone_loads(spark: SparkSession, path: str) -> DataFrame:
    """Zone loads from a Parquet table of loads, or from GeoJSON files."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return read_geojson(spark, path)


def load_zones(spark: SparkSession, geojson_path: str, zone_table_path: str) -> DataFrame:
    """Upsert the zone centres of the GeoJSON files at ``geojson_path``.

    Files are applied in name order on top of the newest complete version of
    the zone table; zones a file leaves out keep their centre. The result is
    written as the next version (``batch=<n>``), so readers never see a
    half-written table. Returns the new version.
    """
    ensure_utc(spark)
    versions = store.finished_batches(spark, zone_table_path)
    current = store.read_snapshot(spark, zone_table_path) if versions else None
    first_load = 1
    if current is not None:
        first_load = (current.agg(F.max("load_id")).first()[0] or 0) + 1
    loads = read_geojson(spark, geojson_path, first_load_id=first_load)
    table = zones.zone_table(loads, current.select("location_id", "lat", "lon", "load_id") if current is not None else None)
    version = (versions[-1] + 1) if versions else 1
    store.write_batch(table, zone_table_path, version)
    return spark.read.parquet(store.batch_path(zone_table_path, version))


def read_zone_table(spark: SparkSession, zone_table_path: str) -> DataFrame | None:
    """The newest complete version of a zone table written by :func:`load_zones`."""
    return store.read_snapshot(spark, zone_table_path)


def backfill_history(spark: SparkSession, trips_path: str, zones_path: str, history_path: str) -> None:
    """Rebuild history from rides: running totals with zone centres, by day of window end.

    ``zones_path`` holds zone loads (a Parquet table of loads, or GeoJSON
    files). A rerun replaces the output instead of adding to it.
    """
    ensure_utc(spark)
    trips = spark.read.parquet(trips_path)
    zone_table = zones.zone_table(_zone_loads(spark, zones_path))
    rows = zones.enrich(changelog.running_tip_totals(trips), zone_table)
    (
        rows.select(
            "seq",
            "location_id",
            F.col("window_end").alias("time"),
            "location",
            "total_tip",
            F.to_date("window_end").alias("date"),
        )
        .hint("rebalance", "date")
        .write.mode("overwrite")
        .partitionBy("date")
        .parquet(history_path)
    )


def read_history_table(spark: SparkSession, history_path: str) -> DataFrame:
    """The history as it stands, written by :func:`backfill_history`, the live job or a repair."""
    return history_table.read(spark, history_path).drop("date")


def map_report(
    spark: SparkSession, history_path: str, start=None, end=None, summaries_path: str | None = None
) -> DataFrame:
    """Stored totals per zone location with a window end in range, from a history table.

    For a range of whole days, given as dates, ``summaries_path`` names daily
    summaries to read instead of the documents.
    """
    ensure_utc(spark)
    if summaries_path:
        return summaries.tip_by_location(read_summaries(spark, summaries_path, start, end))
    return history.tip_by_location(history_table.read(spark, history_path), start, end)


def summarise_history(spark: SparkSession, history_path: str, summaries_path: str) -> None:
    """Bring the daily summaries of a history up to date.

    Only days with documents of new micro-batches are summarised again, each as
    a whole, so a rerun changes nothing. All days are, if the history was
    replaced since or isn't written in micro-batches.
    """
    ensure_utc(spark)
    version, through = history_table.current_version(spark, history_path) or (0, -1)
    last = max(history_table.last_batch(spark, history_path), through)
    stored = history_table.read_stored(spark, history_path)
    progress = f"{summaries_path}/_state"
    done = store.read_snapshot(spark, progress)
    done = done.first() if done is not None else None
    if done and done.version == version and last >= 0:
        days = stored.where(F.col("batch") > done.batch).select("date").distinct().collect()
        stored = stored.where(F.col("date").isin([day.date for day in days]))
    (
        summaries.daily_summaries(stored)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(summaries_path)
    )
    state = spark.createDataFrame([(version, last)], "version long, batch long")
    store.write_batch(state, progress, (store.newest_batch(spark, progress) or 0) + 1)


def read_summaries(
    spark: SparkSession, summaries_path: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Daily summaries of the days from ``start`` until before ``end``."""
    return summaries.in_days(spark.read.parquet(summaries_path), start, end)


def leaderboard(spark: SparkSession, output_path: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` best zones by the latest-value store of the live job writing to ``output_path``."""
    return live.read_leaderboard(spark, live.LiveOutputs(output_path), n)


def restamp_history(spark: SparkSession, history_path: str, zones_path: str) -> DataFrame:
    """Give every document its zone's current centre and drop repeated writes.

    The result replaces the history at ``history_path`` as a whole once it is
    written; a stop before that leaves the old history in place. What a live job
    appends meanwhile is kept as it is. Returns the new history.
    """
    ensure_utc(spark)
    last = history_table.last_batch(spark, history_path)
    stored = history_table.read_stored(spark, history_path).where(F.col("batch").isNull() | (F.col("batch") <= last))
    rows = history.restamp(stored, zones.zone_table(_zone_loads(spark, zones_path)))
    history_table.replace(spark, history_path, rows, last)
    return read_history_table(spark, history_path)


def replay_quarantine(spark: SparkSession, quarantine_path: str, rides_path: str, rest_path: str) -> DataFrame:
    """Decode quarantined messages again, skipping unknown keys, and add the recovered rides.

    Rides are added to the table at ``rides_path`` unless it has their ``seq``
    already, so no ride is lost or doubled, also when run again or after a stop.
    Messages that stay in quarantine are written as the next version of
    ``rest_path``, with the reason that now applies, and returned.
    """
    ensure_utc(spark)
    again = decode.decode_again(spark.read.parquet(quarantine_path).dropDuplicates(["seq"]))
    rides = decode.valid_rides(again)
    if store.file_names(spark, rides_path):
        rides = rides.join(spark.read.parquet(rides_path).select("seq"), "seq", "left_anti")
    batches = store.finished_batches(spark, rides_path)
    if batches:
        # Beside the micro-batches of a stream, which count from zero.
        store.write_batch(rides, rides_path, min(batches[0], 0) - 1)
    else:
        rides.write.mode("append").parquet(rides_path)
    version = (store.newest_batch(spark, rest_path) or 0) + 1
    store.write_batch(decode.quarantine(again), rest_path, version)
    return spark.read.parquet(store.batch_path(rest_path, version))


def correct_late_tips(spark: SparkSession, output_path: str, corrected_path: str) -> DataFrame:
    """Window totals with the tips that the live job at ``output_path`` dropped as late.

    One row per zone and window with dropped rides: ``location_id, window_end,
    late_rides, live_total, corrected_total``. The job must run with
    ``keep_late``. The result is written as the version of the last finished
    micro-batch, so a second run replaces it with the same rows. History and the
    latest view stay as they are.
    """
    ensure_utc(spark)
    outputs = live.LiveOutputs(output_path)
    last = history_table.last_batch(spark, outputs.history)
    dropped = store.read_all(spark, outputs.late).where(F.col("batch") <= last).groupBy("location_id", "window_end").agg(
        F.count(F.lit(1)).alias("late_rides"), F.sum("exact").cast(EXACT_TYPE).alias("exact"), F.sum("large").alias("large")
    )
    written = history_table.read(spark, outputs.history).withColumnRenamed("time", "window_end")
    totals = written.groupBy("location_id", "window_end").agg(F.max(F.struct("seq", "total_tip")).alias("newest"))
    live_total = F.coalesce("newest.total_tip", F.lit(0.0))
    corrected = (F.col("exact") + exact_part(live_total)).cast("double") + F.col("large") + large_part(live_total)
    rows = dropped.join(totals, ["location_id", "window_end"], "left").select(
        "location_id", "window_end", "late_rides", F.col("newest.total_tip").alias("live_total"), corrected.alias("corrected_total")
    )
    store.write_batch(rows, corrected_path, last)
    return spark.read.parquet(store.batch_path(corrected_path, last))


def remove_resends(spark: SparkSession, trips_path: str, clean_path: str, removed_path: str) -> DataFrame:
    """Write each ride once, under its lowest ``seq``, and the removed rows with the ``seq`` kept."""
    ensure_utc(spark)
    trips = spark.read.parquet(trips_path)
    resends.distinct_rides(trips).write.mode("overwrite").parquet(clean_path)
    clean = spark.read.parquet(clean_path)
    resends.resent_rides(trips, clean).write.mode("overwrite").parquet(removed_path)
    return clean


def place_rides(spark: SparkSession, rides: DataFrame, zones_path: str, out_path: str) -> DataFrame:
    """Write ``rides`` (with ``lon, lat``) with the pickup zone whose polygon holds the point."""
    ensure_utc(spark)
    shapes.pickup_zones(rides, shapes.zone_shapes(_zone_loads(spark, zones_path))).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def tip_outlook(spark: SparkSession, trips_path: str, k: int = outlook.RIDES) -> DataFrame:
    """Expected tips of the next ride and of the next ``k`` rides, for every zone to start from."""
    ensure_utc(spark)
    # One row per pair of zones, read once for each of the rides ahead.
    path = new_run_dir(spark, "zone-moves")
    outlook.zone_moves(spark.read.parquet(trips_path)).write.parquet(path)
    return outlook.tip_outlook(spark.read.parquet(path), k)


def export_rides(
    spark: SparkSession,
    trips_path: str,
    out_path: str,
    rows: int | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Publish the first ``rows`` rides (all by default) as JSON messages in ``seq`` order."""
    ensure_utc(spark)
    messages = export.ride_messages(spark.read.parquet(trips_path), rows)
    export.write_messages(messages, out_path, fmt=fmt, options=options)


def export_results(
    spark: SparkSession,
    trips_path: str,
    out_path: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Publish every running total of a ride table as a keyed message, in ``seq`` order."""
    ensure_utc(spark)
    messages = export.result_messages(changelog.running_tip_totals(spark.read.parquet(trips_path)))
    export.write_messages(messages, out_path, fmt=fmt, options=options)


def scan_ride_csv(spark: SparkSession, csv_path: str, out_path: str) -> None:
    """Read ride CSV files (header, any column order) and write the typed rides."""
    ride_sources.read_ride_csv(spark, csv_path).write.mode("overwrite").parquet(out_path)


def ingest_messages(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    checkpoint_path: str,
    fmt: str = "parquet",
    available_now: bool = True,
    options: dict[str, str] | None = None,
    max_per_trigger: int | None = None,
):
    """Decode a message stream into ``rides``, ``quarantine`` and ``counts`` under ``output_path``.

    With ``available_now`` the query processes what is there and stops;
    otherwise it keeps running. It resumes from ``checkpoint_path`` after a
    stop. ``max_per_trigger`` bounds each micro-batch (files or offsets).
    Returns the ``StreamingQuery``.
    """
    ensure_utc(spark)
    job = ingest.IngestJob(spark, output_path)
    source = ride_sources.stream_messages(spark, source_path, fmt=fmt, max_per_trigger=max_per_trigger, options=options)
    writer = source.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_live(
    spark: SparkSession,
    source_path: str,
    zones_path: str,
    output_path: str,
    checkpoint_path: str,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
    delay: str = WATERMARK_DELAY,
    fmt: str = "parquet",
    available_now: bool = False,
    options: dict[str, str] | None = None,
    max_per_trigger: int | None = None,
    **results,
):
    """Start the live tip job on the message stream at ``source_path``.

    History, the latest view, quarantine and counts go under ``output_path``;
    the zone table is read from ``zones_path`` (a table written by
    :func:`load_zones`, a Parquet table of loads, or GeoJSON files) at every
    micro-batch. ``max_per_trigger`` bounds each micro-batch (files or
    offsets), which bounds the work and memory of one batch. ``results`` switch
    on further outputs of :class:`ridepulse.streaming.live.LiveTipJob`, such as
    ``closed_windows``, ``hourly_best``, ``publish`` and ``spike_threshold``.
    Returns the ``StreamingQuery``.
    """
    ensure_utc(spark)

    def zone_table():
        versions = store.finished_batches(spark, zones_path)
        if versions:
            return store.read_snapshot(spark, zones_path)
        return zones.zone_table(_zone_loads(spark, zones_path))

    job = live.LiveTipJob(
        spark, live.LiveOutputs(output_path), "messages", zone_table, size=size, slide=slide, delay=delay, **results
    )
    source = ride_sources.stream_messages(spark, source_path, fmt=fmt, max_per_trigger=max_per_trigger, options=options)
    trigger = {"availableNow": True} if available_now else None
    return live.start(job, source, checkpoint_path, trigger=trigger, query_name="live_zone_tips")
