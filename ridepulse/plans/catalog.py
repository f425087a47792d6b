"""Table-level jobs: each takes a session and the folder holding the tables.

These are the reports and rebuilds a data team runs over the stored tables
(``trips``, ``ride_messages``, ``tip_history``, ``zone_geojson``,
``latest_kv``). Each returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.operators import (
    changelog,
    decode,
    export,
    forecast,
    history,
    insights,
    latest,
    outlook,
    resends,
    summaries,
    windows,
    zones,
)
from ridepulse.plans import jobs
from ridepulse.schema import RIDE_FIELD_NAMES, TOP_N
from ridepulse.session import new_run_dir
from ridepulse.sources import tables


# --- window totals over the ride table ------------------------------------


def sliding_window_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable ride in its two 1 h windows sliding by 30 min."""
    return windows.sliding_window_assign(tables.trips(spark, folder))


def sliding_tip_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Tip total per pickup zone and sliding window, no late filter."""
    return windows.sliding_tip_totals(tables.trips(spark, folder))


def tumbling_tip_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Tip total per pickup zone and whole UTC hour."""
    return windows.tumbling_tip_totals(tables.trips(spark, folder))


def short_window_tip_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Tip total per pickup zone over 15 min windows sliding by 5 min."""
    return windows.short_window_tip_totals(tables.trips(spark, folder))


def dropoff_tip_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Tip total per drop-off zone and sliding window."""
    return windows.dropoff_tip_totals(tables.trips(spark, folder))


def hourly_best_zone(spark: SparkSession, folder: str) -> DataFrame:
    """The best zone and window of every hour."""
    return windows.hourly_best_zone(tables.trips(spark, folder))


# --- the per-ride changelog --------------------------------------------------


def event_time_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """The watermark each ride meets on arrival."""
    return changelog.event_time_watermark(tables.trips(spark, folder))


def late_ride_filter(spark: SparkSession, folder: str) -> DataFrame:
    """The (ride, window) pairs that are not late."""
    return changelog.late_ride_filter(tables.trips(spark, folder))


def running_tip_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The live job's per-ride changelog, rebuilt from the ride table."""
    return changelog.running_tip_totals(tables.trips(spark, folder))


def late_grace_period(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals with windows kept open 10 s past the watermark."""
    return changelog.late_grace_period(tables.trips(spark, folder))


def late_ride_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rides late for none, one or both windows."""
    return changelog.late_ride_counts(tables.trips(spark, folder))


def latest_tip_per_zone(spark: SparkSession, folder: str) -> DataFrame:
    """The last running total written per zone."""
    return latest.latest_per_zone(changelog.running_tip_totals(tables.trips(spark, folder)))


def top_zones(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` zones with the highest latest total, zero-filled over zones 1 to 263."""
    return latest.leaderboard(spark, latest.latest_per_zone(
        changelog.running_tip_totals(tables.trips(spark, folder))), n)


# --- ingest ------------------------------------------------------------------


def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    return decode.decode_distinct(tables.ride_messages(spark, folder))


def ride_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct message decoded, with its error (null when accepted)."""
    return _decoded(spark, folder).select("seq", *RIDE_FIELD_NAMES, "error")


def ride_message_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The accepted rides of the message table."""
    return decode.valid_rides(_decoded(spark, folder))


def ride_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The rejected messages with raw text and reason."""
    return decode.quarantine(_decoded(spark, folder))


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per outcome."""
    return decode.outcome_counts(_decoded(spark, folder))


# --- zones -----------------------------------------------------------------


def zone_centre_load(spark: SparkSession, folder: str) -> DataFrame:
    """The zone table after applying every GeoJSON load in order."""
    return zones.zone_table(tables.zone_geojson(spark, folder))


def unknown_zone_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Rides whose pickup zone has no centre, with their tips."""
    zone_table = zones.zone_table(tables.zone_geojson(spark, folder))
    return zones.unknown_zone_rides(tables.trips(spark, folder), zone_table)


def history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The tip history rebuilt from the ride table, with zone centres."""
    zone_table = zones.zone_table(tables.zone_geojson(spark, folder))
    rows = changelog.running_tip_totals(tables.trips(spark, folder))
    return zones.enrich(rows, zone_table).select(
        "seq", "location_id", F.col("window_end").alias("time"), "location", "total_tip"
    )


# --- exports ---------------------------------------------------------------


def ride_replay_export(spark: SparkSession, folder: str, rows: int | None = None) -> DataFrame:
    """Rides as JSON messages in arrival order."""
    return export.ride_messages(tables.trips(spark, folder), rows)


def result_message_export(spark: SparkSession, folder: str) -> DataFrame:
    """Every running total as a keyed message."""
    return export.result_messages(changelog.running_tip_totals(tables.trips(spark, folder)))


# --- the latest-value store ------------------------------------------------


def live_top_zones(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """The leaderboard read from a latest-value store snapshot."""
    return latest.leaderboard(spark, latest.store_totals(tables.latest_kv(spark, folder)), n)


# --- history reports ---------------------------------------------------------


def history_document(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows rendered as the store's all-string documents."""
    return history.history_document(tables.tip_history(spark, folder))


def history_time_range(
    spark: SparkSession, folder: str, start=None, end=None, as_of=None, length: str = "15 minutes"
) -> DataFrame:
    """Stored rows with a window end in a range (open by default), or in the ``length`` before ``as_of``."""
    return history.time_range(tables.tip_history(spark, folder), start, end, as_of, length).select(
        "seq", "time", "location_id", "location", "total_tip"
    )


def history_tip_by_location(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Sum of stored totals per location."""
    return history.tip_by_location(tables.tip_history(spark, folder), start, end)


def history_tip_by_geohash(spark: SparkSession, folder: str, start=None, end=None, precision: int = 5) -> DataFrame:
    """Sum of stored totals per geohash cell."""
    return history.tip_by_geohash(tables.tip_history(spark, folder), start, end, precision)


def history_tip_by_period(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Daily, weekly and monthly sums per zone."""
    return history.tip_by_period(tables.tip_history(spark, folder), start, end)


def history_window_final_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One final total per zone and window."""
    return history.window_final_totals(tables.tip_history(spark, folder)).select(
        "location_id", "window_end", "total_tip", "last_seq", "updates"
    )


def history_disjoint_tip_by_location(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Final totals of non-overlapping hourly windows per location."""
    return history.disjoint_tip_by_location(tables.tip_history(spark, folder), start, end)


def history_top_zones(spark: SparkSession, folder: str, start=None, end=None, n: int = TOP_N) -> DataFrame:
    """The zones with the highest summed stored totals in a range."""
    return history.top_zones(tables.tip_history(spark, folder), start, end, n)


def top_zones_by_period(spark: SparkSession, folder: str, period: str = "day", n: int = TOP_N) -> DataFrame:
    """The best zones of every day (or week, or month)."""
    return history.top_zones_by_period(tables.tip_history(spark, folder), period, n)


def history_leaderboard_replay(spark: SparkSession, folder: str, upto=None, n: int = TOP_N) -> DataFrame:
    """The live leaderboard as it stood after a given ride."""
    return history.leaderboard_replay(spark, tables.tip_history(spark, folder), upto, n)


def history_restamp(spark: SparkSession, folder: str) -> DataFrame:
    """History without repeated writes, each document at its zone's current centre."""
    return history.restamp(tables.tip_history(spark, folder), zones.zone_table(tables.zone_geojson(spark, folder)))


# --- tip patterns ------------------------------------------------------------


def approx_ride_tip_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Typical and high single-ride tips per pickup zone."""
    return insights.ride_tip_quantiles(tables.trips(spark, folder))


def approx_window_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Percentiles of each zone's final window totals."""
    return insights.window_total_quantiles(tables.tip_history(spark, folder))


def tip_spike_context(spark: SparkSession, folder: str, threshold: float, cutoff=None) -> DataFrame:
    """Zones with a current total of at least ``threshold`` next to their past window totals."""
    current = latest.store_totals(tables.latest_kv(spark, folder))
    return insights.spike_context(current, tables.tip_history(spark, folder), threshold, cutoff)


def tip_spike_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every zone's current total scored against its learned pattern."""
    current = latest.store_totals(tables.latest_kv(spark, folder))
    return insights.spike_model(current, tables.tip_history(spark, folder))


def zone_tip_forecast(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Forecast of the last week's hourly tips, learned from the three weeks before it.

    The model is saved under ``model_path`` (a fresh folder if not given) and
    the forecast made from what was saved.
    """
    trips = tables.trips(spark, folder)
    end = forecast.hours_end(trips)
    if end is None:
        return spark.createDataFrame([], "location_id int, hour_start timestamp, actual double, predicted double")
    start = end - forecast.WEEK
    model_path = model_path or new_run_dir(spark, "tip-rhythm")
    forecast.learn_rhythm(forecast.hourly_tips(trips, start - 3 * forecast.WEEK, start)).write.parquet(model_path)
    return forecast.forecast(spark.read.parquet(model_path), forecast.hourly_tips(trips, start, end))


def nearby_best_zones(spark: SparkSession, folder: str, radius_km: float = 5.0, n: int = 3) -> DataFrame:
    """For a driver in any zone, the best zones close by."""
    current = latest.store_totals(tables.latest_kv(spark, folder))
    return insights.nearby_best_zones(current, zones.zone_table(tables.zone_geojson(spark, folder)), radius_km, n)


def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Rides recovered from messages that were set aside only for unknown fields."""
    rejected = decode.quarantine(decode.decode_distinct(tables.ride_messages(spark, folder)))
    return decode.valid_rides(decode.decode_again(rejected))


def history_tip_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Tips and normal pattern per zone and day, week and month, from daily summaries of the history."""
    path = new_run_dir(spark, "history-summaries")
    jobs.summarise_history(spark, tables.table_path(folder, "tip_history"), path)
    return summaries.tip_patterns(jobs.read_summaries(spark, path))


def shift_tip_outlook(spark: SparkSession, folder: str, k: int = outlook.RIDES) -> DataFrame:
    """Where to begin a shift: expected tips over the next ``k`` rides from each zone."""
    return jobs.tip_outlook(spark, tables.table_path(folder, "trips"), k)


def ride_resend_removal(spark: SparkSession, folder: str) -> DataFrame:
    """The ride table without rides that were sent again under a new ``seq``."""
    return resends.distinct_rides(tables.trips(spark, folder))


# --- building blocks of the live job, run over the tables --------------------


def zone_geojson_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every feature of every zone file load, with its id text and box."""
    return zones.geojson_features(tables.zone_geojson(spark, folder))


def zone_centre(spark: SparkSession, folder: str) -> DataFrame:
    """The bounding-box centre of every usable feature."""
    return zones.feature_centres(tables.zone_geojson(spark, folder))


def window_result(spark: SparkSession, folder: str) -> DataFrame:
    """Zone, total and exclusive window end of every sliding window total."""
    return windows.sliding_tip_totals(tables.trips(spark, folder)).select("location_id", "total_tip", "window_end")


def zone_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Window totals with the zone centre added; unknown zones keep a null location."""
    zone_table = zones.zone_table(tables.zone_geojson(spark, folder))
    return zones.enrich(window_result(spark, folder), zone_table)


def zone_zero_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Every zone 1 to 263 with its latest total, or 0.0."""
    current = latest.latest_per_zone(changelog.running_tip_totals(tables.trips(spark, folder)))
    return latest.zero_filled(spark, current)


def latest_kv_encode(spark: SparkSession, folder: str) -> DataFrame:
    """The latest value per zone as store keys and JSON values."""
    current = latest.latest_per_zone(changelog.running_tip_totals(tables.trips(spark, folder)))
    return latest.kv_pairs(current)


def latest_view_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Zone totals read from a latest-value store snapshot (valid keys only)."""
    return latest.store_totals(tables.latest_kv(spark, folder))


# First rides sent when a replay is limited.
RIDE_LIMIT = 1000


def ride_limit(spark: SparkSession, folder: str, n: int = RIDE_LIMIT) -> DataFrame:
    """The first ``n`` rides by arrival order."""
    return tables.trips(spark, folder).orderBy("seq").limit(n)
