"""The zone table: one centre per pickup zone, loaded from GeoJSON files.

Zone files are applied in load order and their features in list order. A
feature with a usable id and bounding box sets the zone's centre, overwriting
any earlier one; zones a load leaves out keep their centre. The centre is the
midpoint of the bounding box (not the polygon centroid), stored as
``"lat,lon"``, latitude first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.exact import exact_sum
from ridepulse.functions.rides import usable_rides
from ridepulse.functions.text import coordinate_text

_ID_TEXT = r"^([0-9]+)(\.0+)?$"

# Largest zone table (rows) broadcast to the results it enriches: about
# 100 MB of (id, "lat,lon") rows, well inside executor memory.
BROADCAST_ZONE_ROWS = 2_000_000


def usable_zone_id(raw: Column) -> Column:
    """The zone id of a feature: digits after trimming, optionally ``.0``; else null."""
    text = F.regexp_replace(raw, r"^\s+|\s+$", "")
    return F.when(text.rlike(_ID_TEXT), F.regexp_extract(text, _ID_TEXT, 1).try_cast("int"))


def zone_features(geojson: DataFrame) -> DataFrame:
    """``load_id, position, location_id, lat, lon`` for every usable feature.

    ``geojson`` has one row per load with ``load_id`` and the ``features``
    array; ``posexplode`` keeps each feature's place in its file.
    """
    features = geojson.select("load_id", F.posexplode("features").alias("position", "f")).select(
        "load_id", "position", F.col("f.properties").alias("properties")
    )
    box = F.col("properties.bbox")
    box_ok = (
        F.col("properties").isNotNull()
        & box.isNotNull()
        & (F.size(box) == 4)
        & F.forall(box, lambda v: v.isNotNull() & ~F.isnan(v))
    )
    return (
        features.withColumn("location_id", usable_zone_id(F.col("properties.locationid")))
        .where(F.col("location_id").isNotNull() & F.coalesce(box_ok, F.lit(False)))
        .select(
            F.col("load_id").cast("int").alias("load_id"),
            "position",
            "location_id",
            ((box[1] + box[3]) / 2).alias("lat"),
            ((box[0] + box[2]) / 2).alias("lon"),
        )
    )


def upsert_zones(features: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Apply usable features on top of ``current`` and keep the last centre per zone.

    ``current`` is an existing zone table (``location_id, lat, lon, load_id``);
    its rows rank below every new feature of a later load. The pick is a
    partial ``max`` aggregate on (load, position).
    """
    rows = features.select("location_id", "lat", "lon", "load_id", "position")
    if current is not None:
        rows = current.select(
            "location_id", "lat", "lon", "load_id", F.lit(-1).cast("int").alias("position")
        ).unionByName(rows)
    last = rows.groupBy("location_id").agg(
        F.max(F.struct("load_id", "position", "lat", "lon")).alias("z")
    )
    return last.select(
        "location_id",
        F.col("z.lat").alias("lat"),
        F.col("z.lon").alias("lon"),
        F.col("z.load_id").alias("load_id"),
    )


def with_location_text(zones: DataFrame) -> DataFrame:
    """Add ``location`` = ``"lat,lon"`` in shortest round-trip digits."""
    return zones.select(
        "location_id",
        "lat",
        "lon",
        F.concat(coordinate_text(F.col("lat")), F.lit(","), coordinate_text(F.col("lon"))).alias("location"),
        "load_id",
    )


def zone_table(geojson: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """``location_id, lat, lon, location, load_id``: one centre per zone ever set."""
    return with_location_text(upsert_zones(zone_features(geojson), current))


def enrich(
    results: DataFrame,
    zones: DataFrame,
    key: str = "location_id",
    broadcast_rows: int = BROADCAST_ZONE_ROWS,
) -> DataFrame:
    """Add each result's zone centre as ``location``; unknown zones keep a null location.

    The zone table has one row per zone id; its size depends on the zone
    files, not on the rides. Spark's estimate for it (parsed from GeoJSON
    and upserted) is loose, so its rows are counted, one small pass over the
    zone files: at most ``broadcast_rows`` rows are broadcast and no result
    row moves; a larger table is joined by a shuffle on the zone id.
    """
    dim = zones.select(F.col("location_id").alias(key), "location")
    if dim.count() <= broadcast_rows:
        dim = F.broadcast(dim)
    return results.join(dim, key, "left")


def unknown_zone_rides(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """``location_id, rides, total_tip`` for pickup zones of usable rides with no centre.

    Rides are counted per zone first (a partial aggregate), then the
    per-zone table is anti-joined with the zone table; Spark's size check
    picks a broadcast or a shuffled join.
    """
    per_zone = usable_rides(trips).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("rides"), exact_sum("tip").alias("total_tip")
    )
    known = zones.select("location_id")
    return per_zone.join(known, "location_id", "left_anti").select(
        "location_id", "rides", "total_tip"
    )


def geojson_features(geojson: DataFrame) -> DataFrame:
    """``load_id, position, locationid, bbox``: every feature of every load, as given."""
    return geojson.select("load_id", F.posexplode("features").alias("position", "f")).select(
        F.col("load_id").cast("int").alias("load_id"),
        "position",
        F.col("f.properties.locationid").alias("locationid"),
        F.col("f.properties.bbox").alias("bbox"),
    )


def feature_centres(geojson: DataFrame) -> DataFrame:
    """``load_id, position, location_id, lat, lon, location`` for every usable feature."""
    features = zone_features(geojson)
    return features.select(
        "load_id",
        "position",
        "location_id",
        "lat",
        "lon",
        F.concat(coordinate_text(F.col("lat")), F.lit(","), coordinate_text(F.col("lon"))).alias("location"),
    )
