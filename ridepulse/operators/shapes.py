"""Pickup zones of rides that come with coordinates instead of a zone id.

The map is divided into cells about as large as a zone. Each cell lists the zones
that reach into it with their outlines, so a ride is compared with those alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.operators.zones import BROADCAST_ZONE_ROWS, usable_zone_id

# Cells of a map, at most, in each direction; they bound the table of cells.
MOST_CELLS = 1000


def zone_shapes(geojson: DataFrame) -> DataFrame:
    """``location_id, edges`` of each zone's last polygon.

    Loads count by ``load_id``, features by their place in the file. ``edges``
    are the sides of the outline and of all holes, as ``x1, y1, x2, y2`` with the
    longitude first.
    """
    features = geojson.select("load_id", F.posexplode("features").alias("position", "f"))
    polygons = features.select(
        usable_zone_id(F.col("f.properties.locationid")).alias("location_id"),
        F.struct("load_id", "position", F.col("f.geometry.coordinates").alias("rings")).alias("shape"),
    ).where("location_id is not null and get(get(shape.rings, 0), 0) is not null")
    last = polygons.groupBy("location_id").agg(F.max("shape").alias("shape"))
    # The point after the last is the first again.
    edges = F.expr("""flatten(transform(shape.rings, ring -> transform(ring, (a, i) ->
        named_struct('x1', get(a, 0), 'y1', get(a, 1),
            'x2', get(ring[(i + 1) % size(ring)], 0), 'y2', get(ring[(i + 1) % size(ring)], 1)))))""")
    return last.select("location_id", edges.alias("edges"))


def _cell(value: Column, low: float, width: float) -> Column:
    return F.floor((value - low) / width)


def _inside(lon: str, lat: str) -> str:
    """SQL for whether a zone ``z`` holds a point: a line from it to the east crosses an odd number of edges."""
    crossed = f"(e.y1 > {lat}) != (e.y2 > {lat}) and {lon} < e.x1 + (e.x2 - e.x1) * (({lat} - e.y1) / (e.y2 - e.y1))"
    return f"size(filter(z.edges, e -> {crossed})) % 2 = 1"


def pickup_zones(rides: DataFrame, shapes: DataFrame) -> DataFrame:
    """``rides`` (with ``lon, lat``) and the ``location_id`` of the zone that holds the point.

    Of several zones the lowest id counts; it is null where there is none. No
    ride is moved unless the table of cells is too large to send to all tasks.
    """
    sides = [F.expr(f"array_{end}(transform(edges, e -> e.{axis}1))").alias(f"{end}_{axis}") for axis in "xy" for end in ("min", "max")]
    boxes = shapes.select("location_id", "edges", *sides)
    extent = boxes.agg(
        *[F.min(f"min_{axis}").alias(f"low_{axis}") for axis in "xy"],
        *[F.max(f"max_{axis}").alias(f"high_{axis}") for axis in "xy"],
        *[F.avg(F.col(f"max_{axis}") - F.col(f"min_{axis}")).alias(f"mean_{axis}") for axis in "xy"],
    ).first()
    if extent.low_x is None:
        return rides.withColumn("location_id", F.lit(None).cast("int"))
    low = {axis: extent[f"low_{axis}"] for axis in "xy"}
    width = {axis: max(extent[f"mean_{axis}"], (extent[f"high_{axis}"] - low[axis]) / MOST_CELLS) or 1.0 for axis in "xy"}
    reached = [F.sequence(*(_cell(F.col(f"{end}_{axis}"), low[axis], width[axis]) for end in ("min", "max"))) for axis in "xy"]
    cells = (
        boxes.withColumn("_x", F.explode(reached[0]))
        .withColumn("_y", F.explode(reached[1]))
        .groupBy("_x", "_y")
        .agg(F.collect_list(F.struct("location_id", "edges")).alias("_zones"))
    )
    if cells.count() <= BROADCAST_ZONE_ROWS:
        cells = F.broadcast(cells)
    placed = rides.withColumns({"_x": _cell(F.col("lon"), low["x"], width["x"]), "_y": _cell(F.col("lat"), low["y"], width["y"])})
    zone = F.expr(f"array_min(transform(filter(_zones, z -> {_inside('lon', 'lat')}), z -> z.location_id))")
    return placed.join(cells, ["_x", "_y"], "left").withColumn("location_id", zone).drop("_x", "_y", "_zones")
