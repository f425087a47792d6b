"""Daily summaries, the outlook for a shift and rides placed by coordinates, against plain versions."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from conftest import folder
from oracle import assert_same_rows, spark_rows

from ridepulse.operators import history, outlook, shapes
from ridepulse.plans import catalog
from ridepulse.sources import tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_patterns_equal_reports_over_all_documents(spark, scale):
    stored = tables.tip_history(spark, folder(scale))
    got = catalog.history_tip_patterns(spark, folder(scale)).cache()
    sums = history.tip_by_period(stored)
    assert_same_rows(spark_rows(got.select(sums.columns)), spark_rows(sums))
    finals = defaultdict(list)
    for row in history.window_final_totals(stored).collect():
        finals[row.location_id, row.window_end.strftime("%Y-%m")].append(row.total_tip)
    for row in got.where("period = 'month'").collect():
        own = finals.pop((row.location_id, row.period_start.strftime("%Y-%m")))
        assert (row.windows, row.max_final) == (len(own), max(own))
        assert row.avg_final == pytest.approx(sum(own) / len(own))
        for share, value in ((0.5, row.p50), (0.95, row.p95)):
            assert value in own
            assert sum(v < value for v in own) <= (share + 0.01) * len(own)
            assert sum(v <= value for v in own) >= (share - 0.01) * len(own)
    assert not finals


@pytest.mark.parametrize("k", [1, 8])
def test_outlook_follows_every_ride(spark, k):
    rides = defaultdict(list)
    for row in tables.trips(spark, folder("odd")).where("tpep_dropoff_datetime is not null").collect():
        rides[row.PULocationID or 0].append((row.tip_amount or 0.0, row.DOLocationID or 0))
    expected: dict = {}
    for _ in range(k):
        expected = {zone: sum(tip + expected.get(end, 0.0) for tip, end in own) / len(own) for zone, own in rides.items()}
    got = {r.location_id: r for r in catalog.shift_tip_outlook(spark, folder("odd"), k).collect()}
    assert {zone: r.rides for zone, r in got.items()} == {zone: len(own) for zone, own in rides.items()}
    assert {zone: r.outlook for zone, r in got.items()} == pytest.approx(expected)
    with pytest.raises(ValueError, match="k must be"):
        outlook.tip_outlook(spark.createDataFrame([], "location_id int"), 0)


def _turns(ring: list, x: float, y: float) -> int:
    """How often a ring winds around a point."""
    turns = 0
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1], strict=True):
        side = (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)
        turns += (y1 <= y < y2 and side > 0) - (y2 <= y < y1 and side < 0)
    return turns


def test_rides_are_placed_in_polygons_with_holes(spark):
    random.seed(2)

    def ring(x, y, size, corners=4):
        points = [[x, y], [x + size, y], [x + size * 0.7, y + size], [x, y + size * 0.6]][:corners]
        return points + [points[0]] if random.random() < 0.5 else points[::-1]

    made = []
    for zone in range(1, 40):
        x, y, size = random.uniform(0, 10), random.uniform(0, 10), random.uniform(0.1, 4)
        rings = [ring(x, y, size)] + ([ring(x + size * 0.2, y + size * 0.2, size * 0.3, 3)] if zone % 3 == 0 else [])
        made.append((zone % 30 + 1, rings))
    odd = [(None, [ring(0.0, 0.0, 9.0)]), (" 7.0 ", [ring(1.0, 1.0, 2.0)]), (8, None), (9, []), ("N/A", [ring(0.0, 0.0, 9.0)])]
    features = [({"locationid": None if z is None else str(z)}, None if r is None else {"coordinates": r}) for z, r in made + odd]
    kind = "struct<properties:struct<locationid:string>,geometry:struct<coordinates:array<array<array<double>>>>>"
    loads = spark.createDataFrame([(2, features[20:]), (1, features[:20]), (3, None)], f"load_id int, features array<{kind}>")
    last = {**dict(made), 7: odd[1][1]}
    points = [(i, random.uniform(-1, 12), random.uniform(-1, 12), "clash") for i in range(3000)] + [(None, None, None, None)]
    placed = shapes.pickup_zones(spark.createDataFrame(points, "seq long, lon double, lat double, edges string"), shapes.zone_shapes(loads)).collect()
    assert len(placed) == len(points)
    found = 0
    for row in placed:
        inside = [] if row.lon is None else [z for z, rings in last.items() if sum(_turns(r, row.lon, row.lat) != 0 for r in rings) % 2]
        assert row.location_id == min(inside, default=None)
        found += len(inside) > 1
    assert found > 50
    assert shapes.pickup_zones(spark.createDataFrame(points[:1], "seq long, lon double, lat double, e string"), shapes.zone_shapes(loads.limit(0))).first().location_id is None
