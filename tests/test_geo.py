"""Geohash cells and location parsing."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ridepulse.functions.geo import GEOHASH_ALPHABET, geohash, location_lat_lon


def brute_geohash(lat: float, lon: float, precision: int) -> str:
    lo = [-180.0, -90.0]
    hi = [180.0, 90.0]
    bits = []
    for i in range(5 * precision):
        axis = 0 if i % 2 == 0 else 1
        v = lon if axis == 0 else lat
        mid = (lo[axis] + hi[axis]) / 2
        if v >= mid:
            bits.append(1)
            lo[axis] = mid
        else:
            bits.append(0)
            hi[axis] = mid
    out = ""
    for j in range(precision):
        n = 0
        for b in bits[5 * j: 5 * j + 5]:
            n = n * 2 + b
        out += GEOHASH_ALPHABET[n]
    return out


def test_known_cells(spark):
    df = spark.createDataFrame([(40.75, -73.75), (40.875, -73.875), (40.5, -74.25)], "lat double, lon double")
    got = [tuple(r) for r in df.select(geohash("lat", "lon", 3), geohash("lat", "lon", 5)).collect()]
    assert got == [("dr5", "dr5xc"), ("dr7", "dr72w"), ("dr5", "dr5nq")]


def test_matches_bisection_on_random_and_boundary_points(spark):
    rng = random.Random(3)
    pts = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(300)]
    pts += [(0.0, 0.0), (90.0, 180.0), (-90.0, -180.0), (45.0, -90.0), (40.78125, -73.828125)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    for p in (1, 5, 12):
        got = [r[0] for r in df.select(geohash("lat", "lon", p)).collect()]
        assert got == [brute_geohash(a, b, p) for a, b in pts]


def test_location_text_forms(spark):
    df = spark.createDataFrame(
        [("40.75,-73.75",), ("np.float64(40.75),np.float64(-73.75)",), ("garbage",), (None,)], "location string"
    )
    lat, lon = location_lat_lon(F.col("location"))
    got = [tuple(r) for r in df.select(lat, lon).collect()]
    assert got == [(40.75, -73.75), (40.75, -73.75), (None, None), (None, None)]
