"""Schemas and default parameters shared by every job.

A ride is one taxi trip as the meter reports it. The tip job keys rides by
their pickup zone, uses the drop-off instant as event time and sums tips over
sliding event-time windows.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 ride fields, in the order the ride files list them, with their types.
RIDE_FIELDS: list[tuple[str, str]] = [
    ("VendorID", "int"),
    ("tpep_pickup_datetime", "timestamp"),
    ("tpep_dropoff_datetime", "timestamp"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("RatecodeID", "int"),
    ("store_and_fwd_flag", "string"),
    ("payment_type", "int"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "string"),
]

RIDE_FIELD_NAMES: list[str] = [name for name, _ in RIDE_FIELDS]

_SPARK_TYPES = {
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
}

RIDE_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType(), False)]
    + [T.StructField(n, _SPARK_TYPES[t], True) for n, t in RIDE_FIELDS]
)

# Raw ride messages: the arrival offset and the UTF-8 JSON text.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("value", T.StringType(), True),
    ]
)

# Stored results of the live job: one document per ride and open window.
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("time", T.TimestampType(), False),
        T.StructField("location_id", T.IntegerType(), False),
        T.StructField("location", T.StringType(), True),
        T.StructField("total_tip", T.DoubleType(), False),
    ]
)

# Zone GeoJSON feature collections; only the id and the bounding box are used.
GEOJSON_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField(
            "features",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("type", T.StringType()),
                        T.StructField(
                            "properties",
                            T.StructType(
                                [
                                    T.StructField("locationid", T.StringType()),
                                    T.StructField("zone", T.StringType()),
                                    T.StructField("borough", T.StringType()),
                                    T.StructField("bbox", T.ArrayType(T.DoubleType())),
                                ]
                            ),
                        ),
                        T.StructField(
                            "geometry",
                            T.StructType(
                                [
                                    T.StructField("type", T.StringType()),
                                    T.StructField(
                                        "coordinates",
                                        T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))),
                                    ),
                                ]
                            ),
                        ),
                    ]
                )
            ),
        ),
    ]
)

# Default job parameters: 1 h windows sliding by 30 min, a 10 s watermark
# delay, the 263 known pickup zones and a top-7 leaderboard.
WINDOW_SIZE = "1 hour"
WINDOW_SLIDE = "30 minutes"
WATERMARK_DELAY = "10 seconds"
ZONE_MIN = 1
ZONE_MAX = 263
TOP_N = 7

# Reasons a message is set aside, in the order they are checked.
ERROR_REASONS = ["malformed_json", "unknown_field", "bad_value", "missing_event_time"]

# Versions of the latest view and of a stream's state that a run keeps for readers.
KEPT_VERSIONS = 20
