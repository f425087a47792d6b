"""Message decoding: each rule, and agreement with a plain-Python decoder."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from brute_decode import decode as brute
from conftest import folder

from ridepulse.operators import decode
from ridepulse.schema import MESSAGE_SCHEMA, RIDE_FIELD_NAMES

# A well-formed ride message, made up for the test.
BASE = {
    "VendorID": 1,
    "tpep_pickup_datetime": "2019-01-01 00:00:00",
    "tpep_dropoff_datetime": "2019-01-01 00:05:00",
    "passenger_count": 1,
    "trip_distance": 1.5,
    "PULocationID": 10,
    "DOLocationID": 20,
    "RatecodeID": 1,
    "store_and_fwd_flag": "N",
    "payment_type": 1,
    "fare_amount": 7.0,
    "extra": 0.5,
    "mta_tax": 0.5,
    "tip_amount": 2.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 0.3,
    "total_amount": 10.3,
    "congestion_surcharge": None,
}


def _with(**changes):
    msg = dict(BASE)
    for k, v in changes.items():
        if v is _ABSENT:
            msg.pop(k, None)
        else:
            msg[k] = v
    return json.dumps(msg)


_ABSENT = object()

# (message text, expected error, expected field values) - all made up for the test.
CASES = [
    (json.dumps(BASE), None, {"PULocationID": 10, "tip_amount": 2.0}),
    (json.dumps({k.lower(): v for k, v in BASE.items()}), None, {"PULocationID": 10}),
    ('{"SomeRandom": "Data"}', "unknown_field", {}),
    (_with(extra_key=1), "unknown_field", {}),
    (json.dumps(BASE)[:-10], "malformed_json", {}),
    ("", "malformed_json", {}),
    ("{'VendorID': 1}", "malformed_json", {}),
    ("[" + json.dumps(BASE) + "]", "malformed_json", {}),
    ("null", "malformed_json", {}),
    (json.dumps(BASE) + "}", "malformed_json", {}),
    (json.dumps(BASE).replace('"tip_amount": 2.0', '"tip_amount": NaN'), "malformed_json", {}),
    (_with(tip_amount=None), None, {"tip_amount": 0.0}),
    (_with(tip_amount=_ABSENT), None, {"tip_amount": 0.0}),
    (_with(PULocationID=None), None, {"PULocationID": 0}),
    (_with(PULocationID=_ABSENT), None, {"PULocationID": 0}),
    (_with(PULocationID="5"), None, {"PULocationID": 5}),
    (_with(PULocationID=5.7), None, {"PULocationID": 5}),
    (_with(PULocationID="5.7"), None, {"PULocationID": 5}),
    (_with(PULocationID=-5.7), None, {"PULocationID": -5}),
    (_with(PULocationID=3_000_000_000), "bad_value", {}),
    (_with(PULocationID=True), "bad_value", {}),
    (_with(tip_amount="abc"), "bad_value", {}),
    (_with(tip_amount="NaN"), "bad_value", {}),
    (_with(tip_amount="Infinity"), "bad_value", {}),
    (_with(tip_amount="4.25"), None, {"tip_amount": 4.25}),
    (_with(congestion_surcharge=2.5), None, {"congestion_surcharge": "2.5"}),
    (_with(congestion_surcharge=1).replace(": 1}", ": 2.50}"), None, {"congestion_surcharge": "2.50"}),
    (_with(congestion_surcharge=1).replace(": 1}", ": 1e7}"), None, {"congestion_surcharge": "1e7"}),
    (_with(congestion_surcharge=1).replace(": 1}", ": 0.0}"), None, {"congestion_surcharge": "0.0"}),
    (_with(tip_amount="5d"), "bad_value", {}),
    (_with(congestion_surcharge=True), None, {"congestion_surcharge": "true"}),
    (_with(congestion_surcharge={"a": 1}), "bad_value", {}),
    (_with(tpep_dropoff_datetime=1546301400000), None,
     {"tpep_dropoff_datetime": dt.datetime(2019, 1, 1, 0, 10)}),
    (_with(tpep_dropoff_datetime="2019-01-32 00:00:00"), "bad_value", {}),
    (_with(tpep_dropoff_datetime="2019-02-29 00:00:00"), "bad_value", {}),
    (_with(tpep_dropoff_datetime="2019-01-01T00:05:00"), "bad_value", {}),
    (_with(tpep_dropoff_datetime=None), "missing_event_time", {}),
    (_with(tpep_dropoff_datetime=_ABSENT), "missing_event_time", {}),
    (_with(tpep_dropoff_datetime={}), "missing_event_time", {}),
    (_with(tpep_dropoff_datetime=[1]), "bad_value", {}),
    (_with(tpep_pickup_datetime=None), None, {"tpep_pickup_datetime": None}),
    (_with(tpep_pickup_datetime={}), "bad_value", {}),
    (_with(store_and_fwd_flag=None), None, {"store_and_fwd_flag": None}),
    (_with(store_and_fwd_flag="jsonParseError"), None, {"store_and_fwd_flag": "jsonParseError"}),
    (_with(store_and_fwd_flag="Ñ" * 3000), None, {"store_and_fwd_flag": "Ñ" * 3000}),
    (_with(tip_amount="abc", tpep_dropoff_datetime=None), "bad_value", {}),
    ('{"SomeRandom": 1, "tip_amount": "abc"}', "unknown_field", {}),
    (json.dumps(BASE, indent=2), None, {"PULocationID": 10}),
    (json.dumps(BASE)[:-1] + ', "pulocationid": 44}', None, {"PULocationID": 44}),
    ('{"PULocationID": 7, ' + json.dumps(BASE)[1:].replace('"PULocationID": 10', '"pulocationid": 10'), None,
     {"PULocationID": 10}),
]


def _decode(spark, texts):
    rows = [(i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    return {r.seq: r for r in decode.decode_messages(df).collect()}


def test_rules(spark):
    got = _decode(spark, [c[0] for c in CASES])
    for i, (text, error, fields) in enumerate(CASES):
        row = got[i]
        assert row.error == error, (text[:120], row.error)
        for k, v in fields.items():
            assert row[k] == v, (text[:120], k, row[k])
        if error is not None:
            assert all(row[n] is None for n in RIDE_FIELD_NAMES)


def test_rules_agree_with_plain_python(spark):
    got = _decode(spark, [c[0] for c in CASES])
    for i, (text, _, _) in enumerate(CASES):
        assert got[i].error == brute(text)[1], text[:120]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tables_agree_with_plain_python(spark, scale):
    where = folder(scale)
    messages = spark.read.parquet(f"{where}/ride_messages.parquet")
    decoded = decode.decode_messages(decode.one_per_seq(messages)).collect()
    assert len(decoded) == messages.select("seq").distinct().count()
    for row in decoded:
        fields, error = brute(row.value)
        assert row.error == error, row.value[:200]
        if fields:
            for k, v in fields.items():
                g = row[k]
                if isinstance(v, dt.datetime):
                    v = v.replace(tzinfo=None)
                if isinstance(v, float) and k != "congestion_surcharge":
                    assert g == pytest.approx(v), (k, row.value[:200])
                else:
                    assert g == v, (k, g, v, row.value[:200])


def test_times_after_year_9999(spark):
    text = _with(tpep_dropoff_datetime=300_000_000_000_000)
    rows = decode.decode_messages(spark.createDataFrame([(1, text)], MESSAGE_SCHEMA))
    assert rows.select("error", F.unix_millis("tpep_dropoff_datetime")).first()[:] == (None, 300_000_000_000_000)


def test_second_chance_for_unknown_fields(spark):
    texts = [_with(extra_key={"tip_amount": "x"}), '{"SomeRandom": "Data"}', "{"]
    bad = decode.quarantine(decode.decode_messages(spark.createDataFrame(list(enumerate(texts)), MESSAGE_SCHEMA)))
    again = decode.decode_again(bad)
    assert [(r.seq, r.tip_amount) for r in decode.valid_rides(again).collect()] == [(0, 2.0)]
    left = decode.quarantine(again)
    assert {r.seq: r.error for r in left.collect()} == {1: "missing_event_time", 2: "malformed_json"}
    assert decode.valid_rides(decode.decode_again(left)).isEmpty()


def test_valid_plus_quarantined_is_every_message(spark):
    messages = spark.read.parquet(f"{folder('odd')}/ride_messages.parquet")
    decoded = decode.decode_messages(decode.one_per_seq(messages))
    valid = decode.valid_rides(decoded).select("seq")
    bad = decode.quarantine(decoded).select("seq")
    distinct = messages.select("seq").distinct()
    assert valid.count() + bad.count() == distinct.count()
    assert valid.unionByName(bad).exceptAll(distinct).count() == 0
    counts = {r.error: r.messages for r in decode.outcome_counts(decoded).collect()}
    assert sum(counts.values()) == distinct.count()
