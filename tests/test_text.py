"""Shortest round-trip text of doubles."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridepulse.functions.text import coordinate_text, double_text, jvm_style_text, plain_text


def test_jvm_layout_examples():
    assert jvm_style_text(6.0) == "6.0"
    assert jvm_style_text(4.04) == "4.04"
    assert jvm_style_text(12.35) == "12.35"
    assert jvm_style_text(1e7) == "1.0E7"
    assert jvm_style_text(1e-13) == "1.0E-13"
    assert jvm_style_text(-2e-14) == "-2.0E-14"
    assert jvm_style_text(0.001) == "0.001"
    assert jvm_style_text(9999999.999999998) == "9999999.999999998"
    assert jvm_style_text(2.82879384806159e17) == "2.82879384806159E17"
    assert jvm_style_text(1e23) == "1.0E23"
    assert jvm_style_text(0.0) == "0.0"
    assert jvm_style_text(-0.0) == "-0.0"
    assert jvm_style_text(100.0) == "100.0"
    assert jvm_style_text(123456.0) == "123456.0"


def test_plain_examples():
    assert plain_text(40.75) == "40.75"
    assert plain_text(-74.0) == "-74.0"
    assert plain_text(1e-5) == "0.00001"
    assert plain_text(40.770655000000005) == "40.770655000000005"


@settings(max_examples=500, deadline=None)
@given(st.floats(allow_nan=False, allow_infinity=False))
def test_round_trip_and_shortest(x):
    text = jvm_style_text(x)
    assert float(text) == x
    digits = text.lstrip("-").split("E")[0].replace(".", "").strip("0")
    assert len(digits) <= len(repr(abs(x)).split("e")[0].replace(".", "").strip("0")) or digits == ""
    assert float(plain_text(x)) == x


def test_spark_columns(spark):
    df = spark.createDataFrame([(1e7,), (None,), (float("nan"),), (2.5,)], "x double")
    got = [tuple(r) for r in df.select(double_text(F.col("x")), coordinate_text(F.col("x"))).collect()]
    assert got == [("1.0E7", "10000000.0"), (None, None), ("NaN", "NaN"), ("2.5", "2.5")]
    assert not any(isinstance(v, float) and math.isnan(v) for row in got for v in row)
