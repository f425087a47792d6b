"""Writing doubles as the shortest text that reads back as the same double.

Stored documents and messages carry amounts and coordinates as text. The JVM's
``Double.toString`` on Java 17 sometimes writes more digits than needed
(``2.82879384806159008E17``), so the digits come from Python's ``repr``, which
is always the shortest round-trip form. The conversion is a vectorised pandas
UDF over Arrow batches; nulls and NaN are handled in Spark around it.
"""

from __future__ import annotations

import math
import sys
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


# Ship these helpers to Python workers by value, so executors need no copy
# of the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _digits_and_point(x: float) -> tuple[str, int]:
    """Shortest significant digits of ``|x|`` and the decimal point position.

    ``|x| = 0.<digits> * 10**point``.
    """
    t = Decimal(repr(abs(x))).as_tuple()
    digits = "".join(str(d) for d in t.digits)
    point = len(digits) + t.exponent
    stripped = digits.lstrip("0")
    point -= len(digits) - len(stripped)
    return stripped.rstrip("0") or "0", point


def jvm_style_text(x: float) -> str:
    """Shortest digits in the JVM's layout: plain for 1e-3 <= |x| < 1e7, else ``d.dddE<n>``."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    sign = "-" if math.copysign(1.0, x) < 0 else ""
    if x == 0:
        return sign + "0.0"
    digits, point = _digits_and_point(x)
    if 1e-3 <= abs(x) < 1e7:
        if point <= 0:
            body = "0." + "0" * (-point) + digits
        elif point >= len(digits):
            body = digits + "0" * (point - len(digits)) + ".0"
        else:
            body = digits[:point] + "." + digits[point:]
    else:
        body = digits[0] + "." + (digits[1:] or "0") + "E" + str(point - 1)
    return sign + body


def plain_text(x: float) -> str:
    """Shortest digits written as a plain decimal (``40.75``, ``-74.0``), never with an exponent."""
    if math.isnan(x) or math.isinf(x):
        return jvm_style_text(x)
    text = repr(x)
    if "e" not in text and "E" not in text:
        return text
    sign = "-" if math.copysign(1.0, x) < 0 else ""
    digits, point = _digits_and_point(x)
    if point <= 0:
        return sign + "0." + "0" * (-point) + digits
    if point >= len(digits):
        return sign + digits + "0" * (point - len(digits)) + ".0"
    return sign + digits[:point] + "." + digits[point:]


@pandas_udf(T.StringType())
def _jvm_style_udf(values: pd.Series) -> pd.Series:
    return values.map(jvm_style_text)


@pandas_udf(T.StringType())
def _plain_udf(values: pd.Series) -> pd.Series:
    return values.map(plain_text)


def _guarded(udf, col: Column) -> Column:
    x = col.cast("double")
    return F.when(x.isNull(), F.lit(None).cast("string")).when(F.isnan(x), F.lit("NaN")).otherwise(udf(x))


def double_text(col: Column) -> Column:
    """Shortest round-trip text of a double in the JVM layout (``6.0``, ``1.0E7``, ``-2.0E-14``)."""
    return _guarded(_jvm_style_udf, col)


def coordinate_text(col: Column) -> Column:
    """Shortest round-trip text of a coordinate as a plain decimal."""
    return _guarded(_plain_udf, col)
