"""A plain-Python message decoder used only to check the Spark decoder."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

from ridepulse.schema import RIDE_FIELDS

_TIME_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
_UTC = dt.timezone.utc


class _Bad(Exception):
    pass


class _Obj(list):
    """The key-value pairs of a JSON object, in text order."""


class _Float(float):
    """A number that remembers how it was written."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number


def _reject_constant(name):
    raise ValueError(name)


def _parse(text):
    if text is None:
        return None
    try:
        obj = json.loads(text, object_pairs_hook=_Obj, parse_constant=_reject_constant, parse_float=_Float)
    except ValueError:
        return None
    return obj if isinstance(obj, _Obj) else None


def _number_text(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return repr(v)
    if isinstance(v, str):
        return v
    return None


def _to_double(v):
    s = _number_text(v)
    if s is None:
        raise _Bad()
    try:
        d = float(s.strip())
    except ValueError:
        raise _Bad() from None
    if math.isnan(d) or math.isinf(d):
        raise _Bad()
    return d


def _to_int(v):
    d = _to_double(v)
    i = int(d)
    if not -(2**31) <= i < 2**31:
        raise _Bad()
    return i


def _to_time(v):
    if isinstance(v, str) and _TIME_RE.match(v):
        try:
            return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S").replace(tzinfo=_UTC)
        except ValueError:
            raise _Bad() from None
    if isinstance(v, int) and not isinstance(v, bool):
        return dt.datetime(1970, 1, 1, tzinfo=_UTC) + dt.timedelta(milliseconds=v)
    raise _Bad()


def decode(text):
    """Return (fields dict or None, error)."""
    pairs = _parse(text)
    if pairs is None:
        return None, "malformed_json"
    names = {n.lower(): (n, k) for n, k in RIDE_FIELDS}
    given = {}
    for key, value in pairs:
        low = key.lower()
        if low not in names:
            return None, "unknown_field"
        given[low] = value
    out = {}
    bad = False
    missing = False
    for name, kind in RIDE_FIELDS:
        v = given.get(name.lower())
        try:
            if kind in ("int", "double"):
                if v is None:
                    out[name] = 0 if kind == "int" else 0.0
                else:
                    out[name] = _to_int(v) if kind == "int" else _to_double(v)
            elif kind == "string":
                if v is None:
                    out[name] = None
                elif isinstance(v, str):
                    out[name] = v
                elif isinstance(v, bool):
                    out[name] = "true" if v else "false"
                elif isinstance(v, (int, float)):
                    out[name] = getattr(v, "text", str(v))
                else:
                    raise _Bad()
            else:
                if v is None or (name == "tpep_dropoff_datetime" and isinstance(v, _Obj)):
                    out[name] = None
                    if name == "tpep_dropoff_datetime":
                        missing = True
                else:
                    out[name] = _to_time(v)
        except _Bad:
            bad = True
    if bad:
        return None, "bad_value"
    if missing:
        return None, "missing_event_time"
    return out, None
