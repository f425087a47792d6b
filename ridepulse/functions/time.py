"""Durations given as text, such as ``"1 hour"`` or ``"30 minutes"``."""

from __future__ import annotations

import re

_UNITS_US = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 7 * 86_400_000_000,
}


def interval_micros(text: str) -> int:
    """Length in microseconds of a duration such as ``"10 seconds"`` or ``"1 hour 30 minutes"``."""
    parts = re.findall(r"(-?\d+)\s*([a-zA-Z]+)", text)
    if not parts:
        raise ValueError(f"not a duration: {text!r}")
    total = 0
    for amount, unit in parts:
        key = unit.lower().rstrip("s")
        if key not in _UNITS_US:
            raise ValueError(f"unknown unit in duration {text!r}")
        total += int(amount) * _UNITS_US[key]
    return total
