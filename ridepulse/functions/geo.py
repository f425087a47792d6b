"""Reading stored zone locations and bucketing them on a geohash grid."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard geohash alphabet: 32 symbols, five bits each.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

# A number possibly wrapped in a type name, as some writers store floats:
# "np.float64(40.77)" reads as 40.77.
_WRAPPED = r"[A-Za-z_][A-Za-z0-9_.]*\(([^()]*)\)"


def location_lat_lon(location: Column) -> tuple[Column, Column]:
    """(lat, lon) doubles from a ``"lat,lon"`` text; null when it does not read as two numbers."""
    plain = F.regexp_replace(location, _WRAPPED, "$1")
    parts = F.split(plain, ",")
    ok = F.size(parts) == 2
    lat = F.when(ok, F.trim(parts[0]).try_cast("double"))
    lon = F.when(ok, F.trim(parts[1]).try_cast("double"))
    return lat, lon


def _half(side: str, upper: bool) -> str:
    """A bisection step on ``side`` ('lon' or 'lat') keeping the upper or lower half."""
    mid = f"(acc.lo_{side} + acc.hi_{side}) / 2"
    fields = {
        "lo_lon": "acc.lo_lon",
        "hi_lon": "acc.hi_lon",
        "lo_lat": "acc.lo_lat",
        "hi_lat": "acc.hi_lat",
    }
    fields[f"lo_{side}" if upper else f"hi_{side}"] = mid
    bits = "shiftleft(acc.bits, 1) | 1" if upper else "shiftleft(acc.bits, 1)"
    parts = ", ".join(f"'{k}', {v}" for k, v in fields.items())
    return f"named_struct({parts}, 'bits', {bits})"


def geohash(lat_col: str, lon_col: str, precision: int = 5) -> Column:
    """The standard geohash of columns ``lat_col``/``lon_col`` with ``precision`` characters.

    Bits alternate starting with longitude; each halves the interval and takes
    the upper half when the value is at or above the midpoint, exactly as the
    bisection is defined, so values on a cell boundary land where they should.
    Null when either coordinate is null or out of range.
    """
    if not 1 <= precision <= 12:
        raise ValueError("geohash precision must be 1 to 12")
    nbits = 5 * precision
    lat, lon = f"`{lat_col}`", f"`{lon_col}`"
    step = (
        "(acc, i) -> CASE WHEN i % 2 = 0 THEN "
        f"CASE WHEN {lon} >= (acc.lo_lon + acc.hi_lon) / 2 THEN {_half('lon', True)} ELSE {_half('lon', False)} END "
        f"ELSE CASE WHEN {lat} >= (acc.lo_lat + acc.hi_lat) / 2 THEN {_half('lat', True)} ELSE {_half('lat', False)} END END"
    )
    bits = (
        f"aggregate(sequence(0, {nbits - 1}), "
        "named_struct('lo_lon', -180.0D, 'hi_lon', 180.0D, 'lo_lat', -90.0D, 'hi_lat', 90.0D, 'bits', 0L), "
        f"{step}, acc -> acc.bits)"
    )
    chars = (
        f"concat_ws('', transform(sequence(0, {precision - 1}), j -> "
        f"substr('{GEOHASH_ALPHABET}', cast(shiftright({bits}, 5 * ({precision - 1} - j)) & 31 AS INT) + 1, 1)))"
    )
    valid = f"{lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180"
    return F.expr(f"CASE WHEN {valid} THEN {chars} END")
