"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["trips", "ride_messages", "tip_history", "zone_geojson", "latest_kv"]
PACKAGE = Path(__file__).resolve().parent.parent / "ridepulse"


def sql_files() -> dict[str, Path]:
    """Every DuckDB SQL file in the package, by the report it states."""
    return {p.stem: p for p in sorted(PACKAGE.rglob("*.sql"))}


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(f"SELECT * FROM ({sql}) AS q")
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    exprs = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            exprs.append(F.unix_micros(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            exprs.append(F.col(f.name).cast("string").alias(f.name))
        else:
            exprs.append(F.col(f.name))
    rows = df.select(*exprs).collect()
    return list(df.columns), [tuple(_norm(v) for v in r) for r in rows]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        delta = v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(got: tuple[list[str], list[tuple]], want: tuple[list[str], list[tuple]]) -> None:
    """Equal as multisets of rows, floats within a small tolerance; columns by name."""
    gcols, grows = got
    wcols, wrows = want
    assert sorted(gcols) == sorted(wcols), (gcols, wcols)
    order = [gcols.index(c) for c in wcols]
    grows = [tuple(r[i] for i in order) for r in grows]
    assert len(grows) == len(wrows), f"{len(grows)} rows, expected {len(wrows)}"
    grows.sort(key=_key)
    wrows.sort(key=_key)
    bad = [(g, w) for g, w in zip(grows, wrows) if not all(_close(a, b) for a, b in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
