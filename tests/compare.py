"""Helpers to compare a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["flight_records", "flight_revisions", "flight_files", "scheduled_flights", "airports", "early_corrections", "aircraft_legs"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with a view per table of `base_dir`, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return float(v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(r) for r in con.execute(sql).fetchall()]


def same_rows(a: list[tuple], b: list[tuple], digits: int = 6) -> tuple[bool, str]:
    """Multiset equality with floats rounded; returns (ok, message)."""
    ca = Counter(tuple(_norm(v, digits) for v in r) for r in a)
    cb = Counter(tuple(_norm(v, digits) for v in r) for r in b)
    if ca == cb:
        return True, ""
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    return False, f"{len(a)} vs {len(b)} rows; only spark: {only_a}; only duckdb: {only_b}"
