"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["sites", "site_aliases", "aqi_readings", "weather_readings", "traffic_readings", "uv_readings",
          "payloads", "feed_messages", "aqi_history", "prediction_log", "model_metadata"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value, places: int = 6):
    """Comparable form of one value: floats to significant digits, containers recursively."""
    if value is None:
        return ("~null",)
    if isinstance(value, bool):
        return int(value)
    if isinstance(value, float):
        if math.isnan(value):
            return ("~nan",)
        return float(f"{value:.{places}g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.{places}g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if hasattr(value, "asDict"):
        return norm(value.asDict(recursive=True), places)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v, places)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, places) for v in value)
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_rows(left: list[tuple], right: list[tuple], places: int = 6) -> tuple[bool, str]:
    a = sorted((norm(r, places) for r in left), key=repr)
    b = sorted((norm(r, places) for r in right), key=repr)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            return False, f"first difference:\n  spark:  {x}\n  oracle: {y}"
    return True, ""


def assert_matches_sql(df, sql: str, root: str, places: int = 6) -> None:
    con = duck(root)
    expected = con.execute(sql).fetchall()
    ok, msg = same_rows(rows_of(df), expected, places)
    assert ok, msg
