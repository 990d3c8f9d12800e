"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("yellow_tripdata", "green_tripdata", "feed_lines", "trip_arrivals", "lineitem")


def duck_rows(sql: str, source_dir: str, tables=TABLES) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over views of the Parquet tables in ``source_dir``."""
    con = duckdb.connect()
    try:
        for t in tables:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, [tuple(r) for r in cur.fetchall()]
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return float(v) if v != v.to_integral_value() else int(v)
    if isinstance(v, int):
        return v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat(sep=" ") if isinstance(v, dt.datetime) else v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= 1e-9 * max(abs(a), abs(b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= 1e-9 * max(abs(a), abs(b), 1)
    return a == b


def same_rows(spark_rows, duck: list[tuple]) -> tuple[bool, str]:
    """Whether two row collections are equal as multisets (floats to 1e-9 relative)."""
    left, right = normalise(spark_rows), normalise(duck)
    if len(left) != len(right):
        return False, f"row count {len(left)} != {len(right)}"
    for i, (x, y) in enumerate(zip(left, right)):
        if len(x) != len(y) or not all(close(a, b) for a, b in zip(x, y)):
            return False, f"row {i}: {x} != {y}"
    return True, ""
