"""Helpers to compare a Spark result with a reference result.

Rows are compared as multisets: both sides are normalised (floats rounded to
a relative tolerance, dates and timestamps as text) and sorted.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("price_history", "price_monthly", "price_releases", "inflation_rates")


def duckdb_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        if v == 0:
            return (2, "0")
        return (2, f"{v:.{digits}g}")
    if isinstance(v, int):
        return (2, f"{float(v):.{digits}g}") if abs(v) > 2**53 else (2, f"{float(v):.{digits}g}")
    if isinstance(v, (dt.date, dt.datetime)):
        return (3, v.isoformat())
    return (4, str(v))


def normalise(rows, digits: int = 9) -> list[tuple]:
    return sorted(tuple(_norm(v, digits) for v in row) for row in rows)


def compare(spark_rows, ref_rows, digits: int = 9) -> tuple[bool, str]:
    a, b = normalise(spark_rows, digits), normalise(ref_rows, digits)
    if a == b:
        return True, ""
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} reference {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    return False, f"{len(diffs)} rows differ, first: spark {diffs[0][0]} reference {diffs[0][1]}"
