"""Helpers to compare Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck(raw_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``raw_dir`` as a view under its name."""
    con = duckdb.connect()
    for path in glob.glob(f"{raw_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return ("num", Decimal(repr(round(v, 9))).normalize())
    if isinstance(v, (int, Decimal)):
        return ("num", Decimal(v).normalize())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(rows) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in rows]


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = Counter(rows_of(spark_rows)), Counter(rows_of(duck_rows))
    only_a, only_b = a - b, b - a
    if not only_a and not only_b:
        return ""
    return (f"spark-only {sum(only_a.values())}: {list(only_a)[:limit]}\n"
            f"reference-only {sum(only_b.values())}: {list(only_b)[:limit]}")
