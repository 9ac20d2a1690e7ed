"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pandas as pd


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (datetime.datetime, pd.Timestamp)):
        ts = pd.Timestamp(v)
        return str(ts.tz_localize(None) if ts.tzinfo else ts)
    if isinstance(v, datetime.date):
        return str(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_as_sql(df, sql: str, con: duckdb.DuckDBPyConnection) -> None:
    """``df`` has the SQL's column names and, as a bag, its rows."""
    cur = con.execute(sql)
    names = [c[0] for c in cur.description]
    expected = normalised(cur.fetchall())
    assert df.columns == names
    got = normalised(tuple(r) for r in df.collect())
    if got != expected:
        extra = sorted(set(got) - set(expected), key=repr)[:3]
        missing = sorted(set(expected) - set(got), key=repr)[:3]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; only in Spark: {extra}; only in SQL: {missing}"
        )
