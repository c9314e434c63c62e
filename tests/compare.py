"""Comparing query results from Spark and DuckDB as multisets of rows."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb


def normalize(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return _num(float(v))
    if isinstance(v, float):
        return _num(v)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, date):
        return v
    if hasattr(v, "asDict"):
        return tuple(sorted((k, normalize(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((str(k), normalize(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    return v


def _num(x: float):
    if math.isnan(x) or math.isinf(x):
        return x
    return float(f"{x:.9g}")


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    import os

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con


def assert_same_rows(spark_df, con, sql: str) -> None:
    """The Spark result equals the DuckDB result as a multiset, columns by name."""
    names, expected = duck_rows(con, sql)
    got_names = spark_df.columns
    assert got_names == names, f"columns differ: {got_names} vs {names}"
    got = sorted((tuple(normalize(x) for x in r) for r in spark_df.collect()), key=_key)
    want = sorted((tuple(normalize(x) for x in r) for r in expected), key=_key)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"rows differ:\n  spark:  {g}\n  duckdb: {w}"
