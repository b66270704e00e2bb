"""Compare a Spark result with the same query run by DuckDB over the stored tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

from clinicflow.sources.schemas import TABLES


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(spark_df):
    return sorted((tuple(_norm(x) for x in r) for r in spark_df.collect()), key=_key)


def duck_rows(data_dir: str, sql: str):
    con = duck(data_dir)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    rows = res.fetchall()
    return cols, sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_matches(spark_df, data_dir: str, sql: str):
    cols, expected = duck_rows(data_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = rows_of(spark_df)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)
