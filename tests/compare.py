"""Compare a Spark result with a DuckDB statement over the same input tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def duck_rows(root: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    rows = rel.fetchall()
    idx = [cols.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rows]


def spark_rows(df):
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def assert_same(df, root: str, sql: str, limit_diff: int = 10):
    """Assert the Spark DataFrame and the DuckDB statement return the same multiset of rows."""
    got = sorted(spark_rows(df), key=_key)
    want = sorted(duck_rows(root, sql, df.columns), key=_key)
    if got != want:
        gs, ws = set(got), set(want)
        only_spark = [r for r in got if r not in ws][:limit_diff]
        only_duck = [r for r in want if r not in gs][:limit_diff]
        raise AssertionError(
            f"spark rows {len(got)} vs duckdb rows {len(want)}\n"
            f"only in spark: {only_spark}\nonly in duckdb: {only_duck}")
