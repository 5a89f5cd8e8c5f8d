"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("change_messages", "trip_messages", "src_customers", "src_drivers", "zones", "health_runs",
          "offset_marks")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), repr(x)) for x in row)


def normalise(rows, digits: int = 9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(spark_df, sql: str, folder: str, digits: int = 9, ordered: bool = False):
    con = duck(folder)
    rel = con.sql(sql)
    want_cols = list(rel.columns)
    want = rel.fetchall()
    got = spark_rows(spark_df)
    assert list(spark_df.columns) == want_cols, (spark_df.columns, want_cols)
    if ordered:
        # Rows must come newest first by the first column; rows tied on it
        # may come in any order.
        firsts = [r[0] for r in got]
        assert all(a >= b for a, b in zip(firsts, firsts[1:])), "not in descending order"
    g, w = normalise(got, digits), normalise(want, digits)
    if g != w:
        missing = [r for r in w if r not in g][:5]
        extra = [r for r in g if r not in w][:5]
        raise AssertionError(f"{len(g)} rows vs {len(w)} expected; missing {missing}; extra {extra}")
