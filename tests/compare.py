"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("txn_lines", "sku_info", "sku_stock", "store_info", "store_msa", "dept_info")


def duck(folder: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, float, decimal.Decimal)):
        f = float(value)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.9g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def spark_rows(df):
    return [tuple(norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql, columns):
    quoted = ", ".join(f'"{c}"' for c in columns)
    rel = con.execute(f"SELECT {quoted} FROM ({sql})")
    return [tuple(norm(v) for v in row) for row in rel.fetchall()]


def assert_same(df, folder: str, sql: str):
    columns = df.columns
    got = spark_rows(df)
    want = duck_rows(duck(folder), sql, columns)
    g, w = Counter(got), Counter(want)
    missing = list((w - g).elements())[:5]
    extra = list((g - w).elements())[:5]
    assert not missing and not extra, f"{len(got)} vs {len(want)} rows; missing {missing}; extra {extra}"
    return got
