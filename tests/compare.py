"""Helpers to compare Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "policies", "primary_txns", "other_txns", "rating", "audits", "loans", "payments",
    "reconciliation", "deals", "leads", "lead_history", "gl", "cash", "balances", "lead_counts",
]


def run_duckdb(sql: str, source_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def as_sorted(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=key)


def assert_same(spark_df, sql: str, source_dir: str):
    cols, duck_rows = run_duckdb(sql, source_dir)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = as_sorted([tuple(r) for r in spark_df.collect()])
    want = as_sorted(duck_rows)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
