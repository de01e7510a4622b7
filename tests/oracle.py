"""Comparing a job's rows with the rows of its reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "weblogs", "log_lines", "fragment_records", "word_lines", "wide_cells", "cell_puts",
    "row_changes", "row_requests", "column_families", "trades", "trade_ops",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (dt.date,)):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return json.dumps({str(k): norm(x) for k, x in sorted(v.items())}, sort_keys=True)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    out = []
    for r in df.collect():
        out.append(tuple(norm(x.asDict(recursive=True) if hasattr(x, "asDict") else x) for x in r))
    return Counter(out)


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(norm(x) for x in row) for row in con.sql(sql).fetchall())


def assert_same(df, con, sql: str) -> None:
    got, want = spark_rows(df), duck_rows(con, sql)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ: {sum(got.values())} vs {sum(want.values())}\nextra={extra}\nmissing={missing}")
