"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("request_feed", "landed_pages", "stored_requests", "legacy_requests", "load_runs")


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables, under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (int, bool, str, dt.date)):
        return v
    return v


def norm_rows(rows):
    return [tuple(norm_value(v) for v in r) for r in rows]


def sort_key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def diff(spark_rows, duck_rows, ordered: bool = False, limit: int = 5) -> str | None:
    """None when equal, else a short description of the difference."""
    a = norm_rows(spark_rows)
    b = norm_rows(duck_rows)
    if not ordered:
        a = sorted(a, key=sort_key)
        b = sorted(b, key=sort_key)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"spark {len(a)} rows vs duckdb {len(b)} rows; only spark: {only_a}; only duckdb: {only_b}"
