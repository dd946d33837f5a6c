"""Run reference SQL in DuckDB and compare its rows with Spark's."""

import math
import os
from collections import Counter
from datetime import datetime, timezone

import duckdb

TABLES = ["subscriptions", "feed_frames", "trade_log", "delivery_reports", "trade_records"]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, datetime):
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df):
    # PySpark returns timestamps as naive datetimes in the Python process's local zone.
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql):
    # DuckDB returns naive TIMESTAMP values in UTC.
    out = []
    for row in con.execute(sql).fetchall():
        vals = []
        for v in row:
            if isinstance(v, datetime) and v.tzinfo is None:
                v = v.replace(tzinfo=timezone.utc)
            vals.append(_norm(v))
        out.append(tuple(vals))
    return out


def assert_same_rows(got, want):
    g, w = Counter(got), Counter(want)
    missing = list((w - g).elements())[:5]
    extra = list((g - w).elements())[:5]
    assert not missing and not extra, f"missing {missing} extra {extra} (got {len(got)} want {len(want)})"
