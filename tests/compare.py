"""Result comparison between Spark and DuckDB."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb

TABLES = ("dns_events", "dns_archive", "dns_packets", "capture_frames", "event_log")


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "is_integer") and not isinstance(v, int):
        return round(float(v), 9)
    return v


def spark_rows(df):
    return [norm(tuple(r)) for r in df.collect()]


def duck_rows(con, sql):
    return [norm(tuple(r)) for r in con.execute(sql).fetchall()]


def same_rows(a, b, ordered=False):
    if ordered:
        return a == b
    return sorted(a, key=repr) == sorted(b, key=repr)
