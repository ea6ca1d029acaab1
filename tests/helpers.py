"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import json
import math
import os

import duckdb
from pyspark.sql import Row

TABLES = ["job_log_lines", "job_messages", "log_entries", "points", "left_records", "right_records",
          "mixed_records", "avro_files", "transfer_requests", "remote_files", "earlier_listing"]


def canon(v):
    """A hashable, order-free canonical form of a value."""
    if isinstance(v, Row):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "isoformat"):
        from datetime import timezone
        if getattr(v, "tzinfo", None) is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def multiset(rows) -> list:
    return sorted((canon(r) for r in rows), key=lambda r: json.dumps(r, default=str))


def assert_same(spark_df, duck_cols, duck_rows):
    assert spark_df.columns == list(duck_cols), (spark_df.columns, duck_cols)
    got = multiset(spark_df.collect())
    want = multiset(duck_rows)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        got_set, want_set = set(got), set(want)
        missing = [r for r in want if r not in got_set][:5]
        extra = [r for r in got if r not in want_set][:5]
        raise AssertionError({"missing": missing, "extra": extra})
