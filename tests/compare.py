"""Bag comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

from reviewlake.schemas import FEEDS


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return round(value, 6) + 0.0
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6) + 0.0
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    return value


def bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in rows)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
