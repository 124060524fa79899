"""Compare a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "teams",
    "codes",
    "vat_rates",
    "monthly_targets",
    "workers",
    "accounts",
    "agreements",
    "instalments",
    "receipts",
    "follow_ups",
    "legal_cases",
    "feedback",
)


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in TABLES:
        path = os.path.join(source_dir, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral_value() else value.quantize(decimal.Decimal("0.0001")).normalize()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def normalized(rows, names, columns) -> Counter:
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rows)


def compare(spark_df, source_dir: str, sql: str) -> tuple[Counter, Counter]:
    """Rows only in Spark's result, and rows only in DuckDB's."""
    names, expected = duckdb_rows(source_dir, sql)
    columns = spark_df.columns
    got = normalized([tuple(r) for r in spark_df.collect()], columns, columns)
    want = normalized(expected, names, columns)
    return got - want, want - got
