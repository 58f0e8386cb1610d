"""Comparison of Spark results with SQL statements of the same result."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("snapshots", "deliveries", "enrolment_changes", "providers", "allowances")


def duckdb_rows(data_dir: str, sql: str, columns: list[str] | None = None) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    if columns is not None:
        idx = [names.index(c) for c in columns]
        rows = [tuple(r[i] for i in idx) for r in rows]
    return rows


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    return v


def as_multiset(rows: list[tuple], digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_df, data_dir: str, sql: str, digits: int = 6) -> None:
    cols = spark_df.columns
    got = as_multiset(spark_rows(spark_df), digits)
    want = as_multiset(duckdb_rows(data_dir, sql, cols), digits)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected; "
            f"unexpected {extra}; missing {missing}"
        )
