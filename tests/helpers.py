"""Comparison of Spark results with DuckDB over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("transfers", "transfer_feed", "accounts", "rule_settings", "case_reviews")


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in tuple(r)) for r in rows)


def assert_same_rows(spark_df, expected_rows, columns=None):
    cols = columns or spark_df.columns
    got = normalized(spark_df.select(*cols).collect())
    want = normalized(expected_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"missing {len(missing)}: {list(missing)[:5]}\nextra {len(extra)}: {list(extra)[:5]}"
    )
