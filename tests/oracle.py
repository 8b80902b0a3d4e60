"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "mail_events", "subscribers", "subscriber_locales", "optin_prefs", "view_totals",
    "customer_accounts", "segment_targets", "campaigns", "mailing_lists", "trigger_requests",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    rel = duck(data_dir).sql(sql)
    return list(rel.columns), [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def assert_same(df, data_dir: str, sql: str, ordered: bool = False) -> int:
    """Equal column names and equal rows (as multisets unless ``ordered``)."""
    cols, expected = rows_of_sql(data_dir, sql)
    got = rows_of_spark(df)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    if ordered:
        assert got == expected
    else:
        missing = Counter(expected) - Counter(got)
        extra = Counter(got) - Counter(expected)
        assert not missing and not extra, (
            f"{len(got)} vs {len(expected)} rows; missing {list(missing.items())[:5]}, "
            f"extra {list(extra.items())[:5]}")
    return len(got)
