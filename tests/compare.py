"""Order-insensitive comparison of result rows, with a tolerance for floating point."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["usage_log", "legacy_entries", "submissions", "edit_requests", "delete_requests",
          "duplicate_requests", "app_settings", "log_arrivals", "entry_changes", "draft_changes"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(expected, actual, limit: int = 5) -> str:
    e, a = as_multiset(expected), as_multiset(actual)
    missing = list((e - a).elements())[:limit]
    extra = list((a - e).elements())[:limit]
    n_missing, n_extra = sum((e - a).values()), sum((a - e).values())
    return f"missing {n_missing}: {missing}\nextra {n_extra}: {extra}"
