"""Comparing a Spark result with SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["courses", "lessons", "learners", "enrollments", "lesson_views", "users_raw",
          "learner_changes", "shop_orders", "activity_log", "feed_lines", "api_pages"]


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(df, tables_dir: str, sql: str) -> None:
    """The Spark frame and the SQL agree on column names and on rows as a multiset."""
    cols, expected = duck_rows(tables_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = normalized(df.collect())
    want = normalized(expected)
    assert len(got) == len(want), (len(got), len(want))
    got_set, want_set = set(got), set(want)
    missing = [r for r in want if r not in got_set][:3]
    extra = [r for r in got if r not in want_set][:3]
    assert got == want, {"missing": missing, "extra": extra}
