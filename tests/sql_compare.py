"""Compare a DataFrame with the result of reference SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

TABLES = ("monthly_files", "sold_rows", "listing_rows", "weekly_rates", "district_areas")


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else repr(v + 0.0)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list:
    """Rows as sortable tuples (floats by exact repr, structs and arrays as tuples)."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duck_connection(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def assert_same_as_sql(df, sql: str, folder: str) -> None:
    """``df`` holds exactly the rows (any order) and column names of ``sql`` over ``folder``."""
    rows = df.collect()
    res = duck_connection(folder).execute(sql)
    names = [d[0] for d in res.description]
    expected = res.fetchall()
    assert [c.lower() for c in df.columns] == [c.lower() for c in names]
    got, want = normalized(rows), normalized(expected)
    if got != want:
        only_got = sorted(set(got) - set(want), key=repr)[:3]
        only_want = sorted(set(want) - set(got), key=repr)[:3]
        pytest.fail(f"{len(got)} rows vs {len(want)} expected; only in result: {only_got}; "
                    f"only expected: {only_want}")
