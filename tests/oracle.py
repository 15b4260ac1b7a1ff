"""Compare a job's DataFrame with its reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import os

import duckdb

TABLES = [
    "guide_pages", "raw_listings", "snapshots", "channel_aliases", "comp_aliases",
    "team_aliases", "event_catalog", "catalog_loads", "broadcasts", "responses",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(df) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in row) for row in df.collect())


def sql_rows(root: str, sql: str) -> tuple[list[str], collections.Counter]:
    rel = duck(root).sql(sql)
    return rel.columns, collections.Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


def assert_matches_sql(df, root: str, sql: str) -> None:
    columns, expected = sql_rows(root, sql)
    assert df.columns == columns, (df.columns, columns)
    actual = rows_of(df)
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
