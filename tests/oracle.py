"""Compare a Spark result with the reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame

RAW = ["raw_repositories", "raw_commits", "raw_pull_requests", "raw_issues", "raw_pull_request_events"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row: tuple) -> tuple:
    return tuple((x is None, str(type(x)), x if x is not None else 0) if not isinstance(x, tuple) else (False, "tuple", str(x)) for x in row)


def normalise(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str, digits: int = 6, columns: list[str] | None = None) -> None:
    """The Spark result equals the SQL result as a multiset, column names included."""
    cols, expected = duckdb_rows(sql, data_dir)
    assert df.columns == cols, f"columns differ:\n spark {df.columns}\n sql   {cols}"
    got = df.collect()
    if columns is not None:
        idx = [cols.index(c) for c in columns]
        got = [tuple(r[i] for i in idx) for r in got]
        expected = [tuple(r[i] for i in idx) for r in expected]
    g, e = normalise(got, digits), normalise(expected, digits)
    assert len(g) == len(e), f"row counts differ: spark {len(g)} sql {len(e)}"
    diff = [(a, b) for a, b in zip(g, e) if a != b]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
