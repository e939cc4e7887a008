"""Runs equivalent SQL in DuckDB over a dataset folder and compares with a DataFrame."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normal(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    return value


def same_rows(df, folder: str, sql: str) -> tuple[bool, str]:
    cols, expected = duckdb_rows(folder, sql)
    got = [tuple(normal(r[c]) for c in cols) for r in df.select(*cols).collect()]
    want = [tuple(normal(v) for v in r) for r in expected]
    a, b = Counter(got), Counter(want)
    if a == b:
        return True, ""
    return False, f"only in query: {list((a - b).elements())[:3]}; only in SQL: {list((b - a).elements())[:3]}"
