"""Compare a query's rows with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

from quarry.sources.tables import ALL_TABLES, table_path


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ALL_TABLES:
        path = table_path(data_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if isinstance(v, Decimal):
        return round(float(v), places)
    if isinstance(v, float):
        return round(v, places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in rows)


def assert_same_rows(df, sql: str, data_dir: str, places: int = 6, ordered: bool = False) -> None:
    got = [tuple(r) for r in df.collect()]
    want = duck(data_dir).execute(sql).fetchall()
    g, w = normalize(got, places), normalize(want, places)
    if g != w:
        missing = list((w - g).items())[:5]
        extra = list((g - w).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(g.values())} got vs {sum(w.values())} expected; "
            f"missing {missing}; unexpected {extra}"
        )
