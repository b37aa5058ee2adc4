"""Compare a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["arrivals", "land_temperatures", "country_codes", "sas_countries", "airport_codes",
          "port_patches", "city_demographics", "blob_manifest", "blob_listing", "crm_accounts"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_duck(con, sql: str, columns: list[str]):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    got = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in got), key=_key)


def rows_of_spark(df, columns: list[str]):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()), key=_key)


def _same(a, b) -> bool:
    """Whether two rounded values agree; sums in another order can round to neighbouring last digits."""
    return a == b or (isinstance(a, float) and isinstance(b, float) and abs(a - b) < 1.5e-6)


def assert_same(df, con, sql: str, columns: list[str] | None = None):
    columns = columns or df.columns
    a = rows_of_spark(df, columns)
    b = rows_of_duck(con, sql, columns)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert all(map(_same, x, y)), f"first difference:\n spark {x}\n duck  {y}"
