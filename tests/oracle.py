"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import math
from datetime import datetime

import duckdb

TABLES = ("observations", "points", "archive_lines", "meteo_messages")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows(result) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in result), key=_key)


def assert_same(spark_df, con, sql: str) -> int:
    got = rows(spark_df.collect())
    exp = rows(con.execute(sql).fetchall())
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert g == e, f"first difference: {g} != {e}"
    return len(got)
