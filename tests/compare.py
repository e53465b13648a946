"""Helpers to compare a Spark result with reference SQL run on DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd


def data_dir(name: str) -> str:
    """A test-data folder (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


LANDING_TABLES = (
    "utility1_service_points",
    "utility1_meters",
    "utility1_intervals",
    "utility2_service_points",
    "utility2_meters",
    "utility2_intervals",
)


def duckdb_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LANDING_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bool,)):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql: str, columns: list[str]) -> list[tuple]:
    res = con.sql(sql)
    names = res.columns
    data = res.fetchall()
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in data), key=_key)


def same(spark_rows, sql_rows) -> bool:
    """Whether the sorted rows are equal; sums in another order may round to neighbouring sixth places."""
    def equal(a, b) -> bool:
        return a == b or isinstance(a, float) and isinstance(b, float) and abs(a - b) < 1.5e-6

    return len(spark_rows) == len(sql_rows) and all(all(map(equal, a, b)) for a, b in zip(spark_rows, sql_rows))


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    a, b = set(spark_rows), set(sql_rows)
    only_a = sorted(a - b, key=_key)[:limit]
    only_b = sorted(b - a, key=_key)[:limit]
    return (
        f"spark rows={len(spark_rows)} sql rows={len(sql_rows)}\n"
        f"only in spark: {only_a}\nonly in sql: {only_b}"
    )
