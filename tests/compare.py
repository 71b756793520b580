"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import duckdb

TABLES = ("observations", "experiments", "variables", "policies", "request_lines", "assignment_propensities")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        if f == 0:
            return 0.0
        return f
    if isinstance(v, (datetime, date, str)):
        return v
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _coarse(v):
    if isinstance(v, float):
        return float(f"{v:.6g}")
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _key(row):
    return repr(_coarse(row))


def spark_rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str):
    return sorted((tuple(norm(x) for x in r) for r in con.sql(sql).fetchall()), key=_key)


def close(a, b) -> bool:
    """Equal, with doubles compared to 1e-9 relative."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, con, sql: str, name: str = ""):
    got = spark_rows(df)
    want = duck_rows(con, sql)
    if len(got) != len(want) or not all(close(g, w) for g, w in zip(got, want)):
        gs, ws = {_key(r) for r in got}, {_key(r) for r in want}
        extra = [r for r in got if _key(r) not in ws][:5]
        missing = [r for r in want if _key(r) not in gs][:5]
        raise AssertionError(
            f"{name}: {len(got)} rows vs {len(want)} expected\n only in Spark: {extra}\n only in SQL: {missing}"
        )
