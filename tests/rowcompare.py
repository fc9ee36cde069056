"""Compare a Spark result with rows of a DuckDB query, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from leaselens.sources.tables import SCHEMAS


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _coarse(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _key(row):
    return repr(_coarse(row))


def _close(a, b) -> bool:
    """Equal values, with floats equal up to a relative or absolute 1e-9."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_df, con, sql: str, limit_report: int = 5):
    """Return a list of differences (empty when the two results hold the same rows)."""
    rel = con.sql(sql)
    duck_cols = [c for c in rel.columns]
    spark_cols = spark_df.columns
    problems = []
    if duck_cols != spark_cols:
        problems.append(f"columns differ: spark={spark_cols} duckdb={duck_cols}")
        return problems
    left = sorted((tuple(_norm(x) for x in r) for r in spark_df.collect()), key=_key)
    right = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=_key)
    if len(left) == len(right) and all(_close(a, b) for a, b in zip(left, right)):
        return problems
    if len(left) != len(right):
        problems.append(f"row counts differ: spark={len(left)} duckdb={len(right)}")
    left_set, right_set = set(map(_coarse, left)), set(map(_coarse, right))
    missing = [r for r in right if _coarse(r) not in left_set]
    extra = [r for r in left if _coarse(r) not in right_set]
    for r in missing[:limit_report]:
        problems.append(f"only in duckdb: {r}")
    for r in extra[:limit_report]:
        problems.append(f"only in spark: {r}")
    if not problems:
        pairs = [(a, b) for a, b in zip(left, right) if not _close(a, b)]
        problems += [f"values differ: spark={a} duckdb={b}" for a, b in pairs[:limit_report]]
    return problems
