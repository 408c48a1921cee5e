"""Compare a Spark result with a reference SQL query run by DuckDB over the
same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, dict_is_map: bool = True):
    """Comparable form of a value. Spark returns maps as dicts and structs as
    rows; DuckDB returns both as dicts, so its caller says which it is."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (dt.date, str)):
        return v
    if isinstance(v, dict):
        if dict_is_map:
            # Maps are unordered: compare their (key, value) pairs sorted by key.
            return tuple(sorted(((_norm(k), _norm(x)) for k, x in v.items()), key=repr))
        return tuple(_norm(x, dict_is_map) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, dict_is_map) for x in v)
    return v


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()], list(df.columns)


def sql_rows(sql: str, data_dir: str):
    con = duck(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    is_map = [str(d[1]).upper().startswith("MAP") for d in cur.description]
    return [tuple(_norm(x, m) for x, m in zip(r, is_map)) for r in cur.fetchall()], cols


def assert_same(df, sql: str, data_dir: str, min_rows: int = 1):
    got, got_cols = spark_rows(df)
    exp, exp_cols = sql_rows(sql, data_dir)
    assert got_cols == exp_cols, f"columns differ: {got_cols} vs {exp_cols}"
    assert len(exp) >= min_rows, f"reference result has only {len(exp)} rows"
    cg, ce = Counter(got), Counter(exp)
    if cg != ce:
        missing = list((ce - cg).elements())[:5]
        extra = list((cg - ce).elements())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(exp)} expected\n"
                             f"missing: {missing}\nunexpected: {extra}")
