"""Comparison of Spark results with DuckDB results of the plain-SQL statements."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("dim_books", "dim_users", "dim_date", "fact_cart", "fact_reviews", "fact_sales",
          "book_vectors", "behavior_log", "user_reviews")


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def _sort_key(row):
    return tuple((0, "") if x is None else (1, repr(round(x, 6)) if isinstance(x, float) else repr(x))
                 for x in row)


def _close(a, b, rel: float, vec_rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, list) and isinstance(b, list):
        if len(a) != len(b):
            return False
        if a and all(isinstance(x, (int, float)) and not isinstance(x, bool) for x in a + b if x is not None):
            scale = max([abs(x) for x in b if x is not None] + [0.0])
            return all((x is None and y is None) or (x is not None and y is not None and abs(x - y) <= vec_rel * scale + 1e-12)
                       for x, y in zip(a, b))
        return all(_close(x, y, rel, vec_rel) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel, vec_rel) for k in a)
    return a == b


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in pdf[list(columns)].itertuples(index=False, name=None)]


def assert_same(spark_df, expected: pd.DataFrame, key=None, rel: float = 1e-6, vec_rel: float = 1e-4):
    """Same columns and, as multisets (or matched by ``key``), the same rows."""
    got_cols = spark_df.columns
    assert list(expected.columns) == got_cols, (list(expected.columns), got_cols)
    got = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    exp = rows_of(expected, got_cols)
    assert len(got) == len(exp), (len(got), len(exp))
    if key:
        idx = [got_cols.index(k) for k in key]
        gk = {tuple(r[i] for i in idx): r for r in got}
        ek = {tuple(r[i] for i in idx): r for r in exp}
        assert len(gk) == len(got), "duplicate keys in result"
        assert gk.keys() == ek.keys(), sorted(set(gk) ^ set(ek))[:5]
        pairs = [(gk[k], ek[k]) for k in ek]
    else:
        pairs = list(zip(sorted(got, key=_sort_key), sorted(exp, key=_sort_key)))
    bad = [(g, e) for g, e in pairs if not all(_close(a, b, rel, vec_rel) for a, b in zip(g, e))]
    assert not bad, f"{len(bad)} rows differ, e.g. {str(bad[:2])[:1500]}"
