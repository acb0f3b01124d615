"""Order-insensitive comparison of query results with tolerance for floating-point sums."""

from __future__ import annotations

import datetime
import math

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str, tables=("movies", "movie_genres", "ratings", "movie_feed", "rating_feed")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "isoformat") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None).to_pydatetime()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else x if x is not None else 0) for x in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel=1e-9, abs_tol=1e-9, ordered=False):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = rows(actual), rows(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y)
        for j, (u, v) in enumerate(zip(x, y)):
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None, (i, actual.columns[j], u, v)
                assert math.isclose(u, v, rel_tol=rel, abs_tol=abs_tol), (i, actual.columns[j], u, v, x, y)
            else:
                assert u == v, (i, actual.columns[j], u, v, x, y)
