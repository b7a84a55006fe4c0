"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["viewers", "movies", "ratings", "click_log", "exam_scores", "reviews", "task_samples", "genre_vocab",
          "panel_viewers", "panel_movies", "panel_ratings", "viewer_vectors", "movie_vectors", "click_scores"]


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (np.floating,)):
        return _norm(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).value if v.tzinfo else v.value
    if hasattr(v, "timestamp") and hasattr(v, "year"):
        return pd.Timestamp(v).tz_localize(None).value if getattr(v, "tzinfo", None) else pd.Timestamp(v).value
    return v


def rows_of(records, digits):
    return sorted((tuple(_norm(v, digits) for v in r) for r in records), key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return con.execute(sql).fetchall()


def assert_same(df, con, sql, digits: int = 6):
    """Same column names, same row multiset (floats rounded to ``digits``)."""
    got_cols = df.columns
    rel = con.execute(sql)
    want_cols = [d[0] for d in rel.description]
    want = rel.fetchall()
    assert got_cols == want_cols, (got_cols, want_cols)
    got = rows_of(spark_rows(df), digits)
    exp = rows_of(want, digits)
    assert len(got) == len(exp), (len(got), len(exp))
    if got != exp:
        diff = [(a, b) for a, b in zip(got, exp) if a != b][:5]
        raise AssertionError(f"{len(got)} rows differ, first: {diff}")
