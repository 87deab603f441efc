"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "articles", "publications", "post_vectors", "vector_updates",
    "search_queries", "relevance_judgments", "staged_posts",
)


def duckdb_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    try:
        return con.sql(sql).to_arrow_table().to_pandas()
    finally:
        con.close()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.ndarray) and v.ndim == 0:
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if v is pd.NaT:
        return None
    return v


def _same(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    return a == b


def rows_of(df: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in df[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((x is None, repr(type(x)), x if not isinstance(x, tuple) else repr(x)) for x in row)


def compare(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, key: list[str] | None = None,
            tol: float = 1e-6) -> list[str]:
    """Differences between two results as readable lines (empty when equal)."""
    problems = []
    if list(spark_pdf.columns) != list(duck_pdf.columns):
        return [f"columns differ: {list(spark_pdf.columns)} vs {list(duck_pdf.columns)}"]
    if len(spark_pdf) != len(duck_pdf):
        problems.append(f"row count {len(spark_pdf)} vs {len(duck_pdf)}")
    cols = list(spark_pdf.columns)
    key = key or cols
    s = sorted(rows_of(spark_pdf, cols), key=lambda r: _key([r[cols.index(k)] for k in key]))
    d = sorted(rows_of(duck_pdf, cols), key=lambda r: _key([r[cols.index(k)] for k in key]))
    for a, b in zip(s, d):
        if not all(_same(x, y, tol) for x, y in zip(a, b)):
            problems.append(f"row differs:\n  spark {str(a)[:300]}\n  duck  {str(b)[:300]}")
            if len(problems) > 5:
                break
    return problems
