"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb
import pandas as pd


def duckdb_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).tz_localize(None).isoformat() if pd.Timestamp(v).tzinfo else pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bool, int, str)):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _close(a, b, rel: float = 1e-7) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6g}" if isinstance(v, float) else str(v)) for v in row)


def _same_rows(got, expected) -> bool:
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    return all(len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)) for a, b in zip(g, e))


def _rows(records):
    return Counter(tuple(_norm(v) for v in r) for r in records)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def compare(df, con, sql: str, ordered: bool = False):
    """Assert that ``df`` and ``sql`` give the same rows (as multisets, or in order)."""
    expected = con.execute(sql).fetchall()
    expected_cols = [d[0] for d in con.description]
    got = spark_rows(df)
    assert list(df.columns) == expected_cols, (df.columns, expected_cols)
    assert len(got) == len(expected), (len(got), len(expected))
    if ordered:
        for a, b in zip(got, expected):
            assert all(_close(_norm(x), _norm(y)) for x, y in zip(a, b)), (a, b)
    else:
        g, e = _rows(got), _rows(expected)
        if g != e and not _same_rows(got, expected):
            missing = list((e - g).items())[:5]
            extra = list((g - e).items())[:5]
            raise AssertionError(f"rows differ; missing {missing}; extra {extra}")
