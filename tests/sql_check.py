"""Helpers to compare a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("search_log", "log_lines", "group_matrices", "query_dictionary", "user_summaries", "user_reviews")


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    table = con.sql(sql).to_arrow_table()
    return Rows(table.column_names, table.to_pylist())


class Rows(list):
    """DuckDB result rows as dicts, with exact 64-bit integers."""

    def __init__(self, columns, rows):
        super().__init__(rows)
        self.columns = list(columns)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(rows, cols) -> list:
    out = [tuple(_norm(r[c]) for c in cols) for r in rows]
    return sorted(out, key=lambda t: repr(t))


def spark_rows(sdf, cols) -> list:
    out = [tuple(_norm(r[c]) for c in cols) for r in sdf.collect()]
    return sorted(out, key=lambda t: repr(t))


def assert_same(sdf, expected: pd.DataFrame, cols=None, tol=1e-6):
    cols = cols or list(sdf.columns)
    got = spark_rows(sdf, cols)
    exp = rows_of(expected, cols)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert _close(g, e, tol), f"{g} != {e}"


def _close(a, b, tol):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b
