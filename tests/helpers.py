"""Comparison helpers for tests: DuckDB over the raw tables and order-free frame equality."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ("videos", "frames", "packets", "image_files", "probes", "clip_requests", "hash_imports", "compare_requests")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and np.isnan(v)):
        return "<null>"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, pd.Timestamp):
        ts = v.tz_convert("UTC") if v.tzinfo else v.tz_localize("UTC")
        return str(ts.value // 1000)
    if isinstance(v, (float, np.floating)):
        if float(v).is_integer():
            return str(int(v))
        return f"{float(v):.9f}"
    if isinstance(v, (np.integer,)):
        return str(int(v))
    if isinstance(v, (list, np.ndarray)):
        return "[" + ",".join(_norm_value(x) for x in v) + "]"
    return str(v)


def normalized(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm_value(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]
    return sorted(rows)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str] | None = None) -> None:
    cols = columns or list(actual.columns)
    a, b = normalized(actual, cols), normalized(expected, cols)
    if a != b:
        sa, sb = set(a), set(b)
        only_a = sorted(sa - sb)[:5]
        only_b = sorted(sb - sa)[:5]
        raise AssertionError(
            f"rows differ: {len(a)} vs {len(b)}; only in actual {only_a}; only in expected {only_b}"
        )


def shuffled_columns(df) -> list[list[str]]:
    """The column names that each shuffle of a query's plan carries."""
    found, todo = [], [df._jdf.queryExecution().sparkPlan(), df._jdf.queryExecution().executedPlan()]
    while todo:
        node = todo.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            todo.append(node.executedPlan())
        if node.nodeName() == "Exchange":
            output = node.output()
            found.append([output.apply(i).name() for i in range(output.size())])
        todo += [node.children().apply(i) for i in range(node.children().size())]
    return found
