"""Compares a Spark job's result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["heat_target", "heat_submission", "chronom", "produv", "gas", "lom", "sip", "plavki", "chugun"]


def duck(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    try:
        if not isinstance(v, (str, bytes, list, tuple, dict)) and pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except Exception:
            return v
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in pdf[cols].itertuples(index=False, name=None)]


def assert_same(spark_df, sql: str, root: str, keys: list[str] | None = None, rel: float = 1e-9) -> None:
    """The Spark result equals the SQL result as a multiset of rows, with the same columns,
    floats compared with a relative tolerance and nulls equal to nulls."""
    got = spark_df.toPandas()
    want = duck(sql, root)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    cols = list(got.columns)
    order = keys or cols

    def sort_key(r):
        return tuple((x is None, str(x) if not isinstance(x, (int, float)) else x) for x in (r[cols.index(k)] for k in order))

    g = sorted(rows_of(got, cols), key=sort_key)
    w = sorted(rows_of(want, cols), key=sort_key)
    bad = []
    for rg, rw in zip(g, w):
        for c, a, b in zip(cols, rg, rw):
            if not _close(a, b, rel=rel):
                bad.append((c, a, b, rg[: len(order)]))
    assert not bad, f"{len(bad)} mismatching values, first: {bad[:5]}"
