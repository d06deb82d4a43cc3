"""Order-free comparison of a Spark result with reference rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (np.ndarray, list)):
        return tuple(v)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same_rows(spark_df, duck_pdf: pd.DataFrame, exclude: tuple[str, ...] = (), rel: float = 1e-9):
    """Both sides hold the same multiset of rows over the Spark columns."""
    cols = [c for c in spark_df.columns if c not in exclude]
    assert list(duck_pdf.columns)[: len(spark_df.columns)] == spark_df.columns or set(cols) <= set(
        duck_pdf.columns
    ), (spark_df.columns, list(duck_pdf.columns))
    got = sorted(rows_of(spark_df.toPandas(), cols), key=_key)
    want = sorted(rows_of(duck_pdf, cols), key=_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs reference {len(want)}"
    bad = []
    for g, w in zip(got, want):
        if not all(_close(a, b, rel) for a, b in zip(g, w)):
            bad.append((g, w))
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
