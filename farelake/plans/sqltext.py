"""Small builders for the reference SQL kept beside each query.

Each query module states, as a DuckDB-dialect constant, the SQL that says
what the query returns; the test suite runs it over the same Parquet tables
and compares.  These helpers keep those constants short and consistent.
"""

from __future__ import annotations


def with_ctes(*ctes: str, select: str) -> str:
    """``WITH a AS (...), b AS (...) SELECT ...``."""
    return "WITH " + ",\n".join(ctes) + "\n" + select


def rnd(expr: str, places: int) -> str:
    """Round halves away from zero on the shortest decimal text of a double."""
    return f"CAST(ROUND(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,20)), {places}) AS DOUBLE)"


def xsum(expr: str) -> str:
    """Exact sum of two-decimal amounts, as a double."""
    return f"CAST(SUM(CAST(({expr}) AS DECIMAL(18,2))) AS DOUBLE)"


def xmean(expr: str) -> str:
    """Exact sum over the non-NULL count, as a double."""
    return f"({xsum(expr)} / NULLIF(CAST(COUNT({expr}) AS DOUBLE), 0))"


def pct(part: str, whole: str) -> str:
    """``100 * part / whole`` as a double, NULL on a zero whole."""
    return f"(CAST({part} AS DOUBLE) * 100.0 / NULLIF(CAST({whole} AS DOUBLE), 0))"
