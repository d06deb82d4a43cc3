"""Surrogate keys from business-key columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TS_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def key_text(df: DataFrame, cols: list[str]) -> Column:
    """One-to-one text of the key parts, joined by ``|`` with NULL as empty text.

    Timestamps are written to the microsecond; numbers use Spark's exact
    decimal text, which never maps two values to one string.
    """
    parts = []
    for name in cols:
        dtype = df.schema[name].dataType
        c = F.col(name)
        if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
            text = F.date_format(c, _TS_TEXT)
        else:
            text = c.cast("string")
        parts.append(F.coalesce(text, F.lit("")))
    return F.concat_ws("|", *parts)


def surrogate_key(df: DataFrame, cols: list[str]) -> Column:
    """Hex MD5 of :func:`key_text`."""
    return F.md5(key_text(df, cols))
