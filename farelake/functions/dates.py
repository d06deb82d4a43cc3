"""Calendar helpers on wall-clock (``timestamp_ntz``) values.

All of them stay zone-free: they never pass through the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "1970-01-01 00:00:00"
_MICROS_PER_SECOND = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a wall-clock timestamp."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), _col(ts))


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Second boundaries crossed from ``start`` to ``end``.

    Fractions of a second are dropped from both ends first, so 00:00:00.9 to
    00:00:01.1 counts one second.  Negative when ``end`` is earlier.
    """
    us_a, us_b = epoch_micros(start), epoch_micros(end)
    sec_a = (us_a - F.pmod(us_a, F.lit(_MICROS_PER_SECOND))) / _MICROS_PER_SECOND
    sec_b = (us_b - F.pmod(us_b, F.lit(_MICROS_PER_SECOND))) / _MICROS_PER_SECOND
    return (sec_b - sec_a).cast("long")


def month_start(d: Column | str) -> Column:
    """First day of the month of a date or wall-clock timestamp."""
    return F.trunc(_col(d).cast("date"), "month")


def month_from_file_name(name: Column | str) -> Column:
    """First day of the first ``dddd-dd`` month written in a file name, else NULL."""
    text = F.regexp_substr(_col(name), F.lit(r"[0-9]{4}-[0-9]{2}"))
    return F.concat(text, F.lit("-01")).try_cast("date")  # faster than parsing by a pattern


def date_key(d: Column | str) -> Column:
    """Integer ``yyyymmdd`` key of a date."""
    c = _col(d)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def iso_weekday(d: Column | str) -> Column:
    """ISO weekday, Monday 1 to Sunday 7."""
    return (F.weekday(_col(d)) + 1).cast("int")


def is_weekend(d: Column | str) -> Column:
    """True on Saturday and Sunday."""
    return iso_weekday(d) >= 6


def months_between_starts(earlier: Column | str, later: Column | str) -> Column:
    """Signed count of calendar months from one month start to another."""
    a, b = _col(earlier), _col(later)
    return ((F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)).cast("int")
