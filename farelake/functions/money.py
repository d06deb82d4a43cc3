"""Exact sums and means over two-decimal amounts.

Floating-point sums depend on the order in which partitions meet, so a
rounded total could change with the cluster layout.  Summing as a decimal
makes the result exact and order-free; the mean divides that exact sum by
the non-NULL count as a double.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_SCALE = 2

# Up to this many cents (or other last decimals) an amount is added as a whole number: billions of them fit a ``bigint``.
_SMALL = 1e9


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _as_decimal(c: Column | str, scale: int) -> Column:
    return _col(c).cast(f"decimal(28,{scale})")  # wide enough for any corrupt amount up to 1e25


def exact_sum(c: Column | str, scale: int = AMOUNT_SCALE) -> Column:
    """Sum skipping NULL, exact for values with ``scale`` decimals, as a double.

    Adding decimals is slow, so ordinary amounts are added as whole cents.  Very
    large ones and those with further decimals are added as decimals.
    """
    amount, unit = _col(c).cast("double"), 10.0**scale
    cents = F.rint(amount * unit)
    plain = (cents / unit == amount) & (F.abs(cents) < _SMALL)
    small = F.sum(F.when(plain, cents.cast("long"))).cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-scale))
    other = F.sum(F.when(~plain, _as_decimal(c, scale)))
    return F.coalesce(small + other, small, other).cast("double")


def exact_mean(c: Column | str, scale: int = AMOUNT_SCALE) -> Column:
    """Mean over non-NULL values from the exact sum; NULL when there are none."""
    return F.try_divide(exact_sum(c, scale), F.count(_col(c)).cast("double"))


def rounded(c: Column, places: int) -> Column:
    """Round halves away from zero."""
    return F.round(c, places)


def pct(part: Column, whole: Column, places: int | None = None) -> Column:
    """``100 * part / whole`` as a double, NULL on a zero or NULL whole."""
    value = F.try_divide(part.cast("double") * 100.0, whole.cast("double"))
    return value if places is None else F.round(value, places)
