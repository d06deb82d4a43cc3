"""Rule lists that label rows.

A rule is a name and a boolean :class:`Column`.  Rules are ordinary
expressions, so Catalyst folds their constants and evaluates them inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = tuple[str, Column]


def first_match_label(rules: Sequence[Rule]) -> Column:
    """Label of the first rule that is true, else NULL.

    A rule that evaluates to NULL is not true, so it falls through to the
    next one.
    """
    if not rules:
        return F.lit(None).cast("string")
    expr = None
    for name, cond in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def rule_is_true(cond: Column) -> Column:
    """The rule's condition with NULL read as false."""
    return F.coalesce(cond, F.lit(False))
