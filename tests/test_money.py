"""Exact sums: ordinary, very large and odd amounts together."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from farelake.functions.money import exact_mean, exact_sum

# Made up for the test: cents that binary fractions miss, a third decimal, amounts beyond any fare.
AMOUNTS = [0.1, 0.2, 0.7, -3.33, 1.005, 1.115, 2.675, 9_999_999.99, 10_000_000.01, -123456789012.34, 1e20, None]


def _sum(amounts) -> float:
    cents = [Decimal(repr(a)).quantize(Decimal("0.01"), ROUND_HALF_UP) for a in amounts if a is not None]
    return float(sum(cents))


def test_sums_are_exact_for_any_amount(spark):
    groups = {"all": AMOUNTS, "ordinary": AMOUNTS[:4], "large": AMOUNTS[8:], "third decimal": AMOUNTS[4:7], "none": [None]}
    rows = [(name, a) for name, amounts in groups.items() for a in amounts]
    sums = spark.createDataFrame(rows, "g string, a double").groupBy("g").agg(exact_sum("a").alias("s"), exact_mean("a").alias("m"))
    found = {r["g"]: (r["s"], r["m"]) for r in sums.collect()}
    assert found.pop("none") == (None, None)
    assert found == {
        name: (_sum(amounts), _sum(amounts) / sum(a is not None for a in amounts)) for name, amounts in groups.items() if name != "none"
    }


def test_ordinary_amounts_are_added_as_whole_numbers(spark):
    plan = spark.range(3).selectExpr("id / 4 AS a").agg(exact_sum("a"))._jdf.queryExecution().optimizedPlan().toString()
    assert "as bigint" in plan
