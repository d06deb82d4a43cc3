"""The trip fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.codes import FEES_IN_EXTRA_VENDOR
from farelake.plans.enrichment import ENRICHED_TRIPS_CTES
from farelake.schemas import FACT_TRIPS


def surcharges() -> Column:
    """Extra, MTA tax and improvement surcharge, plus the three fees unless
    the vendor already folds them into ``extra``.  A NULL vendor gets the
    fees; a NULL in the first three parts makes the sum NULL."""
    base = F.col("extra_amount") + F.col("mta_tax_amount") + F.col("improvement_surcharge_amount")
    fees = F.col("congestion_surcharge_amount") + F.col("airport_fee_amount") + F.col("cbd_congestion_fee_amount")
    return base + F.when(F.col("vendor_key") == FEES_IN_EXTRA_VENDOR, F.lit(0.0)).otherwise(fees)


def trip_fact(enriched: DataFrame) -> DataFrame:
    """Project enriched trips into the fact's columns."""
    cols = [surcharges().alias(c) if c == "surcharges_amount" else F.col(c) for c in FACT_TRIPS.fieldNames()]
    return enriched.select(*cols)


def _fact_cte() -> str:
    cols = []
    for c in FACT_TRIPS.fieldNames():
        if c == "surcharges_amount":
            cols.append(
                "extra_amount + mta_tax_amount + improvement_surcharge_amount + "
                f"CASE WHEN vendor_key = {FEES_IN_EXTRA_VENDOR} THEN 0.0 ELSE "
                "congestion_surcharge_amount + airport_fee_amount + cbd_congestion_fee_amount END AS surcharges_amount"
            )
        else:
            cols.append(c)
    return "fact AS (\n  SELECT " + ", ".join(cols) + "\n  FROM enriched\n)"


# Reference SQL: the fact table, as common table expressions over ``taxi_trips``.
FACT_TRIPS_CTES = ENRICHED_TRIPS_CTES + [_fact_cte()]

# Reference SQL: every fact row.
TRIP_FACT_SQL = "WITH " + ",\n".join(FACT_TRIPS_CTES) + "\nSELECT * FROM fact"
