"""The layered trip model, wired lazily from RAW inputs.

Each attribute is a DataFrame built on the previous one, so a query that
needs only the fact reads only the RAW columns the fact depends on; nothing
is materialised unless a job writes it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from farelake.config import DEFAULT_CONFIG, RunConfig
from farelake.plans import dimensions, enrichment, facts, flagging, staging


class TripModel:
    """Staged, flagged, enriched and fact trips plus the dimensions."""

    def __init__(
        self,
        spark: SparkSession,
        raw_trips: DataFrame,
        raw_zones: DataFrame | None = None,
        config: RunConfig = DEFAULT_CONFIG,
    ):
        self.spark = spark
        self.raw_trips = raw_trips
        self.raw_zones = raw_zones
        self.config = config

    @cached_property
    def staged(self) -> DataFrame:
        return staging.stage_trips(self.raw_trips)

    @cached_property
    def flagged(self) -> DataFrame:
        return flagging.flag_trips(self.staged, self.config)

    @cached_property
    def enriched(self) -> DataFrame:
        return enrichment.enrich_trips(self.flagged)

    @cached_property
    def fact(self) -> DataFrame:
        return facts.trip_fact(self.enriched)

    @cached_property
    def fact_checkpoint(self) -> DataFrame:
        """The fact written once to the shared checkpoint folder.

        Jobs that read the fact several times (model training, two-pass
        gates) use this instead of recomputing deduplication each time, and
        a lost executor then recomputes from the checkpoint, not from RAW.
        """
        return self.fact.checkpoint(eager=True)

    @cached_property
    def flagged_checkpoint(self) -> DataFrame:
        """The flagged rows written once to the shared checkpoint folder."""
        return self.flagged.checkpoint(eager=True)

    @cached_property
    def staged_zones(self) -> DataFrame:
        if self.raw_zones is None:
            raise ValueError("this model was built without a zone table")
        return staging.stage_zones(self.raw_zones)

    @cached_property
    def dim_zone(self) -> DataFrame:
        return dimensions.dim_zone(self.staged_zones)

    @cached_property
    def dim_payment_type(self) -> DataFrame:
        return dimensions.dim_payment_type(self.spark)

    @cached_property
    def dim_rate_code(self) -> DataFrame:
        return dimensions.dim_rate_code(self.spark)

    @cached_property
    def dim_vendor(self) -> DataFrame:
        return dimensions.dim_vendor(self.spark)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.spark, self.config)


class StoredTripModel(TripModel):
    """The same model read from a warehouse's stored layers instead of derived from RAW.

    Reports then scan the month-partitioned fact (pruned to the months and
    columns they need) rather than repeating flagging and deduplication.
    """

    def __init__(self, spark: SparkSession, warehouse, config: RunConfig = DEFAULT_CONFIG):
        super().__init__(spark, warehouse.read("raw_trips"), warehouse.read("raw_zones"), config)
        self.warehouse = warehouse

    @cached_property
    def flagged(self) -> DataFrame:
        return self.warehouse.read("flagged")

    @cached_property
    def enriched(self) -> DataFrame:
        return self.warehouse.read("enriched")

    @cached_property
    def fact(self) -> DataFrame:
        return self.warehouse.read("fact")

    @cached_property
    def fact_checkpoint(self) -> DataFrame:
        return self.fact

    @cached_property
    def flagged_checkpoint(self) -> DataFrame:
        return self.flagged
