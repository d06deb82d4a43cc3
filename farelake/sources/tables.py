"""The input tables of a trip warehouse folder.

A folder holds one Parquet dataset per table: the RAW trip table, the RAW
zone table, the load ledger, warehouse metering, an incoming monthly file and
the zone file's next version, neither of which has been loaded yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TRIPS = "taxi_trips"
RAW_ZONES = "zone_lookup"
LOAD_LEDGER = "load_ledger"
METERING = "warehouse_metering"
INCOMING_FILE = "trip_file_drift"
NEXT_ZONES = "zone_lookup_next"


class TableFolder:
    """Reads the named tables of one folder; column pruning and filters reach the scan."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def raw_trips(self) -> DataFrame:
        return self.read(RAW_TRIPS)

    def raw_zones(self) -> DataFrame:
        return self.read(RAW_ZONES)

    def load_ledger(self) -> DataFrame:
        return self.read(LOAD_LEDGER)

    def metering(self) -> DataFrame:
        return self.read(METERING)

    def incoming_file(self) -> DataFrame:
        return self.read(INCOMING_FILE)

    def next_zones(self) -> DataFrame:
        return self.read(NEXT_ZONES)
