"""The stored warehouse: four layers of Parquet tables under one root folder.

Tables are plain Parquet folders, so any Spark cluster can read them without
a shared metastore.  Monthly tables are partitioned by ``source_file_month``
and RAW trips by ``_source_file``; both partition columns are the units the
jobs replace.

Every write goes to a new folder of the table.  Only when it is complete does a
new version, a small file that lists the folders the table now consists of,
make it part of the table.  So a write that stops midway changes nothing,
readers never see half of one, and results read earlier stay readable.  Folders
that no version needs any more are left to the storage's own retention rules.
One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake import schemas

LAYERS = ("raw", "staging", "intermediate", "marts")


@dataclass(frozen=True)
class TableSpec:
    layer: str
    folder: str
    schema: T.StructType | None
    partition_by: str | None = None
    comment: str | None = None


TABLES: dict[str, TableSpec] = {
    "raw_trips": TableSpec("raw", "yellow_tripdata", schemas.RAW_TRIPS, "_source_file"),
    "raw_zones": TableSpec("raw", "taxi_zone_lookup", schemas.RAW_ZONES),
    "load_ledger": TableSpec("raw", "load_history", schemas.LOAD_LEDGER),
    "flagged": TableSpec(
        "intermediate", "trips_flagged", schemas.FLAGGED_TRIPS, schemas.MONTH_COLUMN,
        "One row per RAW trip row of a named month, with its duration and the first rule that rejects it, if any",
    ),
    "enriched": TableSpec(
        "intermediate", "trips_enriched", schemas.ENRICHED_TRIPS, schemas.MONTH_COLUMN,
        "One row per valid trip, repeated rows removed, with its key, calendar parts, speed and card tip rate",
    ),
    "quarantine": TableSpec("intermediate", "trips_rejected", schemas.QUARANTINED_TRIPS, schemas.MONTH_COLUMN),
    "fact": TableSpec(
        "marts", "fct_trips", schemas.FACT_TRIPS, schemas.MONTH_COLUMN,
        "One row per valid trip for reporting: keys of its dimensions, amounts and measures",
    ),
    "dim_date": TableSpec("marts", "dim_date", None),
    "dim_zone": TableSpec("marts", "dim_zone", None),
    "dim_payment_type": TableSpec("marts", "dim_payment_type", None),
    "dim_rate_code": TableSpec("marts", "dim_rate_code", None),
    "dim_vendor": TableSpec("marts", "dim_vendor", None),
    "mart_daily_revenue": TableSpec("marts", "mart_daily_revenue", None),
    "mart_zone_hourly_demand": TableSpec("marts", "mart_zone_hourly_demand", None),
    "mart_data_quality": TableSpec("marts", "mart_data_quality", None),
}

# The five tables whose schema is fixed on write.
FIXED_TABLES = ["raw_trips", "raw_zones", "flagged", "enriched", "fact"]

# Every table with a declared schema, created empty when missing.
TYPED_TABLES = [name for name, spec in TABLES.items() if spec.schema is not None]


# Names the folder of one write; Spark reads it as a partition column, which is dropped again.
_WRITE = "_write"


@dataclass(frozen=True)
class Part:
    """One folder of a table: its partition (empty if the table has none) and, if given, the batch that wrote it."""

    folder: str
    partition: str = ""
    batch: str | None = None


class Warehouse:
    """Layered tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths and existence -------------------------------------------------

    def layer_path(self, layer: str) -> str:
        return f"{self.root}/{layer}"

    def path(self, name: str) -> str:
        spec = TABLES[name]
        return f"{self.root}/{spec.layer}/{spec.folder}"

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def path_exists(self, path: str) -> bool:
        p, fs = self._fs_path(path)
        return bool(fs.exists(p))

    def exists(self, name: str) -> bool:
        return bool(self._versions(name))

    # -- versions ------------------------------------------------------------

    def _versions(self, name: str) -> list[int]:
        p, fs = self._fs_path(f"{self.path(name)}/_versions")
        found = fs.listStatus(p) if fs.exists(p) else []
        return sorted(int(status.getPath().getName()) for status in found if status.getPath().getName().isdigit())

    def _described(self, name: str) -> dict:
        """The newest version's comment and parts."""
        versions = self._versions(name)
        if not versions:
            raise FileNotFoundError(f"{self.path(name)} holds no table")
        p, fs = self._fs_path(f"{self.path(name)}/_versions/{versions[-1]:010d}")
        stream = fs.open(p)
        text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return json.loads(text)

    def comment(self, name: str) -> str | None:
        """What one of the table's rows is, as stored with the table."""
        return self._described(name)["comment"]

    def parts(self, name: str) -> list[Part]:
        """The folders that the table now consists of."""
        return [Part(*part) for part in self._described(name)["parts"]]

    def _publish(self, name: str, parts: Iterable[Part]) -> None:
        """Make ``parts`` the table's content, in one step."""
        number = max(self._versions(name), default=0) + 1
        text = json.dumps({"comment": TABLES[name].comment, "parts": [[p.folder, p.partition, p.batch] for p in parts]})
        draft, fs = self._fs_path(f"{self.path(name)}/_versions/draft-{uuid.uuid4().hex}")
        final, _ = self._fs_path(f"{self.path(name)}/_versions/{number:010d}")
        stream = fs.create(draft, False)
        stream.write(text.encode())
        stream.close()
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"another writer has changed {name}")

    def _written(self, df: DataFrame, name: str, batch: str | None = None) -> list[Part]:
        """Write rows to a new folder of the table and list its partitions, without making them part of it."""
        spec = TABLES[name]
        folder = f"{_WRITE}={uuid.uuid4().hex}"
        writer = self._conformed(df, name).write
        if spec.partition_by is None:
            writer.parquet(f"{self.path(name)}/{folder}")
            return [Part(folder, "", batch)]
        writer.partitionBy(spec.partition_by).parquet(f"{self.path(name)}/{folder}")
        p, fs = self._fs_path(f"{self.path(name)}/{folder}")
        found = sorted(status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory())
        return [Part(f"{folder}/{partition}", partition, batch) for partition in found if "=" in partition]

    # -- creation ------------------------------------------------------------

    def ensure_layers(self) -> list[str]:
        """Create the layer folders that are missing; return those created."""
        created = []
        for layer in LAYERS:
            path = self.layer_path(layer)
            if not self.path_exists(path):
                p, fs = self._fs_path(path)
                fs.mkdirs(p)
                created.append(layer)
        return created

    def ensure_tables(self, names: Iterable[str] = TYPED_TABLES) -> list[str]:
        """Create each missing typed table empty; existing ones are left alone."""
        self.ensure_layers()
        created = []
        for name in names:
            spec = TABLES[name]
            if spec.schema is None or self.exists(name):
                continue
            self._publish(name, [])
            created.append(name)
        return created

    # -- reads ---------------------------------------------------------------

    def read(self, name: str) -> DataFrame:
        """A stored table, in its declared column order when its schema is fixed."""
        return self.read_parts(name, self.parts(name))

    def read_parts(self, name: str, parts: Sequence[Part]) -> DataFrame:
        """The rows of some folders of a table."""
        spec = TABLES[name]
        if not parts:
            return self.spark.createDataFrame([], spec.schema)
        reader = self.spark.read.option("basePath", self.path(name))
        if spec.schema is not None:
            reader = reader.schema(spec.schema)
        df = reader.parquet(*(f"{self.path(name)}/{part.folder}" for part in parts))
        return df.drop(_WRITE) if spec.schema is None else df.select(*spec.schema.fieldNames())

    def stored_schema(self, name: str) -> T.StructType:
        """Column names and types as the stored files have them, partition columns in their declared place and type.

        A table without rows has no file yet; its declared schema holds.
        """
        spec, parts = TABLES[name], self.parts(name)
        if not parts:
            return spec.schema
        stored = self.spark.read.parquet(f"{self.path(name)}/{parts[-1].folder}").schema
        if spec.partition_by is None:
            return stored
        held = {field.name: field for field in stored.fields} | {spec.partition_by: spec.schema[spec.partition_by]}
        declared = [held.pop(field) for field in spec.schema.fieldNames() if field in held]
        return T.StructType([*declared, *held.values()])

    # -- writes --------------------------------------------------------------

    def _conformed(self, df: DataFrame, name: str) -> DataFrame:
        spec = TABLES[name]
        if spec.schema is None:
            return df
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])

    def replace_month(self, df: DataFrame, name: str, month: dt.date) -> None:
        """Replace one month's slice with ``df``'s rows of that month; without such rows the month is cleared."""
        self.replace_months(df, name, [month])

    def replace_months(self, df: DataFrame, name: str, months: Sequence[dt.date]) -> None:
        """Replace several month slices in one job; named months without rows are cleared, others stay."""
        column = TABLES[name].partition_by
        written = self._written(df.where(F.col(column).isin(*months)), name)
        named = {f"{column}={month.isoformat()}" for month in months}
        self._publish(name, [*(part for part in self.parts(name) if part.partition not in named), *written])

    def replace_partitions(self, df: DataFrame, name: str) -> None:
        """Replace exactly the partitions ``df`` has rows for (retry-safe append)."""
        written = self._written(df, name)
        named = {part.partition for part in written}
        self._publish(name, [*(part for part in self.parts(name) if part.partition not in named), *written])

    def replace_table(self, df: DataFrame, name: str) -> None:
        """Rebuild a whole table from ``df``; partitions without rows are gone."""
        self._publish(name, self._written(df, name))

    def append(self, df: DataFrame, name: str, batch: str | None = None) -> list[Part]:
        """Add rows.  Rows added before under the same ``batch`` are replaced, so a batch may be repeated."""
        written = self._written(df, name, batch)
        kept = [part for part in self.parts(name) if batch is None or part.batch != batch]
        self._publish(name, [*kept, *written])
        return written

    def swap(self, name: str, old: Sequence[Part], df: DataFrame) -> list[Part]:
        """Replace folders by ``df``, which holds the same rows; refused if the number of rows differs."""
        written = self._written(df, name)
        before, after = (self.read_parts(name, parts).count() for parts in (old, written))
        if before != after:
            raise RuntimeError(f"{name}: {after} rows written in place of {before}")
        self._publish(name, [*(part for part in self.parts(name) if part not in old), *written])
        return written

    def part_size(self, name: str, part: Part) -> tuple[int, int]:
        """Number and bytes of a folder's data files."""
        p, fs = self._fs_path(f"{self.path(name)}/{part.folder}")
        files = [status for status in fs.listStatus(p) if status.isFile() and status.getPath().getName()[0] not in "._"]
        return len(files), sum(status.getLen() for status in files)
