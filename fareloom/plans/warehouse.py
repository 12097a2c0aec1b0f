"""The warehouse: staging, fact, audit, lookup and mart tables as partitioned Parquet folders.

Layout under one root (any Hadoop URI)::

    staging/load=L/partition_date=YYYY-MM-01/source_file=F/  valid rows of a file month, load_date NULL
    fact/load=L/partition_date=YYYY-MM-01/source_file=F/     promoted rows, one load time per write
    mart/load=L/partition_date=YYYY-MM-01/pickup_month=YYYY-MM-01/   daily revenue rows, sorted
    live/YYYY-MM-01_NUMBER_L                        empty files: the last one of a month names its load
    load_log/                                       append-only audit rows
    dim_vendor/, dim_payment_type/                  lookup tables, replaced on reseed
    clean/tripdata_YYYY-MM.parquet                  one published Snappy file per month

Whole runs write a month's three tables into the folders of a new load, where no
reader looks, and then create one empty file that makes this the month's load in all three
tables at once (:meth:`Warehouse.begin_load`, :meth:`Warehouse.publish`).  A run that stops anywhere
leaves each month wholly old or wholly new.  Folders of replaced loads stay for queries still reading them;
:meth:`Warehouse.replaced_loads` lists those that storage rules may remove.

A single step replaces a month in place with a *static* partition overwrite: the month's folder
is rewritten whole, so an empty frame clears it and other months are never
read or touched.  The mart sits under the file month, with the pickup month
below it, so stray pickups from another month stay with the load that brought
them and any load order gives the same mart.  Staging and fact keep each
source file in its own sub-folder: a redelivered file replaces only its own
rows, and promoting staging to the fact copies file-aligned data, so that
write needs no shuffle.  Only writes fed by raw trip rows, whose tasks may
mix many files, ask AQE to rebalance them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareloom.functions.months import normalise_month
from fareloom.schemas import (AUDIT_SCHEMA, FACT_SCHEMA, MART_KEYS, PAYMENT_SCHEMA,
                              STAGING_SCHEMA, STORED_MART_SCHEMA, VENDOR_SCHEMA)
from fareloom.sources import fs

STAGING, FACT, MART, LOAD_LOG = "staging", "fact", "mart", "load_log"
VENDORS, PAYMENTS, CLEAN = "dim_vendor", "dim_payment_type", "clean"
LIVE, FIRST_LOAD = "live", "first"
"""The folder of marker files, and the load of months that have none."""

SCHEMAS: dict[str, T.StructType] = {
    STAGING: STAGING_SCHEMA, FACT: FACT_SCHEMA, MART: STORED_MART_SCHEMA,
    LOAD_LOG: AUDIT_SCHEMA, VENDORS: VENDOR_SCHEMA, PAYMENTS: PAYMENT_SCHEMA,
}
PARTITIONS = {STAGING: ["partition_date", "source_file"], FACT: ["partition_date", "source_file"],
              MART: ["partition_date", "pickup_month"]}


def rebalanced(df: DataFrame, columns: list[str]) -> DataFrame:
    """Ask AQE to size write partitions by the partition columns.

    The ``REBALANCE`` hint groups rows of one table partition into few
    tasks (few files per folder) while splitting a skewed partition -- a
    file holding a third of the month -- across several tasks, instead of
    every task writing a small file into every folder it touches.
    """
    return df.hint("rebalance", *columns) if columns else df.hint("rebalance")


class PartitionMissing(KeyError):
    """A month's partition is not defined in the table."""


class Warehouse:
    """Tables of one load under ``root``; every method takes or returns DataFrames."""

    def __init__(self, spark: SparkSession, root: str, aside: dict[dt.date, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.aside = aside or {}

    # ---------------------------------------------------------------- paths

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def month_path(self, table: str, month) -> str:
        m = normalise_month(month)
        return f"{self.path(table)}/load={self.live_loads().get(m, FIRST_LOAD)}/partition_date={m.isoformat()}"

    def clean_file(self, month) -> str:
        return f"{self.path(CLEAN)}/tripdata_{normalise_month(month):%Y-%m}.parquet"

    # ---------------------------------------------------------------- loads

    def live_loads(self) -> dict[dt.date, str]:
        """The load that each month's rows are read from; months without an entry have the first one."""
        markers = [n.split("_") for n in sorted(fs.list_names(self.spark, self.path(LIVE)))]
        return {dt.date.fromisoformat(m): load for m, _, load in markers} | self.aside

    def live_load(self) -> Column:
        """The load that a row's month is read from, for partition filters and writes."""
        pairs = [F.lit(x) for pair in self.live_loads().items() for x in pair]
        found = F.try_element_at(F.create_map(*pairs), F.col("partition_date")) if pairs else F.lit(None)
        return F.coalesce(found, F.lit(FIRST_LOAD))

    def begin_load(self, months) -> "Warehouse":
        """This warehouse with ``months`` empty and written aside; others see them after ``publish``."""
        load = f"l{uuid.uuid4().hex[:12]}"
        return Warehouse(self.spark, self.root, {normalise_month(m): load for m in months})

    def publish(self) -> None:
        """Show the months written aside to everyone, each in all tables by creating one empty file."""
        for month, load in sorted(self.aside.items()):
            last = max((int(n.split("_")[1]) for n in fs.list_names(self.spark, self.path(LIVE))
                        if n.startswith(month.isoformat())), default=0)
            fs.create_empty(self.spark, f"{self.path(LIVE)}/{month.isoformat()}_{last + 1:08d}_{load}")

    def write_load(self, table: str, rows: DataFrame) -> None:
        """Write all rows that the months written aside have in one table, in one job."""
        (load,) = set(self.aside.values())
        data = rows.select(*SCHEMAS[table].fieldNames())
        if table == MART:
            data = data.repartition(*PARTITIONS[MART]).sortWithinPartitions(*PARTITIONS[MART], *MART_KEYS)
        data.write.partitionBy(*PARTITIONS[table]).parquet(f"{self.path(table)}/load={load}")

    def replaced_loads(self) -> list[str]:
        """Month folders that no reader looks at any more: replaced, or left by a run that stopped."""
        live, found = self.live_loads(), []
        for table in PARTITIONS:
            for load in fs.list_names(self.spark, self.path(table)):
                for name in fs.list_names(self.spark, f"{self.path(table)}/{load}"):
                    if name.startswith("partition_date=") \
                            and live.get(dt.date.fromisoformat(name.split("=", 1)[1]), FIRST_LOAD) != load.split("=", 1)[-1]:
                        found.append(f"{self.path(table)}/{load}/{name}")
        return found

    # ---------------------------------------------------------------- layers

    def create_layers(self) -> "Warehouse":
        """Create every table folder that does not exist yet; existing data stays."""
        for table in [STAGING, FACT, MART, LOAD_LOG, VENDORS, PAYMENTS, CLEAN, LIVE]:
            fs.mkdirs(self.spark, self.path(table))
        return self

    def read(self, table: str) -> DataFrame:
        """The table with its declared schema and column order; empty if nothing is stored."""
        schema = SCHEMAS[table]
        names = [n for n in fs.list_names(self.spark, self.path(table))
                 if not n.startswith(("_", "."))]
        if not names:
            return self.spark.createDataFrame([], schema)
        if table in PARTITIONS:
            stored = self.spark.read.schema(T.StructType([*schema, T.StructField("load", T.StringType())]))
            df = stored.parquet(self.path(table)).where(F.col("load").eqNullSafe(self.live_load()))
        else:
            df = self.spark.read.schema(schema).parquet(self.path(table))
        return df.select(*schema.fieldNames())

    def read_month(self, table: str, month) -> DataFrame:
        """One file month of a partitioned table; the filter prunes to its folder."""
        return self.read(table).where(F.col("partition_date") == F.lit(normalise_month(month)))

    def partitions(self, table: str) -> list[dt.date]:
        """The months a partitioned table defines, empty ones included."""
        live = self.live_loads()
        found = [(load, dt.date.fromisoformat(n.split("=", 1)[1])) for load in {FIRST_LOAD, *live.values()}
                 for n in fs.list_names(self.spark, f"{self.path(table)}/load={load}") if n.startswith("partition_date=")]
        return sorted(m for load, m in found if live.get(m, FIRST_LOAD) == load)

    def has_partition(self, table: str, month) -> bool:
        return fs.exists(self.spark, self.month_path(table, month))

    # ---------------------------------------------------------------- month operations

    def ensure_partition(self, table: str, month) -> bool:
        """Define the month's partition if it is missing; True if it was added."""
        if self.has_partition(table, month):
            return False
        fs.mkdirs(self.spark, self.month_path(table, month))
        return True

    def replace_month(self, table: str, rows: DataFrame, month, rebalance: bool = False) -> None:
        """Overwrite one month's partition with ``rows`` (their ``partition_date`` is dropped).

        A static overwrite of the month folder: an empty frame leaves the
        month defined and empty; other months are untouched.  ``rebalance``
        lets AQE regroup rows whose tasks mix many source files.
        """
        sub = [c for c in PARTITIONS[table] if c != "partition_date"]
        data = rows.select(*[c for c in SCHEMAS[table].fieldNames() if c != "partition_date"])
        if table == MART:
            data = data.repartition("pickup_month").sortWithinPartitions("pickup_month", *MART_KEYS)
        elif rebalance:
            data = rebalanced(data, sub)
        writer = data.write.mode("overwrite")
        if sub:
            writer = writer.partitionBy(*sub)
        writer.parquet(self.month_path(table, month))

    def replace_partitions(self, table: str, rows: DataFrame, rebalance: bool = True) -> None:
        """Overwrite only the partitions that ``rows`` holds: (month, source file), or (month, pickup month) of the mart.

        ``rebalance`` lets AQE regroup rows whose tasks mix many source files; the mart is always regrouped.
        """
        data = rows.select(*SCHEMAS[table].fieldNames()).withColumn("load", self.live_load())
        keys = ["load", *PARTITIONS[table]]
        if table == MART:
            data = data.repartition(*keys).sortWithinPartitions(*keys, *MART_KEYS)
        elif rebalance:
            data = rebalanced(data, keys)
        (data.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*keys).parquet(self.path(table)))

    def replace_files(self, table: str, rows: DataFrame, files: list[tuple]) -> None:
        """Replace the rows of ``files``, pairs of month and name, with ``rows``; files without rows there are emptied."""
        self.replace_partitions(table, rows)
        present = {(r[0], r[1]) for r in rows.select("partition_date", "source_file").distinct().collect()}
        for month, name in files:
            if (month, name) not in present:
                self.clear_file(table, month, name)

    def clear_file(self, table: str, month, source_file: str) -> None:
        """Empty one source file's partition of a month (a delivery with no valid rows)."""
        from urllib.parse import unquote

        empty = self.spark.createDataFrame([], SCHEMAS[table]).drop("partition_date", "source_file")
        base = self.month_path(table, month)
        for name in fs.list_names(self.spark, base):
            if name.startswith("source_file=") and unquote(name.split("=", 1)[1]) == source_file:
                empty.write.mode("overwrite").parquet(f"{base}/{name}")

    def delete_month(self, table: str, month) -> bool:
        """Remove one month's rows, leaving every other month; an absent month is a no-op."""
        if not self.has_partition(table, month):
            return False
        self.replace_month(table, self.spark.createDataFrame([], SCHEMAS[table]), month)
        return True

    def truncate_month(self, table: str, month) -> None:
        """Empty one month's partition and keep it defined; a missing partition is an error."""
        if not self.has_partition(table, month):
            raise PartitionMissing(f"{table} has no partition for {normalise_month(month)}")
        self.replace_month(table, self.spark.createDataFrame([], SCHEMAS[table]), month)

    def append(self, table: str, rows: DataFrame) -> None:
        rows.select(*SCHEMAS[table].fieldNames()).write.mode("append").parquet(self.path(table))

    def overwrite(self, table: str, rows: DataFrame) -> None:
        rows.select(*SCHEMAS[table].fieldNames()).write.mode("overwrite").parquet(self.path(table))
