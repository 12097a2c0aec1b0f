"""Facts stored so that a pickup zone, and also a pickup date, is found in few files.

Zones are cut into bands with about equally many trips, and each band is sorted by pickup time, every second one
backwards.  Cut into files of equal size along this path, each file covers a few zones and a short time.
The least and greatest values of each file are kept in a small table, so a lookup opens only files that can match.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareloom.functions.months import pickup_date
from fareloom.operators.enrich import bounded_broadcast
from fareloom.operators.transforms import conform_typed
from fareloom.plans.common import CURRENT_TRIPS_SQL, valid_current
from fareloom.schemas import PICKUP, WAREHOUSE_FIELDS
from fareloom.session import fresh_work_dir

ZONE = "pu_location_id"
ROWS_PER_FILE = 1_000_000
LEAST_FILES = 64
"""Small tables are cut into this many files at least, so that lookups can skip most of them too."""

BLOCKS_SCHEMA = "block long, file string, n long, least_zone int, most_zone int, first_pickup timestamp_ntz, last_pickup timestamp_ntz"


def zone_bands(counts: DataFrame, bands: int) -> DataFrame:
    """Each zone's band, from one row of counts per zone; a null zone comes first."""
    order = Window.partitionBy(F.lit(1)).orderBy(F.asc_nulls_first(ZONE))
    before = F.sum("n").over(order) - F.col("n")
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))
    return counts.select(F.col(ZONE).alias("zone"), F.floor(before * bands / total).alias("band"))


def write_clustered(facts: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Store ``facts`` under ``path``: ``rows`` in files along the path of bands and times, ``blocks`` with their ranges."""
    spark = facts.sparkSession
    counts = facts.groupBy(ZONE).agg(F.count("*").alias("n"))
    files = max(LEAST_FILES, math.ceil((counts.agg(F.sum("n")).first()[0] or 0) / rows_per_file))
    bands = bounded_broadcast(zone_bands(counts, math.isqrt(files)))
    time = F.unix_micros(F.col(PICKUP).cast("timestamp"))
    path_order = ["band", F.when(F.col("band") % 2 == 0, time).otherwise(-time)]
    facts.join(bands, F.col(ZONE).eqNullSafe(F.col("zone"))).repartitionByRange(files, *path_order) \
        .sortWithinPartitions(*path_order).drop("band", "zone").write.mode("overwrite").parquet(f"{path}/rows")
    ranges = spark.read.schema(facts.schema).parquet(f"{path}/rows").groupBy(block_number().alias("block"), F.col("_metadata.file_path").alias("file")).agg(
        F.count("*").alias("n"), F.min(ZONE).alias("least_zone"), F.max(ZONE).alias("most_zone"),
        F.min(PICKUP).alias("first_pickup"), F.max(PICKUP).alias("last_pickup"))
    ranges.coalesce(1).write.mode("overwrite").parquet(f"{path}/blocks")


def block_number() -> Column:
    """The number in a part file's name: one writer task, one file."""
    return F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")


def read_clustered(spark: SparkSession, path: str, schema, zone: int | None = None, date: dt.date | None = None) -> DataFrame:
    """The stored facts, or those of a pickup zone and date, from files whose ranges include them."""
    if zone is None and date is None:
        return spark.read.schema(schema).parquet(f"{path}/rows")
    fits, wanted = F.lit(True), F.lit(True)
    if zone is not None:
        fits, wanted = fits & F.lit(zone).between(F.col("least_zone"), F.col("most_zone")), wanted & (F.col(ZONE) == zone)
    if date is not None:
        fits = fits & F.lit(date).between(F.to_date("first_pickup"), F.to_date("last_pickup"))
        wanted = wanted & (pickup_date() == F.lit(date))
    files = [r["file"] for r in spark.read.schema(BLOCKS_SCHEMA).parquet(f"{path}/blocks").where(fits).select("file").collect()]
    rows = spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
    return rows.where(wanted)


def clustered_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid current trips with the facts' column names, their file and file month."""
    return conform_typed(valid_current(spark, tables_dir), keep=["source_file", "partition_date"])


def clustered_fact_write(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Store the facts clustered by pickup zone and time; read them back with the number of their file."""
    facts = clustered_facts(spark, tables_dir)
    path = output or fresh_work_dir(spark, "clustered-facts")
    write_clustered(facts, path)
    return read_clustered(spark, path, facts.schema).select(*WAREHOUSE_FIELDS, "source_file", "partition_date",
                                                            block_number().alias("block"))


CLUSTERED_FACT_SQL = CURRENT_TRIPS_SQL + """
SELECT VendorID AS vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       RatecodeID AS ratecode_id, store_and_fwd_flag, PULocationID AS pu_location_id, DOLocationID AS do_location_id,
       payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, Airport_fee AS airport_fee, cbd_congestion_fee, source_file, partition_date
FROM valid_trips
"""
"""The stored rows without the number of their file, which is free."""
