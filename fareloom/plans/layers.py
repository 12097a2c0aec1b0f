"""The warehouse as named tables of Spark's catalog, for queries by name.

Four namespaces hold what a load produces: ``staging.trips``, the facts and
lookups under ``detail``, ``audit.load_log`` and ``mart.daily_revenue``.
Trips and mart are partitioned by file month only, so the catalog keeps one entry per
month however many files there are.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.functions.predicates import is_valid_trip
from fareloom.operators.mart import with_mart_load_time
from fareloom.operators.transforms import conform_typed, load_time
from fareloom.plans.common import CURRENT_TRIPS_SQL
from fareloom.plans.monthly import mart_from_fact
from fareloom.plans.warehouse import rebalanced
from fareloom.schemas import AUDIT_SCHEMA, FACT_SCHEMA, MART_SCHEMA, PAYMENT_SCHEMA, STAGING_SCHEMA, VENDOR_SCHEMA
from fareloom.session import fresh_work_dir
from fareloom.sources.landing import current_trips, latest_delivery_ids
from fareloom.sources.tables import TripTables, read_tables

LAYERS = {
    "staging.trips": STAGING_SCHEMA,
    "detail.trips": FACT_SCHEMA,
    "detail.vendor": VENDOR_SCHEMA,
    "detail.payment_type": PAYMENT_SCHEMA,
    "audit.load_log": AUDIT_SCHEMA,
    "mart.daily_revenue": MART_SCHEMA,
}
MONTH = "partition_date"


def create_tables(spark: SparkSession, root: str, reset: bool = False) -> None:
    """Create the namespaces under ``root`` and the six tables, where they are missing.

    Existing namespaces and tables stay where they are and keep their rows; with
    ``reset`` the rows of ``detail.trips`` alone are removed.
    """
    for namespace in dict.fromkeys(name.split(".")[0] for name in LAYERS):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{root.rstrip('/')}/{namespace}'")
    for name, schema in LAYERS.items():
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
        by_month = f"PARTITIONED BY ({MONTH})" if MONTH in schema.names else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {by_month}")
    if reset:
        spark.sql("TRUNCATE TABLE detail.trips")


def replace_rows(name: str, rows: DataFrame) -> None:
    """Replace all rows of a named table, matching columns by name."""
    rows.select(*rows.sparkSession.table(name).columns).write \
        .option("partitionOverwriteMode", "static").insertInto(name, overwrite=True)


def load_tables(spark: SparkSession, tables: TripTables) -> None:
    """Load every file month into the named tables; a repeated load replaces the one before."""
    replace_rows("detail.vendor", tables.vendors)
    replace_rows("detail.payment_type", tables.payments)
    valid = current_trips(tables.trips, tables.deliveries).where(is_valid_trip())
    staged = conform_typed(valid, keep=["source_file", MONTH]).withColumn("load_date", F.lit(None).cast("timestamp"))
    replace_rows("staging.trips", rebalanced(staged, [MONTH]))
    now = F.lit(load_time(None)).cast("timestamp")
    replace_rows("detail.trips", spark.table("staging.trips").withColumn("load_date", now))

    facts = spark.table("detail.trips")
    loaded = facts.groupBy("source_file").agg(F.count("*").alias("n"))
    files = latest_delivery_ids(tables.deliveries).select("file_name")
    replace_rows("audit.load_log", files.join(loaded, F.col("file_name") == F.col("source_file"), "left").select(
        F.lit("load_layers").alias("dag_id"), F.lit(uuid.uuid4().hex).alias("run_id"), "file_name",
        F.coalesce("n", F.lit(0)).alias("rows_loaded"), now.alias("load_ts")))
    mart = mart_from_fact(facts, spark.table("detail.vendor"), spark.table("detail.payment_type"))
    replace_rows("mart.daily_revenue", rebalanced(with_mart_load_time(mart, None), [MONTH]))


def create_layers(spark: SparkSession, tables_dir: str, warehouse: str | None = None, reset: bool = False) -> DataFrame:
    """Create the named tables, load every file month and count each table by its name.

    New namespaces go under ``warehouse``, or a fresh shared work folder if none is given.
    """
    create_tables(spark, warehouse or fresh_work_dir(spark, "layers"), reset)
    load_tables(spark, read_tables(spark, tables_dir))

    def counted(name: str) -> DataFrame:
        layer, table = name.split(".")
        months = F.count_distinct(MONTH) if MONTH in LAYERS[name].names else F.lit(None).cast("bigint")
        return spark.table(name).agg(F.count("*").alias("row_count"), months.alias("months")) \
            .select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "row_count", "months")

    return functools.reduce(DataFrame.unionByName, map(counted, LAYERS))


CREATE_LAYERS_SQL = CURRENT_TRIPS_SQL + """
, mart_groups AS (
  SELECT DISTINCT r.partition_date, CAST(r.tpep_pickup_datetime AS DATE) AS pickup_date,
         v.vendor_name, p.payment_type_desc
  FROM valid_trips r
  LEFT JOIN vendor_names v ON r.VendorID = v.vendor_id
  LEFT JOIN payment_codes p ON r.payment_type = p.payment_type
)
SELECT 'staging' AS layer, 'trips' AS table_name, COUNT(*) AS row_count,
       COUNT(DISTINCT partition_date) AS months FROM valid_trips
UNION ALL SELECT 'detail', 'trips', COUNT(*), COUNT(DISTINCT partition_date) FROM valid_trips
UNION ALL SELECT 'detail', 'vendor', COUNT(*), NULL FROM vendor_names
UNION ALL SELECT 'detail', 'payment_type', COUNT(*), NULL FROM payment_codes
UNION ALL SELECT 'audit', 'load_log', COUNT(DISTINCT file_name), NULL FROM file_deliveries
UNION ALL SELECT 'mart', 'daily_revenue', COUNT(*), COUNT(DISTINCT partition_date) FROM mart_groups
"""
"""Rows and file months of every named table after one load."""
