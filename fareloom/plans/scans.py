"""Scans and row transforms: what each load step sees of the current trip files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.functions.months import file_month, month_keys, pickup_date
from fareloom.operators.transforms import cast_timestamps, conform, month_slice
from fareloom.plans.common import CURRENT_TRIPS_SQL, current_inputs
from fareloom.schemas import TRIP_FIELDS
from fareloom.sources.landing import current_trips
from fareloom.sources.parquet import read_declared, read_month
from fareloom.sources.tables import read_table, table_path

DEFAULT_MONTH = "2026-01-01"
"""Month a month-scoped job addresses when none is given."""

TRIP_SELECT = ", ".join(TRIP_FIELDS)

PARQUET_MONTH_SCAN_SQL = CURRENT_TRIPS_SQL + f"""
SELECT {TRIP_SELECT}, delivery_id FROM current_trips WHERE partition_date = DATE '2026-01-01'
"""


def parquet_month_scan(spark: SparkSession, tables_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Current trip rows of one file month's files, with the schema the files carry."""
    trips = spark.read.parquet(table_path(tables_dir, "taxi_trips"))
    deliveries = read_table(spark, tables_dir, "file_deliveries")
    return read_month(trips, deliveries, month)


DECLARED_SCHEMA_SCAN_SQL = CURRENT_TRIPS_SQL + f"SELECT {TRIP_SELECT} FROM current_trips"


def declared_schema_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current trip rows read through the fixed 20-column declaration."""
    trips = read_declared(spark, table_path(tables_dir, "taxi_trips"), with_delivery=True)
    deliveries = read_table(spark, tables_dir, "file_deliveries")
    return current_trips(trips, deliveries, lineage=False).select(*TRIP_FIELDS)


CONFORM_COLUMNS_SQL = CURRENT_TRIPS_SQL + """
SELECT VendorID AS vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
       trip_distance, RatecodeID AS ratecode_id, store_and_fwd_flag,
       PULocationID AS pu_location_id, DOLocationID AS do_location_id, payment_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       total_amount, congestion_surcharge, Airport_fee AS airport_fee, cbd_congestion_fee
FROM current_trips
"""


def conform_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current trips under the warehouse column names, other columns dropped."""
    cur, _, _ = current_inputs(spark, tables_dir)
    return conform(cur)


ADD_LINEAGE_SQL = CURRENT_TRIPS_SQL + f"""
SELECT {TRIP_SELECT}, source_file, partition_date FROM current_trips
"""


def add_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current trips stamped with their file name and the first day of its month."""
    cur, _, _ = current_inputs(spark, tables_dir)
    return cur.select(*TRIP_FIELDS, "source_file", "partition_date")


CAST_TRIP_TIMESTAMPS_SQL = CURRENT_TRIPS_SQL + f"SELECT {TRIP_SELECT} FROM current_trips"


def cast_trip_timestamps(spark: SparkSession, tables_dir: str, zoned: bool = False) -> DataFrame:
    """Current trips with both times as wall-clock ``timestamp_ntz`` (or UTC instants)."""
    cur, _, _ = current_inputs(spark, tables_dir)
    return cast_timestamps(cur.select(*TRIP_FIELDS), zoned=zoned)


MONTH_SLICE_SQL = CURRENT_TRIPS_SQL + f"""
SELECT {TRIP_SELECT}, partition_date FROM current_trips WHERE partition_date = DATE '2026-01-01'
"""


def month_slice_rows(spark: SparkSession, tables_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Current trips of one file month with their ``partition_date``; strays of others excluded."""
    cur, _, _ = current_inputs(spark, tables_dir)
    return month_slice(cur, month).select(*TRIP_FIELDS, "partition_date")


MONTH_KEYS_SQL = r"""
SELECT partition_date, strftime(partition_date, '%Y-%m') AS month_text,
       'tripdata_' || strftime(partition_date, '%Y-%m') AS month_file,
       'p' || strftime(partition_date, '%Y_%m') AS partition_name,
       CAST(year(partition_date) * 100 + month(partition_date) AS INTEGER) AS month_number
FROM (SELECT DISTINCT CAST(strptime(regexp_extract(file_name, 'tripdata_(\d{4}-\d{2})', 1)
                                    || '-01', '%Y-%m-%d') AS DATE) AS partition_date
      FROM file_deliveries) AS m
"""


def month_name_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct file month's name forms for files, partitions and mart partitions."""
    months = read_table(spark, tables_dir, "file_deliveries").select(
        file_month("file_name").alias("m")).distinct()
    keys = month_keys("m")
    return months.select(*[c.alias(n) for n, c in keys.items()])


MONTH_BOUNDS_SQL = CURRENT_TRIPS_SQL + """
SELECT pickup_date, CAST(date_trunc('month', pickup_date) AS DATE) AS month_start,
       CAST(date_trunc('month', pickup_date) + INTERVAL 1 MONTH AS DATE) AS month_end
FROM (SELECT DISTINCT CAST(tpep_pickup_datetime AS DATE) AS pickup_date
      FROM current_trips WHERE tpep_pickup_datetime IS NOT NULL) AS d
"""


def pickup_month_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct pickup date with its month as a half-open ``[start, end)`` range."""
    from fareloom.functions.months import month_bounds

    cur, _, _ = current_inputs(spark, tables_dir)
    dates = cur.select(pickup_date().alias("pickup_date")).where(
        F.col("pickup_date").isNotNull()).distinct()
    start, end = month_bounds("pickup_date")
    return dates.select("pickup_date", start.alias("month_start"), end.alias("month_end"))


