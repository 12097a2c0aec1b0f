"""Inputs shared by the jobs and the SQL statements that state their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareloom.functions.predicates import is_valid_trip
from fareloom.sources.landing import current_trips
from fareloom.sources.tables import read_tables

CURRENT_TRIPS_SQL = r"""
WITH current_delivery AS (
  SELECT delivery_id, file_name,
         CAST(strptime(regexp_extract(file_name, 'tripdata_(\d{4}-\d{2})', 1) || '-01',
                       '%Y-%m-%d') AS DATE) AS partition_date
  FROM (SELECT *, row_number() OVER (PARTITION BY file_name
                                     ORDER BY delivered_at DESC, delivery_id DESC) AS rn
        FROM file_deliveries) AS ranked
  WHERE rn = 1
),
current_trips AS (
  SELECT t.*, c.file_name AS source_file, c.partition_date
  FROM taxi_trips AS t JOIN current_delivery AS c ON t.delivery_id = c.delivery_id
),
valid_trips AS (
  SELECT * FROM current_trips
  WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND tpep_dropoff_datetime >= tpep_pickup_datetime
)
"""
"""Current trip rows (latest delivery per file name) and the valid ones, in DuckDB SQL."""


def current_inputs(spark: SparkSession, tables_dir: str):
    """Current trips with lineage, and both lookups, from the tables under ``tables_dir``."""
    t = read_tables(spark, tables_dir)
    return current_trips(t.trips, t.deliveries), t.vendors, t.payments


def valid_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid current trips with ``source_file`` and ``partition_date``."""
    cur, _, _ = current_inputs(spark, tables_dir)
    return cur.where(is_valid_trip())
