"""Mart jobs: daily revenue by vendor and payment type over every file month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareloom.operators.enrich import enrich_trips
from fareloom.operators.mart import build_mart
from fareloom.plans.common import CURRENT_TRIPS_SQL, current_inputs

DAILY_REVENUE_SQL = CURRENT_TRIPS_SQL + """
SELECT partition_date, pickup_date,
       COALESCE(vendor_name, 'Unknown') AS vendor_name,
       COALESCE(payment_type_desc, 'Unknown') AS payment_type_desc,
       total_trips,
       CASE WHEN total_revenue IS NULL OR isnan(total_revenue) THEN 0.0 ELSE total_revenue END
         AS total_revenue,
       CASE WHEN avg_tip IS NULL OR isnan(avg_tip) THEN 0.0 ELSE avg_tip END AS avg_tip,
       CAST(COALESCE(total_passengers, 0) AS BIGINT) AS total_passengers
FROM (
  SELECT r.partition_date, CAST(r.tpep_pickup_datetime AS DATE) AS pickup_date,
         v.vendor_name, p.payment_type_desc,
         COUNT(*) AS total_trips, SUM(r.total_amount) AS total_revenue,
         AVG(r.tip_amount) AS avg_tip, SUM(r.passenger_count) AS total_passengers
  FROM valid_trips r
  LEFT JOIN vendor_names v ON r.VendorID = v.vendor_id
  LEFT JOIN payment_codes p ON r.payment_type = p.payment_type
  GROUP BY 1, 2, 3, 4
) AS g
"""
"""Daily revenue per file month, pickup date, vendor and payment label."""

ENRICH_TRIPS_SQL = CURRENT_TRIPS_SQL + """
SELECT t.VendorID, t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.passenger_count,
       t.trip_distance, t.RatecodeID, t.store_and_fwd_flag, t.PULocationID, t.DOLocationID,
       t.payment_type, t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount,
       t.improvement_surcharge, t.total_amount, t.congestion_surcharge, t.Airport_fee,
       t.cbd_congestion_fee, v.vendor_name, p.payment_type_desc
FROM current_trips t
LEFT JOIN vendor_names v ON t.VendorID = v.vendor_id
LEFT JOIN payment_codes p ON t.payment_type = p.payment_type
"""
"""Every current trip with its vendor and payment labels, unfilled."""


def daily_revenue_all_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue, tips and passengers by vendor and payment type, every file month at once.

    Trips picked up outside their file month stay under their file month, so
    one pickup date may appear under two file months.
    """
    cur, vendors, payments = current_inputs(spark, tables_dir)
    return build_mart(cur, vendors, payments)


def enriched_current_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 trip columns of every current trip plus its vendor and payment labels."""
    from fareloom.schemas import TRIP_FIELDS

    cur, vendors, payments = current_inputs(spark, tables_dir)
    return enrich_trips(cur, vendors, payments).select(
        *TRIP_FIELDS, "vendor_name", "payment_type_desc")
