"""Reports over the landing listing and the deliveries it records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareloom.functions.months import file_month, month_end
from fareloom.functions.predicates import finite_or_null
from fareloom.operators.enrich import bounded_broadcast
from fareloom.schemas import TRIP_FIELDS
from fareloom.sources.landing import current_deliveries
from fareloom.sources.tables import read_table

LISTING_FILE_MONTH_SQL = r"""CAST(strptime(regexp_extract(file_name, 'tripdata_(\d{4}-\d{2})', 1) || '-01', '%Y-%m-%d') AS DATE)"""

CURRENT_DELIVERIES_SQL = """
SELECT delivery_id, file_name, object_key, delivered_at, size_bytes, codec, etag, deliveries
FROM (SELECT *, row_number() OVER (PARTITION BY file_name
                                   ORDER BY delivered_at DESC, delivery_id DESC) AS rn,
             COUNT(*) OVER (PARTITION BY file_name) AS deliveries
      FROM file_deliveries) AS r
WHERE rn = 1
"""


def current_delivery_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivery in force for each file name, unchanged, with its delivery count."""
    return current_deliveries(read_table(spark, tables_dir, "file_deliveries"))


LANDING_INVENTORY_SQL = f"""
SELECT partition_date, COUNT(DISTINCT file_name) AS files, COUNT(*) AS deliveries,
       COUNT(DISTINCT CASE WHEN n > 1 THEN file_name END) AS redelivered_files,
       CAST(SUM(size_bytes) AS BIGINT) AS bytes,
       list_sort(list_distinct(list(upper(codec)))) AS codecs,
       MIN(delivered_at) AS first_delivery, MAX(delivered_at) AS last_delivery
FROM (SELECT *, {LISTING_FILE_MONTH_SQL} AS partition_date,
             COUNT(*) OVER (PARTITION BY file_name) AS n FROM file_deliveries) AS d
GROUP BY 1
"""


def landing_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, deliveries, redelivered files, bytes, codecs and landing times per file month.

    Deliveries are first reduced per file name, then per month: two small
    aggregates over the listing.
    """
    d = read_table(spark, tables_dir, "file_deliveries")
    per_file = d.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("size_bytes").alias("bytes"),
        F.collect_set(F.upper("codec")).alias("codecs"),
        F.min("delivered_at").alias("first"),
        F.max("delivered_at").alias("last"),
    )
    return per_file.groupBy(file_month("file_name").alias("partition_date")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("n").cast("bigint").alias("deliveries"),
        F.count_if(F.col("n") > 1).alias("redelivered_files"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("codecs")))).alias("codecs"),
        F.min("first").alias("first_delivery"),
        F.max("last").alias("last_delivery"),
    )


LATE_DELIVERY_REPORT_SQL = f"""
SELECT delivery_id, file_name, partition_date, delivered_at, lag_days_actual, redelivery
FROM (
  SELECT delivery_id, file_name, partition_date, delivered_at,
         (epoch_us(delivered_at) - epoch_us(CAST(partition_date + INTERVAL 1 MONTH AS TIMESTAMP)))
           / 86400000000.0 AS lag_days_actual,
         row_number() OVER (PARTITION BY file_name ORDER BY delivered_at, delivery_id) > 1
           AS redelivery
  FROM (SELECT *, {LISTING_FILE_MONTH_SQL} AS partition_date FROM file_deliveries) AS d
) AS l
WHERE lag_days_actual > 28
"""


def late_delivery_report(spark: SparkSession, tables_dir: str, lag_days: float = 28) -> DataFrame:
    """Deliveries that landed more than ``lag_days`` after their file month ended.

    The lag is measured from 00:00 UTC on the first day after the month, in
    fractional days, independent of the session time zone.
    """
    d = read_table(spark, tables_dir, "file_deliveries").withColumn(
        "partition_date", file_month("file_name"))
    end_us = F.unix_date(month_end("partition_date")).cast("long") * F.lit(86_400_000_000)
    lag = (F.unix_micros("delivered_at") - end_us) / F.lit(86_400_000_000.0)
    order = Window.partitionBy("file_name").orderBy("delivered_at", "delivery_id")
    out = d.select(
        "delivery_id", "file_name", "partition_date", "delivered_at",
        lag.alias("lag_days_actual"),
        (F.row_number().over(order) > 1).alias("redelivery"),
    )
    return out.where(F.col("lag_days_actual") > lag_days)



REDELIVERY_DIFF_SQL = f"""
WITH ordered AS (
  SELECT delivery_id,
         LAG(delivery_id) OVER (PARTITION BY file_name ORDER BY delivered_at, delivery_id)
           AS previous_id
  FROM file_deliveries
),
pairs AS (SELECT * FROM ordered WHERE previous_id IS NOT NULL),
cells AS (
  SELECT p.delivery_id AS target, 1 AS is_new, t.*
  FROM pairs p JOIN taxi_trips t ON t.delivery_id = p.delivery_id
  UNION ALL
  SELECT p.delivery_id AS target, 0 AS is_new, t.*
  FROM pairs p JOIN taxi_trips t ON t.delivery_id = p.previous_id
),
counted AS (
  SELECT target, SUM(is_new) AS n_new, SUM(1 - is_new) AS n_old,
         SUM(CASE WHEN is_new = 1 AND isfinite(total_amount) THEN total_amount ELSE 0 END)
           - SUM(CASE WHEN is_new = 0 AND isfinite(total_amount) THEN total_amount ELSE 0 END)
           AS revenue
  FROM cells GROUP BY target, {", ".join(TRIP_FIELDS)}
),
diff AS (
  SELECT target, SUM(least(n_new, n_old)) AS kept, SUM(n_old - least(n_new, n_old)) AS removed,
         SUM(n_new - least(n_new, n_old)) AS added, SUM(revenue) AS revenue_change
  FROM counted GROUP BY target
)
SELECT p.delivery_id, p.previous_id,
       CAST(COALESCE(kept, 0) AS BIGINT) AS kept, CAST(COALESCE(removed, 0) AS BIGINT) AS removed,
       CAST(COALESCE(added, 0) AS BIGINT) AS added, COALESCE(revenue_change, 0.0) AS revenue_change
FROM pairs p LEFT JOIN diff d ON d.target = p.delivery_id
"""


def previous_deliveries(deliveries: DataFrame) -> DataFrame:
    """``delivery_id`` and ``previous_id`` of every delivery that replaced another."""
    order = Window.partitionBy("file_name").orderBy("delivered_at", "delivery_id")
    return deliveries.select("delivery_id", F.lag("delivery_id").over(order).alias("previous_id")) \
        .where(F.col("previous_id").isNotNull())


def redelivery_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows kept, removed and added, and the revenue change, of each redelivery.

    Each redelivery is compared with the delivery it immediately replaced, as
    multisets over the 20 trip columns.  Rather than a full outer join on 20
    nullable keys, every trip row is tagged once as *new* (for its own
    delivery) and once as *old* (for its successor); one aggregate keyed by
    (target delivery, all columns) then holds both multiplicities.  Grouping
    treats NULL = NULL and NaN = NaN, and the partial step collapses repeats.
    The trips are scanned once: a broadcast role table tags each row with
    the comparisons it takes part in.
    """
    deliveries = read_table(spark, tables_dir, "file_deliveries")
    trips = read_table(spark, tables_dir, "taxi_trips")
    pairs = previous_deliveries(deliveries)
    # Each delivery plays up to two roles: new rows of its own comparison and
    # old rows of its successor's.  One broadcast join against this small
    # role table yields both from a single scan of the trips.
    roles = pairs.select("delivery_id", F.col("delivery_id").alias("target"), F.lit(1).alias("is_new")) \
        .unionByName(pairs.select(F.col("previous_id").alias("delivery_id"),
                                  F.col("delivery_id").alias("target"), F.lit(0).alias("is_new")))
    cells = trips.join(bounded_broadcast(roles), "delivery_id").select("target", "is_new", *TRIP_FIELDS)
    fin = finite_or_null("total_amount")
    counted = cells.groupBy("target", *TRIP_FIELDS).agg(
        F.sum("is_new").alias("n_new"),
        F.sum(1 - F.col("is_new")).alias("n_old"),
        F.sum(F.when(F.col("is_new") == 1, F.coalesce(fin, F.lit(0.0))).otherwise(
            -F.coalesce(fin, F.lit(0.0)))).alias("revenue"),
    )
    both = F.least("n_new", "n_old")
    diff = counted.groupBy("target").agg(
        F.sum(both).alias("kept"),
        F.sum(F.col("n_old") - both).alias("removed"),
        F.sum(F.col("n_new") - both).alias("added"),
        F.sum("revenue").alias("revenue_change"),
    )
    out = pairs.join(diff, pairs["delivery_id"] == diff["target"], "left")
    return out.select(
        "delivery_id", "previous_id",
        F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept"),
        F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed"),
        F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
        F.coalesce("revenue_change", F.lit(0.0)).alias("revenue_change"),
    )
