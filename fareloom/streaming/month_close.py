"""Published daily figures that never change: file months are closed once, later deliveries booked beside them.

The stream keeps the daily figures of each delivery.  Once everything that has landed is read, the entries that have
become due are added to a ledger.  They follow from landing times alone, not from when the job ran.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareloom.functions.months import file_month, month_end, pickup_date
from fareloom.functions.predicates import finite_or_null, is_valid_trip
from fareloom.sources import fs
from fareloom.streaming.sources import in_one_task, run_available

FIGURES_SCHEMA = "delivery_id long, pickup_date date, trips long, revenue double"
LEDGER_SCHEMA = ("partition_date date, pickup_date date, booked_by long, trips_added long, trips_removed long, "
                 "revenue_added double, revenue_removed double")
CLOSE_DAYS = 28


def with_closing_times(listing: DataFrame, close_days: int) -> DataFrame:
    """The listing with each delivery's file month, when that closes, and the file's deliveries before and after."""
    by_file = Window.partitionBy("file_name").orderBy("delivered_at", "delivery_id")
    month = file_month("file_name")
    closes = F.timestamp_seconds(F.unix_date(F.date_add(month_end(month), close_days)).cast("long") * 86_400)
    return listing.where(month.isNotNull()).select(
        "delivery_id", "delivered_at", month.alias("partition_date"), closes.alias("closes_at"),
        F.lag("delivery_id").over(by_file).alias("previous_id"), F.lead("delivered_at").over(by_file).alias("next_at"))


def due_entries(figures: DataFrame, listing: DataFrame, until: dt.datetime, close_days: int = CLOSE_DAYS) -> DataFrame:
    """All ledger entries that are due once every delivery up to ``until`` has landed.

    A month's closing entry (``booked_by`` null) sums the deliveries in force when it closed.  Each later delivery
    of the month adds its own figures and removes those of the delivery it replaced.
    """
    landed = with_closing_times(listing.where(F.col("delivered_at") <= F.lit(until)), close_days) \
        .where(F.col("closes_at") <= F.lit(until))
    late = F.col("delivered_at") > F.col("closes_at")
    in_force = ~late & (F.col("next_at").isNull() | (F.col("next_at") > F.col("closes_at")))
    added = landed.where(in_force | late).select("partition_date", F.when(late, F.col("delivery_id")).alias("booked_by"),
                                                 "delivery_id", F.lit(1).alias("sign"))
    removed = landed.where(late & F.col("previous_id").isNotNull()).select(
        "partition_date", F.col("delivery_id").alias("booked_by"), F.col("previous_id").alias("delivery_id"), F.lit(-1).alias("sign"))

    def total(measure: str, sign: int):
        return F.coalesce(F.sum(F.when(F.col("sign") == sign, F.col(measure))), F.lit(0))

    return figures.where("trips > 0").join(added.unionByName(removed), "delivery_id") \
        .groupBy("partition_date", "pickup_date", "booked_by").agg(
            total("trips", 1).alias("trips_added"), total("trips", -1).alias("trips_removed"),
            total("revenue", 1).cast("double").alias("revenue_added"), total("revenue", -1).cast("double").alias("revenue_removed"))


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Every entry of the bookings that were written to their end."""
    root = f"{ledger_dir}/entries"
    done = [f"{root}/{n}" for n in fs.list_names(spark, root) if fs.exists(spark, f"{root}/{n}/_SUCCESS")]
    return spark.read.schema(LEDGER_SCHEMA).parquet(*done) if done else spark.createDataFrame([], LEDGER_SCHEMA)


def book(spark: SparkSession, listing: DataFrame, ledger_dir: str, until: dt.datetime | None = None,
         close_days: int = CLOSE_DAYS) -> None:
    """Add the entries that have become due to the ledger; those already there stay as they are.

    ``until`` says up to when everything listed has landed, by default the newest delivery that the stream has read.  A
    booking is named by it and counts once it is complete, so one cut short is written anew.
    """
    if not fs.exists(spark, f"{ledger_dir}/figures"):
        return
    figures = spark.read.schema(FIGURES_SCHEMA).parquet(f"{ledger_dir}/figures")
    newest = listing.join(figures.select("delivery_id").distinct(), "delivery_id").agg(F.max("delivered_at")).first()[0]
    until = until or newest
    if until is None:
        return
    target = f"{ledger_dir}/entries/until={until:%Y%m%dT%H%M%S%f}"
    if fs.exists(spark, f"{target}/_SUCCESS"):
        return
    known = read_ledger(spark, ledger_dir).select(F.col("partition_date").alias("month"), F.col("booked_by").alias("by")).distinct()
    due = due_entries(figures, listing, until, close_days)
    fresh = due.join(known, (F.col("partition_date") == F.col("month")) & F.col("booked_by").eqNullSafe(F.col("by")), "left_anti")
    fresh.coalesce(8).write.mode("overwrite").parquet(target)


def close_months(spark: SparkSession, landing_dir: str, listing_path: str, ledger_dir: str, checkpoint: str,
                 close_days: int = CLOSE_DAYS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read what has landed, book what is due and return the ledger.

    Run it again whenever files have landed, in the order of their delivery.  Each micro-batch stores its figures in its
    own folder, so a repeated one changes nothing.
    """
    def apply(batch: DataFrame, batch_id: str) -> None:
        valid = F.when(is_valid_trip(), 1)
        in_one_task(batch, max_files_per_trigger).groupBy("delivery_id", pickup_date().alias("pickup_date")).agg(
            F.count(valid).alias("trips"), F.coalesce(F.sum(F.when(is_valid_trip(), finite_or_null("total_amount"))), F.lit(0.0))
            .alias("revenue")).write.mode("overwrite").parquet(f"{ledger_dir}/figures/batch={batch_id}")

    run_available(spark, landing_dir, checkpoint, apply, max_files_per_trigger,
                  ["delivery_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "total_amount"])
    book(spark, spark.read.parquet(listing_path), ledger_dir, close_days=close_days)
    return read_ledger(spark, ledger_dir)


MONTH_CLOSE_SQL = r"""
WITH listing AS (
  SELECT *, CAST(partition_date + INTERVAL 1 MONTH + INTERVAL 28 DAY AS TIMESTAMPTZ) AS closes_at,
         lag(delivery_id) OVER by_file AS previous_id, lead(delivered_at) OVER by_file AS next_at
  FROM (SELECT delivery_id, file_name, delivered_at, CAST(strptime(regexp_extract(file_name, 'tripdata_(\d{4}-\d{2})', 1) || '-01',
                                                                   '%Y-%m-%d') AS DATE) AS partition_date FROM file_deliveries)
  WINDOW by_file AS (PARTITION BY file_name ORDER BY delivered_at, delivery_id)
),
closed AS (SELECT * FROM listing WHERE closes_at <= (SELECT MAX(delivered_at) FROM file_deliveries)),
parts AS (
  SELECT partition_date, NULL AS booked_by, delivery_id, 1 AS sign FROM closed
  WHERE delivered_at <= closes_at AND (next_at IS NULL OR next_at > closes_at)
  UNION ALL SELECT partition_date, delivery_id, delivery_id, 1 FROM closed WHERE delivered_at > closes_at
  UNION ALL SELECT partition_date, delivery_id, previous_id, -1 FROM closed WHERE delivered_at > closes_at
)
SELECT p.partition_date, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, CAST(booked_by AS BIGINT) AS booked_by,
       COUNT(*) FILTER (WHERE sign = 1) AS trips_added, COUNT(*) FILTER (WHERE sign = -1) AS trips_removed,
       COALESCE(SUM(total_amount) FILTER (WHERE sign = 1 AND isfinite(total_amount)), 0) AS revenue_added,
       COALESCE(SUM(total_amount) FILTER (WHERE sign = -1 AND isfinite(total_amount)), 0) AS revenue_removed
FROM parts p JOIN taxi_trips t ON t.delivery_id = p.delivery_id
WHERE tpep_dropoff_datetime >= tpep_pickup_datetime
GROUP BY 1, 2, 3
"""
"""The whole ledger once every listed delivery has landed, with months closing after 28 days."""
