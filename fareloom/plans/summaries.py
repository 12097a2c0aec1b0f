"""Small stored summaries of files that answer questions about any span of months.

Quantile and distinct-count sketches can be merged: the summary of a span is that of its files together.
Trips are read once, when their file is summarised.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareloom.functions.months import file_month
from fareloom.functions.predicates import finite_or_null, is_valid_trip
from fareloom.operators.enrich import bounded_broadcast
from fareloom.session import fresh_work_dir
from fareloom.sources.landing import latest_delivery_ids
from fareloom.sources.tables import read_tables

QUANTILE_SIZE = 2000
"""Items kept per level of a quantile sketch: ranks are off by about 0.25% of the rows at most."""

ROUTE_BITS = 14
"""Base-2 logarithm of the counters of a distinct-count sketch: a standard error of 0.8%."""

PARTITION = ["partition_date", "source_file"]
SUMMARY_SCHEMA = "delivery_id long, trips long, amounts binary, routes binary, partition_date date, source_file string"


def summarise_files(trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per file name: its delivery in force, its valid trips, and sketches of their amounts and routes.

    Sketches are built task by task and merged, so only they are shuffled.  A file without valid rows has null sketches.
    """
    route = F.concat_ws(":", *[F.coalesce(F.col(c).cast("string"), F.lit("none")) for c in ("PULocationID", "DOLocationID")])
    summed = trips.where(is_valid_trip()).groupBy("delivery_id").agg(
        F.count("*").alias("trips"), F.kll_sketch_agg_double(finite_or_null("total_amount"), F.lit(QUANTILE_SIZE)).alias("amounts"),
        F.hll_sketch_agg(route, F.lit(ROUTE_BITS)).alias("routes"))
    files = latest_delivery_ids(deliveries).select(
        "delivery_id", file_month("file_name").alias("partition_date"), F.col("file_name").alias("source_file"))
    return summed.join(bounded_broadcast(files), "delivery_id", "right") \
        .select("delivery_id", F.coalesce("trips", F.lit(0)).alias("trips"), "amounts", "routes", *PARTITION)


def write_summaries(trips: DataFrame, deliveries: DataFrame, path: str, since: dt.datetime | None = None) -> None:
    """Store one summary per file name; with ``since``, only of files delivered at or after it, leaving all others."""
    if since is not None:
        fresh = bounded_broadcast(deliveries.where(F.col("delivered_at") >= F.lit(since)).select("file_name").distinct())
        deliveries = deliveries.join(fresh, "file_name", "left_semi")
        trips = trips.join(bounded_broadcast(latest_delivery_ids(deliveries).select("delivery_id")), "delivery_id", "left_semi")
    summarise_files(trips, deliveries).hint("rebalance", *PARTITION).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITION).parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def span_statistics(summaries: DataFrame) -> DataFrame:
    """Trips, percentiles of amounts and distinct routes for every span between two months with trips.

    Files are merged into months first.  For each first month, the following ones are then added one by one.
    """
    months = summaries.where("trips > 0").groupBy("partition_date").agg(
        F.sum("trips").alias("trips"), F.kll_merge_agg_double("amounts", F.lit(QUANTILE_SIZE)).alias("amounts"),
        F.hll_union_agg("routes").alias("routes"))
    every = F.collect_set("partition_date").over(Window.partitionBy(F.lit(1)))
    spans = months.withColumn("every", every) \
        .withColumn("first_month", F.explode(F.filter("every", lambda m: m <= F.col("partition_date"))))
    onward = Window.partitionBy("first_month").orderBy("partition_date").rowsBetween(Window.unboundedPreceding, 0)
    merged = spans.select("first_month", F.col("partition_date").alias("last_month"), F.sum("trips").over(onward).alias("trips"),
                          F.kll_merge_agg_double("amounts", F.lit(QUANTILE_SIZE)).over(onward).alias("amounts"),
                          F.hll_union_agg("routes").over(onward).alias("routes"))
    some = F.kll_sketch_get_n_double("amounts") > 0
    return merged.select("first_month", "last_month", "trips", *[
        F.when(some, F.kll_sketch_get_quantile_double("amounts", F.lit(p))).alias(name)
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99"))], F.hll_sketch_estimate("routes").alias("routes"))


def month_range_statistics(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Summarise every file in force, then answer for every span of months from the stored summaries alone."""
    t = read_tables(spark, tables_dir)
    path = output or fresh_work_dir(spark, "file-summaries")
    write_summaries(t.trips, t.deliveries, path)
    return span_statistics(read_summaries(spark, path))
