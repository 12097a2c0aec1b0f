"""How far the distributions of trip columns moved from one file month to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareloom.schemas import TRIP_COLUMNS
from fareloom.sources.landing import current_trips
from fareloom.sources.tables import read_tables

CODES = [name for name, _, kind in TRIP_COLUMNS if kind.simpleString() in ("int", "bigint", "string")]
MEASURES = [name for name, _, kind in TRIP_COLUMNS if kind.simpleString() == "double"]


def monthly_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of each trip column since the file month before: 0 is the same distribution, 1 nothing in common.

    Codes and text: half the summed differences of all values' shares, NULL included.  Measures:
    the greatest difference of the cumulative shares of non-null values, or NULL if a month has none.
    Rows are counted per value first, so the window runs over distinct values only.  The broadcast
    totals have one row per month and column.
    """
    t = read_tables(spark, tables_dir)
    nothing = F.lit(None)
    fields = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("code"),
                       nothing.cast("double").alias("measure")) for c in CODES]
    fields += [F.struct(F.lit(c).alias("column_name"), nothing.cast("string").alias("code"),
                        F.col(c).alias("measure")) for c in MEASURES]
    counts = current_trips(t.trips, t.deliveries).select("partition_date", F.inline(F.array(*fields))) \
        .groupBy("partition_date", "column_name", "code", "measure").agg(F.count("*").alias("n"))

    is_code = F.col("column_name").isin(CODES)
    totals = counts.groupBy("partition_date", "column_name").agg(
        F.sum(F.when(is_code | F.col("measure").isNotNull(), F.col("n"))).alias("total"))
    in_order = Window.partitionBy("column_name").orderBy("partition_date")
    months = totals.select("partition_date", "column_name", "total",
                           F.lag("partition_date").over(in_order).alias("previous_date"),
                           F.lag("total").over(in_order).alias("previous_total"),
                           F.lead("partition_date").over(in_order).alias("next_date"))
    shares = counts.where(is_code | F.col("measure").isNotNull()) \
        .join(F.broadcast(months.select("partition_date", "column_name", "total", "next_date")),
              ["partition_date", "column_name"]) \
        .withColumn("share", F.col("n") / F.col("total"))
    changes = shares.select("column_name", "code", "measure", F.inline(F.array(
        F.struct(F.col("partition_date").alias("partition_date"), F.col("share").alias("change")),
        F.struct(F.col("next_date").alias("partition_date"), (-F.col("share")).alias("change"))))) \
        .where("partition_date is not null") \
        .groupBy("partition_date", "column_name", "code", "measure").agg(F.sum("change").alias("change"))
    up_to = Window.partitionBy("partition_date", "column_name").orderBy("measure")
    drift = changes.withColumn("apart", F.sum("change").over(up_to)).groupBy("partition_date", "column_name").agg(
        F.when(is_code, F.sum(F.abs("change")) / 2).otherwise(F.max(F.abs("apart"))).alias("drift"))
    return months.where("previous_date is not null").join(drift, ["partition_date", "column_name"], "left").select(
        "partition_date", "previous_date", "column_name",
        F.when(F.col("total").isNotNull() & F.col("previous_total").isNotNull(), F.col("drift")).alias("drift"))
