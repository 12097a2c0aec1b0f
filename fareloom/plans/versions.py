"""Every trip row with the period it was in force, so that any past state of the facts can be read.

A file's deliveries replace each other.  A row that occurs three times in a delivery has three
copies there, and copy ``k`` is in force during each delivery that holds at least ``k`` of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareloom.functions.months import file_month
from fareloom.functions.predicates import is_valid_trip
from fareloom.operators.enrich import bounded_broadcast
from fareloom.schemas import TRIP_COLUMNS, TRIP_FIELDS
from fareloom.session import fresh_work_dir
from fareloom.sources.tables import read_tables

REPEATS = 100_000
"""Copies of one row that one task writes at most."""

PARTITION = ["partition_date", "source_file"]
TYPES = {name: kind.simpleString() for name, _, kind in TRIP_COLUMNS}
VERSION_SCHEMA = ", ".join(["file_name string", *(f"{n} {t}" for n, t in TYPES.items()), "valid_from timestamp",
                            "valid_to timestamp", "partition_date date", "source_file string"])


def delivery_order(deliveries: DataFrame) -> DataFrame:
    """The listing with each delivery's place among those of its file, and when the next one landed."""
    by_file = Window.partitionBy("file_name").orderBy("delivered_at", "delivery_id")
    return deliveries.select("delivery_id", "file_name", "delivered_at", F.row_number().over(by_file).alias("place"),
                             F.lead("delivered_at").over(by_file).alias("next_at"),
                             F.count("*").over(Window.partitionBy("file_name")).alias("deliveries"))


def trip_versions(trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``file_name``, the trip columns, ``valid_from``, ``valid_to`` (null: still in force) and ``copies`` with that period.

    Rows of files delivered once need no comparison and are not shuffled.  Others are counted per delivery
    first, so a repeated row is one row from then on.  Copies between two counts that the row ever had share
    all their periods and are followed together.
    """
    listing = delivery_order(deliveries)
    valid = trips.where(is_valid_trip())
    once = valid.join(bounded_broadcast(listing.where("deliveries = 1")), "delivery_id").select(
        "file_name", *TRIP_FIELDS, F.col("delivered_at").alias("valid_from"), F.col("next_at").alias("valid_to"),
        F.lit(1).cast("long").alias("copies"))

    again = bounded_broadcast(listing.where("deliveries > 1"))
    counted = valid.join(again.select("delivery_id"), "delivery_id", "left_semi") \
        .groupBy("delivery_id", *TRIP_FIELDS).agg(F.count("*").alias("n")).join(again, "delivery_id")
    row = ["file_name", *TRIP_FIELDS]
    by_row = Window.partitionBy(*row).orderBy("place")

    def neighbour(step: int):
        beside = F.lag("place", step).over(by_row) == F.col("place") - step
        return F.when(beside, F.lag("n", step).over(by_row)).otherwise(0)

    levels = F.array_sort(F.collect_set("n").over(Window.partitionBy(*row)))
    changed = counted.withColumns({"before": neighbour(1), "after": neighbour(-1), "levels": levels}) \
        .withColumn("level", F.explode(F.filter("levels", lambda x: (x <= F.col("n")) & (x > F.least("before", "after")))))
    ends_here = F.col("level") > F.col("after")
    end = F.when(ends_here, F.col("next_at")).otherwise(F.lead("next_at").over(Window.partitionBy(*row, "level").orderBy("place")))
    lower = F.coalesce(F.array_max(F.filter("levels", lambda x: x < F.col("level"))), F.lit(0))
    runs = changed.withColumn("valid_to", end).where(F.col("level") > F.col("before")).select(
        *row, F.col("delivered_at").alias("valid_from"), "valid_to", (F.col("level") - lower).alias("copies"))
    return once.unionByName(runs)


def write_versions(trips: DataFrame, deliveries: DataFrame, path: str, since: dt.datetime | None = None) -> None:
    """Store the history under ``path``, by file month and file.

    With ``since``, only files delivered at or after it are worked out again and replaced: a delivery
    changes the history of no other file.
    """
    if since is not None:
        fresh = deliveries.where(F.col("delivered_at") >= F.lit(since)).select("file_name").distinct()
        deliveries = deliveries.join(bounded_broadcast(fresh), "file_name", "left_semi")
        trips = trips.join(bounded_broadcast(deliveries.select("delivery_id")), "delivery_id", "left_semi")
    parts = F.sequence(F.lit(0).cast("long"), F.col("copies") - 1, F.lit(REPEATS).cast("long"))
    rows = trip_versions(trips, deliveries) \
        .withColumns({"partition_date": file_month("file_name"), "source_file": F.col("file_name"), "part": F.explode(parts)}) \
        .withColumn("copies", F.least(F.col("copies") - F.col("part"), F.lit(REPEATS)).cast("int")).drop("part") \
        .hint("rebalance", *PARTITION).withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).drop("copy", "copies")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITION).parquet(path)


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(VERSION_SCHEMA).parquet(path)


def facts_as_of(versions: DataFrame, at: dt.datetime) -> DataFrame:
    """The trip rows in force at an instant: those of the latest deliveries that had landed by then."""
    moment = F.lit(at)
    in_force = (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    return versions.where(in_force).select("file_name", *TRIP_FIELDS)


def trip_version_history(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Every valid trip row with the period it was in force, stored and read back."""
    t = read_tables(spark, tables_dir)
    path = output or fresh_work_dir(spark, "trip-versions")
    write_versions(t.trips, t.deliveries, path)
    return read_versions(spark, path).drop(*PARTITION)


ROW = ", ".join(TRIP_FIELDS)
TRIP_VERSION_HISTORY_SQL = f"""
WITH listing AS (
  SELECT delivery_id, file_name, delivered_at, row_number() OVER by_file AS place, lead(delivered_at) OVER by_file AS next_at
  FROM file_deliveries WINDOW by_file AS (PARTITION BY file_name ORDER BY delivered_at, delivery_id)
),
copies AS (
  SELECT l.*, {ROW}, row_number() OVER (PARTITION BY t.delivery_id, {ROW}) AS copy
  FROM taxi_trips t JOIN listing l ON t.delivery_id = l.delivery_id
  WHERE tpep_dropoff_datetime >= tpep_pickup_datetime
),
runs AS (
  SELECT *, place - row_number() OVER (PARTITION BY file_name, {ROW}, copy ORDER BY place) AS run FROM copies
)
SELECT file_name, {ROW}, MIN(delivered_at) AS valid_from,
       CASE WHEN bool_and(next_at IS NOT NULL) THEN MAX(next_at) END AS valid_to
FROM runs GROUP BY file_name, {ROW}, copy, run
"""
