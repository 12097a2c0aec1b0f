"""Trips that drive between the same zones at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareloom.functions.months import pickup_hour
from fareloom.plans.common import CURRENT_TRIPS_SQL, valid_current
from fareloom.schemas import DROPOFF, PICKUP

ROUTE = ["PULocationID", "DOLocationID"]
TRIP = ["delivery_id", PICKUP, DROPOFF, *ROUTE]


def trips_alongside(trips: DataFrame) -> DataFrame:
    """Each trip's ``TRIP`` columns and ``others``: how many other trips of its route it shares an instant with.

    A trip meets all trips that start before it ends, but for those that ended by the time it starts.  Both are
    places in the order of starts and ends, so no pairs are formed.  Starts and ends are
    counted within each hour of a route and added to the sums of the hours before, so a busy route is spread over
    its hours.  Trips without a zone or of zero length meet no one.
    """
    underway = F.coalesce((F.col(DROPOFF) > F.col(PICKUP)) & F.col(ROUTE[0]).isNotNull() & F.col(ROUTE[1]).isNotNull(), F.lit(False))
    moments = F.array(F.struct(F.col(DROPOFF).alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends")),
                      F.struct(F.col(PICKUP).alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends")))
    events = trips.where(underway).select(*TRIP, F.inline(moments)).withColumn("hour", pickup_hour("at"))
    earlier = Window.partitionBy(*ROUTE).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy(*ROUTE, "hour").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends")).select(
        *ROUTE, "hour", *[F.coalesce(F.sum(x).over(earlier), F.lit(0)).alias(f"{x}_before") for x in ("starts", "ends")])
    # At one instant ends come before starts: a trip that ends as another starts has left the road.
    so_far = Window.partitionBy(*ROUTE, "hour").orderBy("at", "starts")
    placed = events.join(carried, [*ROUTE, "hour"]).select(
        *TRIP, "starts", *[(F.col(f"{x}_before") + F.sum(x).over(so_far)).alias(f"{x}_so_far") for x in ("starts", "ends")])
    met = placed.groupBy(*TRIP).agg(
        F.sum("starts").alias("copies"),
        (F.max(F.when(F.col("starts") == 0, F.col("starts_so_far"))) - F.max(F.when(F.col("starts") == 1, F.col("ends_so_far"))) - 1)
        .alias("others"))
    return met.withColumn("copy", F.explode(F.expr("sequence(1, copies)"))).select(*TRIP, "others") \
        .unionByName(trips.where(~underway).select(*TRIP, F.lit(0).cast("long").alias("others")))


def shared_ride_potential(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each valid trip, the number of others that could have shared its taxi."""
    return trips_alongside(valid_current(spark, tables_dir))


SHARED_RIDE_POTENTIAL_SQL = CURRENT_TRIPS_SQL + """
, numbered AS (SELECT *, row_number() OVER () AS id FROM valid_trips)
SELECT a.delivery_id, a.tpep_pickup_datetime, a.tpep_dropoff_datetime, a.PULocationID, a.DOLocationID, COUNT(b.id) AS others
FROM numbered a LEFT JOIN numbered b
  ON a.PULocationID = b.PULocationID AND a.DOLocationID = b.DOLocationID AND a.id <> b.id
 AND greatest(a.tpep_pickup_datetime, b.tpep_pickup_datetime) < least(a.tpep_dropoff_datetime, b.tpep_dropoff_datetime)
GROUP BY a.id, a.delivery_id, a.tpep_pickup_datetime, a.tpep_dropoff_datetime, a.PULocationID, a.DOLocationID
"""
