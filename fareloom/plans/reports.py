"""Analytical reports over the valid current trips.

All reports start from the same input: the trip rows of each file's delivery
in force, with the validity rule applied.  Each is a declarative plan -- hash
aggregates with map-side partial steps, windows only over already-aggregated
rows -- so Catalyst prunes the scan to the columns used and a hot zone or
vendor is combined before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareloom.functions.months import pickup_date, pickup_hour, pickup_month
from fareloom.functions.predicates import duration_minutes, finite_or_null
from fareloom.operators.enrich import enrich
from fareloom.plans.common import CURRENT_TRIPS_SQL, current_inputs, valid_current
from fareloom.schemas import UNKNOWN


def _finite_sum(c: str) -> F.Column:
    return F.sum(finite_or_null(c))


# --------------------------------------------------------------------------- zones, hours

HOURLY_PICKUPS_BY_ZONE_SQL = CURRENT_TRIPS_SQL + """
SELECT PULocationID AS pu_location_id, date_trunc('hour', tpep_pickup_datetime) AS pickup_hour,
       COUNT(*) AS trips,
       COALESCE(SUM(CASE WHEN isfinite(total_amount) THEN total_amount END), 0.0) AS revenue,
       AVG(trip_distance) AS avg_distance
FROM valid_trips GROUP BY 1, 2
"""


def hourly_pickups_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, revenue and mean distance per pickup zone and pickup hour."""
    v = valid_current(spark, tables_dir)
    return v.groupBy(
        F.col("PULocationID").alias("pu_location_id"), pickup_hour().alias("pickup_hour")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(_finite_sum("total_amount"), F.lit(0.0)).alias("revenue"),
        F.avg("trip_distance").alias("avg_distance"),
    )


OD_MATRIX_MONTHLY_SQL = CURRENT_TRIPS_SQL + """
SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month,
       PULocationID AS pu_location_id, DOLocationID AS do_location_id,
       COUNT(*) AS trips, SUM(trip_distance) AS total_distance,
       quantile_disc(date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime)
                     / 60000000.0, 0.5) AS median_minutes
FROM valid_trips GROUP BY 1, 2, 3
"""


def lower_median_with_totals(df: DataFrame, keys: list[str], value: str, out: str,
                             sums: dict[str, str] | None = None) -> DataFrame:
    """Row count, optional sums and the exact lower median of ``value`` per group.

    Rows are first counted per (group, value) -- a partial aggregate, so a
    hot group costs one row per distinct value, not one per trip.  A running
    count over each group's sorted distinct values then finds the value at
    rank ``ceil(n / 2)``, and a final aggregate on the already-partitioned
    rows gathers the group totals.  Work per group is bounded by its number
    of distinct values, never by its number of rows.
    """
    sums = sums or {}
    counted = df.groupBy(*keys, value).agg(
        F.count(F.lit(1)).alias("__n"), *[F.sum(c).alias(f"__s_{o}") for o, c in sums.items()])
    w_group = Window.partitionBy(*keys)
    w_run = w_group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumns({
        "__total": F.sum("__n").over(w_group),
        "__upto": F.sum("__n").over(w_run),
    })
    target = F.floor((F.col("__total") + 1) / 2)
    hit = (F.col("__upto") >= target) & (F.col("__upto") - F.col("__n") < target)
    return ranked.groupBy(*keys).agg(
        F.sum("__n").alias("trips"),
        *[F.sum(f"__s_{o}").alias(o) for o in sums],
        F.min(F.when(hit, F.col(value))).alias(out),
    )


def od_matrix_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, distance and median duration per pickup month and origin-destination pair."""
    v = valid_current(spark, tables_dir).select(
        pickup_month().alias("pickup_month"),
        F.col("PULocationID").alias("pu_location_id"),
        F.col("DOLocationID").alias("do_location_id"),
        "trip_distance",
        duration_minutes().alias("minutes"),
    )
    keys = ["pickup_month", "pu_location_id", "do_location_id"]
    g = lower_median_with_totals(v, keys, "minutes", "median_minutes",
                                 {"total_distance": "trip_distance"})
    return g.select(*keys, F.col("trips").cast("bigint").alias("trips"),
                    "total_distance", "median_minutes")


TRIP_DURATION_STATS_SQL = CURRENT_TRIPS_SQL + """
SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month,
       VendorID AS vendor_id, COUNT(*) AS trips,
       MIN(m) AS min_minutes, MAX(m) AS max_minutes, AVG(m) AS avg_minutes,
       AVG(trip_distance) AS avg_distance,
       COUNT(*) FILTER (WHERE trip_distance = 0) AS zero_distance_trips
FROM (SELECT *, date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime)
                / 60000000.0 AS m FROM valid_trips) AS t
GROUP BY 1, 2
"""


def trip_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration and distance statistics per pickup month and vendor code."""
    v = valid_current(spark, tables_dir).withColumn("__m", duration_minutes())
    return v.groupBy(pickup_month().alias("pickup_month"), F.col("VendorID").alias("vendor_id")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.min("__m").alias("min_minutes"),
        F.max("__m").alias("max_minutes"),
        F.avg("__m").alias("avg_minutes"),
        F.avg("trip_distance").alias("avg_distance"),
        F.count_if(F.col("trip_distance") == 0).alias("zero_distance_trips"),
    )


TIP_RATE_BY_PAYMENT_SQL = CURRENT_TRIPS_SQL + """
SELECT CAST(date_trunc('month', t.tpep_pickup_datetime) AS DATE) AS pickup_month,
       COALESCE(p.payment_type_desc, 'Unknown') AS payment_type_desc,
       COUNT(*) AS trips, COUNT(*) FILTER (WHERE t.tip_amount > 0) AS tipped_trips,
       SUM(t.tip_amount) / SUM(t.fare_amount) AS tip_rate
FROM valid_trips t LEFT JOIN payment_codes p ON t.payment_type = p.payment_type
WHERE t.fare_amount > 0 AND isfinite(t.tip_amount)
GROUP BY 1, 2
"""


def tip_rate_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tip relative to fare per pickup month and payment label, over trips with a fare."""
    cur, _, payments = current_inputs(spark, tables_dir)
    from fareloom.functions.predicates import is_finite, is_valid_trip

    v = cur.where(is_valid_trip() & (F.col("fare_amount") > 0) & is_finite("tip_amount"))
    e = enrich(v, payments, "payment_type", "payment_type", ["payment_type_desc"])
    return e.groupBy(
        pickup_month().alias("pickup_month"),
        F.coalesce("payment_type_desc", F.lit(UNKNOWN)).alias("payment_type_desc"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("tip_amount") > 0).alias("tipped_trips"),
        (F.sum("tip_amount") / F.sum("fare_amount")).alias("tip_rate"),
    )


AIRPORT_TRIP_SUMMARY_SQL = CURRENT_TRIPS_SQL + """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, PULocationID AS pu_location_id,
       COUNT(*) AS trips,
       SUM(CASE WHEN isfinite(total_amount) THEN total_amount END) AS revenue,
       SUM(Airport_fee) AS fees
FROM valid_trips WHERE Airport_fee > 0 GROUP BY 1, 2
"""


def airport_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trips, revenue and airport fees of trips charged the fee, per pickup zone."""
    v = valid_current(spark, tables_dir).where(F.col("Airport_fee") > 0)
    return v.groupBy(pickup_date().alias("pickup_date"), F.col("PULocationID").alias("pu_location_id")).agg(
        F.count(F.lit(1)).alias("trips"),
        _finite_sum("total_amount").alias("revenue"),
        F.sum("Airport_fee").alias("fees"),
    )


# --------------------------------------------------------------------------- approximate

def fare_percentiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of total_amount per pickup month and vendor code.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    partial aggregate ships a bounded summary per task instead of the values.
    Every returned value is an actual amount whose rank is within
    ``1 / accuracy`` of the group size of the exact rank.
    """
    from fareloom.functions.predicates import is_finite

    v = valid_current(spark, tables_dir).where(is_finite("total_amount"))
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    g = v.groupBy(pickup_month().alias("pickup_month"), F.col("VendorID").alias("vendor_id")).agg(
        F.count(F.lit(1)).alias("trips"), q.alias("__q"))
    return g.select("pickup_month", "vendor_id", "trips",
                    F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
                    F.col("__q")[2].alias("p99"))


def distinct_routes_approx(spark: SparkSession, tables_dir: str, method: str = "exact",
                           rsd: float = 0.01) -> DataFrame:
    """Distinct routes and pickup zones per pickup date, with exact trips.

    ``method="exact"`` (the default) de-duplicates (date, pickup, dropoff)
    in a partial aggregate -- each task ships one row per route it saw,
    bounded by zones x zones per day -- and counts the routes and zones of
    each date from those rows.  It always lies inside the 5% bound, which a
    sketch cannot promise for days with only a few zones.
    ``method="sketch"`` uses mergeable HyperLogLog++ sketches (``rsd`` is the
    relative standard deviation) for domains too large to de-duplicate.
    """
    v = valid_current(spark, tables_dir)
    if method == "sketch":
        return v.groupBy(pickup_date().alias("pickup_date")).agg(
            F.approx_count_distinct(F.struct("PULocationID", "DOLocationID"), rsd).alias("routes"),
            F.approx_count_distinct("PULocationID", rsd).alias("zones"),
            F.count(F.lit(1)).alias("trips"),
        )
    routes = v.groupBy(pickup_date().alias("pickup_date"), "PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("n"))
    return routes.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("routes"),
        F.count_distinct("PULocationID").alias("zones"),
        F.sum("n").cast("bigint").alias("trips"),
    )


BUSIEST_ZONE_HOURS_SQL = CURRENT_TRIPS_SQL + """
SELECT pickup_month, pu_location_id, hour, est_trips FROM (
  SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month,
         PULocationID AS pu_location_id, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
         COUNT(*) AS est_trips,
         SUM(COUNT(*)) OVER (PARTITION BY CAST(date_trunc('month', tpep_pickup_datetime) AS DATE))
           AS month_trips
  FROM valid_trips GROUP BY 1, 2, 3
) AS c WHERE est_trips > 0.01 * month_trips
"""


def busiest_zone_hours(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Pickup zone and hour-of-day pairs holding more than ``share`` of a month's trips.

    The item domain is bounded (zones x 24 hours), so the summary is a
    per-month count table of at most that many rows, built by a partial
    aggregate: each task ships one counter per item it saw.  Counts are
    exact, which lies inside any heavy-hitter error bound.
    """
    v = valid_current(spark, tables_dir)
    counts = v.groupBy(
        pickup_month().alias("pickup_month"),
        F.col("PULocationID").alias("pu_location_id"),
        F.hour("tpep_pickup_datetime").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("est_trips"))
    month_total = F.sum("est_trips").over(Window.partitionBy("pickup_month"))
    return counts.withColumn("__month", month_total).where(
        F.col("est_trips") > F.col("__month") * share).select(
        "pickup_month", "pu_location_id", "hour", "est_trips")


# --------------------------------------------------------------------------- revenue views

def _vendor_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur, vendors, _ = current_inputs(spark, tables_dir)
    from fareloom.functions.predicates import is_valid_trip

    v = enrich(cur.where(is_valid_trip()), vendors, "VendorID", "vendor_id", ["vendor_name"])
    return v.withColumn("vendor_name", F.coalesce("vendor_name", F.lit(UNKNOWN)))


VENDOR_LABELLED_SQL = CURRENT_TRIPS_SQL + """,
labelled AS (
  SELECT t.*, COALESCE(v.vendor_name, 'Unknown') AS vendor_label
  FROM valid_trips t LEFT JOIN vendor_names v ON t.VendorID = v.vendor_id
)
"""

MONTHLY_REVENUE_BY_VENDOR_SQL = VENDOR_LABELLED_SQL + """
SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month,
       vendor_label AS vendor_name, COUNT(*) AS trips,
       COALESCE(SUM(CASE WHEN isfinite(total_amount) THEN total_amount END), 0.0) AS revenue,
       SUM(CASE WHEN isfinite(tip_amount) THEN tip_amount END) AS tips
FROM labelled GROUP BY 1, 2
"""


def monthly_revenue_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, revenue and tips per pickup month and vendor label ('Unknown' for no label)."""
    v = _vendor_labelled(spark, tables_dir)
    return v.groupBy(pickup_month().alias("pickup_month"), "vendor_name").agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(_finite_sum("total_amount"), F.lit(0.0)).alias("revenue"),
        _finite_sum("tip_amount").alias("tips"),
    )


REVENUE_ROLLUP_CUBE_SQL = CURRENT_TRIPS_SQL + """
SELECT pickup_date, vendor_name, payment_type_desc,
       CAST(GROUPING(pickup_date, vendor_name, payment_type_desc) AS INTEGER) AS level,
       COUNT(*) AS trips,
       COALESCE(SUM(CASE WHEN isfinite(total_amount) THEN total_amount END), 0.0) AS revenue
FROM (
  SELECT CAST(t.tpep_pickup_datetime AS DATE) AS pickup_date,
         COALESCE(v.vendor_name, 'Unknown') AS vendor_name,
         COALESCE(p.payment_type_desc, 'Unknown') AS payment_type_desc, t.total_amount
  FROM valid_trips t
  LEFT JOIN vendor_names v ON t.VendorID = v.vendor_id
  LEFT JOIN payment_codes p ON t.payment_type = p.payment_type
) AS l
GROUP BY CUBE (pickup_date, vendor_name, payment_type_desc)
"""


def revenue_rollup_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue for every grouping set of date, vendor and payment label.

    The trips are first aggregated at the finest grain; the cube then expands
    that small result eight ways instead of expanding every trip row.
    """
    from fareloom.operators.enrich import enrich_trips
    from fareloom.functions.predicates import is_valid_trip

    cur, vendors, payments = current_inputs(spark, tables_dir)
    e = enrich_trips(cur.where(is_valid_trip()), vendors, payments)
    fine = e.groupBy(
        pickup_date().alias("pickup_date"),
        F.coalesce("vendor_name", F.lit(UNKNOWN)).alias("vendor_name"),
        F.coalesce("payment_type_desc", F.lit(UNKNOWN)).alias("payment_type_desc"),
    ).agg(F.count(F.lit(1)).alias("trips"), _finite_sum("total_amount").alias("revenue"))
    cube = fine.cube("pickup_date", "vendor_name", "payment_type_desc").agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("trips").alias("trips"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )
    return cube.select("pickup_date", "vendor_name", "payment_type_desc", "level",
                       F.col("trips").cast("bigint").alias("trips"), "revenue")


def _vendor_days(spark: SparkSession, tables_dir: str, fill_revenue: bool) -> DataFrame:
    v = _vendor_labelled(spark, tables_dir)
    revenue = _finite_sum("total_amount")
    if fill_revenue:
        revenue = F.coalesce(revenue, F.lit(0.0))
    return v.groupBy("vendor_name", pickup_date().alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"), revenue.alias("revenue"))


DAILY_REVENUE_RUNNING_TOTAL_SQL = VENDOR_LABELLED_SQL + """
SELECT vendor_name, pickup_date, day_revenue,
       SUM(day_revenue) OVER (PARTITION BY vendor_name, date_trunc('month', pickup_date)
                              ORDER BY pickup_date
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mtd_revenue
FROM (
  SELECT vendor_label AS vendor_name, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
         COALESCE(SUM(CASE WHEN isfinite(total_amount) THEN total_amount END), 0.0) AS day_revenue
  FROM labelled GROUP BY 1, 2
) AS d
"""


def daily_revenue_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day revenue and month-to-date revenue per vendor label and pickup date.

    The window runs over the per-day rows of one vendor and month, at most 31.
    """
    d = _vendor_days(spark, tables_dir, fill_revenue=True)
    w = (Window.partitionBy("vendor_name", F.trunc("pickup_date", "MM"))
         .orderBy("pickup_date").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return d.select("vendor_name", "pickup_date", F.col("revenue").alias("day_revenue"),
                    F.sum("revenue").over(w).alias("mtd_revenue"))


REVENUE_DAY_OVER_DAY_SQL = VENDOR_LABELLED_SQL + """
SELECT vendor_name, pickup_date, trips, revenue,
       LAG(pickup_date) OVER w AS prev_date,
       trips - LAG(trips) OVER w AS trips_change,
       revenue - LAG(revenue) OVER w AS revenue_change
FROM (
  SELECT vendor_label AS vendor_name, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
         COUNT(*) AS trips,
         SUM(CASE WHEN isfinite(total_amount) THEN total_amount END) AS revenue
  FROM labelled GROUP BY 1, 2
) AS d
WINDOW w AS (PARTITION BY vendor_name ORDER BY pickup_date)
"""


def revenue_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue per vendor and date, with the change since the vendor's previous date."""
    d = _vendor_days(spark, tables_dir, fill_revenue=False)
    w = Window.partitionBy("vendor_name").orderBy("pickup_date")
    return d.select(
        "vendor_name", "pickup_date", "trips", "revenue",
        F.lag("pickup_date").over(w).alias("prev_date"),
        (F.col("trips") - F.lag("trips").over(w)).alias("trips_change"),
        (F.col("revenue") - F.lag("revenue").over(w)).alias("revenue_change"),
    )


VENDOR_DAILY_SHARE_SQL = VENDOR_LABELLED_SQL + """
SELECT pickup_date, vendor_name, trips,
       SUM(trips) OVER (PARTITION BY pickup_date) AS day_trips,
       trips / SUM(trips) OVER (PARTITION BY pickup_date) AS share
FROM (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, vendor_label AS vendor_name,
         COUNT(*) AS trips
  FROM labelled GROUP BY 1, 2
) AS d
"""


def vendor_daily_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vendor label's trips, the day's trips and its share of them."""
    d = _vendor_days(spark, tables_dir, fill_revenue=False)
    day = F.sum("trips").over(Window.partitionBy("pickup_date"))
    return d.select("pickup_date", "vendor_name", "trips",
                    day.cast("bigint").alias("day_trips"),
                    (F.col("trips") / day).alias("share"))


TOP_PICKUP_ZONES_BY_REVENUE_SQL = CURRENT_TRIPS_SQL + """
SELECT pickup_month, pu_location_id, revenue, trips, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY pickup_month
                                    ORDER BY revenue DESC NULLS LAST,
                                             pu_location_id ASC NULLS LAST) AS INTEGER) AS rank
  FROM (
    SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month,
           PULocationID AS pu_location_id,
           SUM(CASE WHEN isfinite(total_amount) THEN total_amount END) AS revenue,
           COUNT(*) AS trips
    FROM valid_trips GROUP BY 1, 2
  ) AS z
) AS r WHERE rank <= 10
"""


def top_pickup_zones_by_revenue(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` pickup zones by revenue in each pickup month; ties go to the smaller zone id.

    Zones are aggregated first, so the ranking window sorts one row per zone
    and month.
    """
    v = valid_current(spark, tables_dir)
    z = v.groupBy(pickup_month().alias("pickup_month"), F.col("PULocationID").alias("pu_location_id")).agg(
        _finite_sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("pickup_month").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("pu_location_id").asc_nulls_last())
    return z.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)


PAYMENT_MIX_BY_VENDOR_SQL = CURRENT_TRIPS_SQL + """
SELECT pickup_month, vendor_name, payment_type_desc, trips,
       SUM(trips) OVER (PARTITION BY pickup_month, vendor_name) AS vendor_trips,
       trips / SUM(trips) OVER (PARTITION BY pickup_month, vendor_name) AS share
FROM (
  SELECT CAST(date_trunc('month', t.tpep_pickup_datetime) AS DATE) AS pickup_month,
         COALESCE(v.vendor_name, 'Unknown') AS vendor_name,
         COALESCE(p.payment_type_desc, 'Unknown') AS payment_type_desc, COUNT(*) AS trips
  FROM valid_trips t
  LEFT JOIN vendor_names v ON t.VendorID = v.vendor_id
  LEFT JOIN payment_codes p ON t.payment_type = p.payment_type
  GROUP BY 1, 2, 3
) AS g
"""


def payment_mix_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment label's share of a vendor's valid trips per pickup month.

    Labels are looked up as in the mart and shown as 'Unknown' when missing,
    before grouping.  The share window runs over the aggregated rows of one
    month and vendor.
    """
    from fareloom.functions.predicates import is_valid_trip
    from fareloom.operators.enrich import enrich_trips

    cur, vendors, payments = current_inputs(spark, tables_dir)
    e = enrich_trips(cur.where(is_valid_trip()), vendors, payments)
    g = e.groupBy(
        pickup_month().alias("pickup_month"),
        F.coalesce("vendor_name", F.lit(UNKNOWN)).alias("vendor_name"),
        F.coalesce("payment_type_desc", F.lit(UNKNOWN)).alias("payment_type_desc"),
    ).agg(F.count(F.lit(1)).alias("trips"))
    total = F.sum("trips").over(Window.partitionBy("pickup_month", "vendor_name"))
    return g.select("pickup_month", "vendor_name", "payment_type_desc", "trips",
                    total.cast("bigint").alias("vendor_trips"), (F.col("trips") / total).alias("share"))
