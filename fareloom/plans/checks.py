"""Data-quality reports and gates over the current trips.

Gates collect only their per-month statistics -- one row per file month --
never trip rows.  Each gate has a report form (a DataFrame with a verdict per
month) and a job form that raises before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareloom.functions.months import file_month, normalise_month, pickup_month
from fareloom.functions.predicates import finite_or_null, is_valid_trip
from fareloom.operators.enrich import bounded_broadcast, enrich
from fareloom.operators.transforms import invalid_trips
from fareloom.plans.common import CURRENT_TRIPS_SQL, current_inputs, valid_current
from fareloom.schemas import AMOUNT_COMPONENTS, TRIP_COLUMNS, TRIP_FIELDS
from fareloom.sources.tables import read_tables


class GateError(RuntimeError):
    """A quality gate failed; nothing was written for the named months."""


# --------------------------------------------------------------------------- counts and gates

def month_counts(trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Total and valid current rows per file month that has a delivery in force.

    Trips are first reduced to one row per delivery (partial aggregate), so
    the join to the listing and the month grouping touch one row per file.
    The (small) resolved listing is the broadcast side of a right outer
    join, so every delivery in force appears: a month whose files hold no
    rows shows 0 and 0.
    """
    from fareloom.sources.landing import latest_delivery_ids

    per_delivery = trips.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(is_valid_trip()).alias("valid_rows"),
    )
    listing = latest_delivery_ids(deliveries).select(
        "delivery_id", file_month("file_name").alias("partition_date"))
    joined = per_delivery.join(bounded_broadcast(listing), "delivery_id", "right")
    return joined.groupBy("partition_date").agg(
        F.coalesce(F.sum("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum("valid_rows"), F.lit(0)).cast("bigint").alias("valid_rows"),
    )


MONTH_COUNTS_SELECT = """
SELECT c.partition_date, CAST(COUNT(t.delivery_id) AS BIGINT) AS total_rows,
       CAST(COUNT(*) FILTER (WHERE t.tpep_pickup_datetime IS NOT NULL
                             AND t.tpep_dropoff_datetime IS NOT NULL
                             AND t.tpep_dropoff_datetime >= t.tpep_pickup_datetime) AS BIGINT)
         AS valid_rows
FROM current_delivery c LEFT JOIN taxi_trips t ON t.delivery_id = c.delivery_id
GROUP BY 1
"""

VALIDATION_STATS_SQL = CURRENT_TRIPS_SQL + MONTH_COUNTS_SELECT
"""Total and valid current rows per file month with a delivery."""


def validation_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and valid trips per file month, as reported before the clean files are written."""
    t = read_tables(spark, tables_dir)
    return month_counts(t.trips, t.deliveries)


ALL_INVALID_GATE_SQL = CURRENT_TRIPS_SQL + """
SELECT partition_date, total_rows, valid_rows,
       NOT (total_rows > 0 AND valid_rows = 0) AS passed
FROM (""" + MONTH_COUNTS_SELECT + """) AS s
"""


def with_some_valid_verdict(stats: DataFrame) -> DataFrame:
    """Add ``passed``: a month fails only when it has rows and none is valid."""
    return stats.withColumn(
        "passed", ~((F.col("total_rows") > 0) & (F.col("valid_rows") == 0)))


def all_invalid_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file month: may the clean-file step proceed?  An empty month passes."""
    return with_some_valid_verdict(validation_stats(spark, tables_dir))


def require_some_valid(stats: DataFrame) -> list:
    """Raise :class:`GateError` naming every month with rows but no valid row.

    Returns the collected per-month statistics (one small row per month).
    """
    rows = with_some_valid_verdict(stats).collect()
    failed = sorted(str(r["partition_date"]) for r in rows if not r["passed"])
    if failed:
        raise GateError(f"no valid trips in month(s) {', '.join(failed)}; nothing written")
    return rows


NON_EMPTY_GATE_SQL = CURRENT_TRIPS_SQL + """
SELECT partition_date, staged_rows, staged_rows > 0 AS month_passed,
       MAX(staged_rows) OVER () > 0 AS table_passed
FROM (
  SELECT c.partition_date,
         CAST(COUNT(*) FILTER (WHERE t.tpep_pickup_datetime IS NOT NULL
                               AND t.tpep_dropoff_datetime IS NOT NULL
                               AND t.tpep_dropoff_datetime >= t.tpep_pickup_datetime) AS BIGINT)
           AS staged_rows
  FROM current_delivery c LEFT JOIN taxi_trips t ON t.delivery_id = c.delivery_id
  GROUP BY 1
) AS s
"""


def staged_verdicts(staged_counts: DataFrame) -> DataFrame:
    """``month_passed`` per month and ``table_passed`` over the whole staging table.

    The whole-table check passes as soon as any month has rows, so an empty
    month can pass it; the per-month check is the strict one.  The window
    runs over one row per month.
    """
    whole = F.max("staged_rows").over(Window.partitionBy(F.lit(0)))
    return staged_counts.select(
        "partition_date", "staged_rows",
        (F.col("staged_rows") > 0).alias("month_passed"),
        (whole > 0).alias("table_passed"),
    )


def non_empty_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged (valid current) rows per file month, with the per-month and whole-table checks."""
    stats = validation_stats(spark, tables_dir).select(
        "partition_date", F.col("valid_rows").alias("staged_rows"))
    return staged_verdicts(stats)


def require_rows(staging: DataFrame, month=None) -> int:
    """Raise :class:`GateError` if staging has no rows (for ``month``, if given).

    Without a month this is the whole-table check, which an empty month
    passes once any other month is staged.
    """
    scope = staging
    if month is not None:
        scope = staging.where(F.col("partition_date") == F.lit(normalise_month(month)))
    if scope.isEmpty():
        where = f"month {normalise_month(month)}" if month is not None else "the table"
        raise GateError(f"staging holds no rows for {where}")
    return 1


# --------------------------------------------------------------------------- row-level reports

def quarantine_split(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with ``reason``) of the current trips."""
    return current.where(is_valid_trip()), invalid_trips(current)


INVALID_TRIP_QUARANTINE_SQL = CURRENT_TRIPS_SQL + """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount,
       extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, Airport_fee, cbd_congestion_fee, delivery_id,
       CASE WHEN tpep_pickup_datetime IS NULL THEN 'no_pickup'
            WHEN tpep_dropoff_datetime IS NULL THEN 'no_dropoff'
            ELSE 'ends_before_start' END AS reason
FROM current_trips
WHERE NOT (tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
           AND tpep_dropoff_datetime >= tpep_pickup_datetime)
"""


def invalid_trip_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean and quarantined current trips to separate folders; return the quarantine.

    Both outputs are partitioned by file month; the quarantine keeps the 20
    trip columns, ``delivery_id`` and the reason each row failed.
    """
    from fareloom.session import fresh_work_dir

    out_dir = out_dir or fresh_work_dir(spark, "quarantine")
    cur, _, _ = current_inputs(spark, tables_dir)
    clean, bad = quarantine_split(cur)
    cols = TRIP_FIELDS + ["delivery_id"]
    clean.select(*cols, "partition_date").write.mode("overwrite") \
        .partitionBy("partition_date").parquet(f"{out_dir}/clean")
    quarantined = bad.select(*cols, "reason", "partition_date")
    quarantined.write.mode("overwrite").partitionBy("partition_date").parquet(f"{out_dir}/quarantine")
    # An explicit schema keeps the read-back working when nothing was quarantined.
    return spark.read.schema(quarantined.schema).parquet(f"{out_dir}/quarantine").select(*cols, "reason")


def _profile_value(name: str, dtype) -> F.Column:
    """A column's value as a double that is equal exactly when the values are equal.

    Integers and money are exact as doubles; wall-clock times become their
    microseconds since the epoch (below 2^53, so exact too).  Grouping on
    doubles treats -0.0 as 0.0 and every NaN as one value.
    """
    c = F.col(name)
    if dtype.typeName() == "timestamp_ntz":
        epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
        return F.timestamp_diff("MICROSECOND", epoch, c).cast("double")
    return c.cast("double")


COLUMN_NULL_PROFILE_SQL = CURRENT_TRIPS_SQL + "SELECT * FROM (" + " UNION ALL ".join(
    f"""
  SELECT partition_date, '{name}' AS column_name, COUNT(*) AS rows,
         COUNT(*) FILTER (WHERE {name} IS NULL) AS nulls,
         {"COUNT(*) FILTER (WHERE isnan(" + name + "))" if t.typeName() == "double" else "CAST(0 AS BIGINT)"} AS nans,
         COUNT(DISTINCT {name}) AS distinct_values
  FROM current_trips GROUP BY partition_date"""
    for name, _, t in TRIP_COLUMNS) + ") AS p"


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs, NaNs and distinct non-null values per file month and trip column.

    The numeric and time columns are unpivoted into (column, value) pairs
    with a typed double value and de-duplicated by one partial aggregate, so
    each task ships one row per distinct value it saw; a second aggregate
    counts them per month and column.  Text columns take the same path with
    their own string values.  This replaces 20 separate COUNT DISTINCTs,
    which Spark would expand 21-fold per row.
    """
    cur, _, _ = current_inputs(spark, tables_dir)
    types = dict((f.name, f.dataType) for f in cur.schema.fields)

    def profile(names, value_of):
        cells = F.array(*[
            F.struct(
                F.lit(name).alias("column_name"),
                value_of(name).alias("value"),
                (F.isnan(name) if types[name].typeName() == "double" else F.lit(False)).alias("nan"),
            ) for name in names
        ])
        distinct = cur.select("partition_date", F.inline(cells)).groupBy(
            "partition_date", "column_name", "value", "nan").agg(F.count(F.lit(1)).alias("n"))
        return distinct.groupBy("partition_date", "column_name").agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint")
            .alias("nulls"),
            F.coalesce(F.sum(F.when(F.col("nan"), F.col("n"))), F.lit(0)).cast("bigint").alias("nans"),
            F.count("value").alias("distinct_values"),
        )

    text = [n for n in TRIP_FIELDS if types[n].typeName() == "string"]
    other = [n for n in TRIP_FIELDS if n not in text]
    out = profile(other, lambda n: _profile_value(n, types[n]))
    if text:
        out = out.unionByName(profile(text, lambda n: F.col(n)))
    return out


STRAY_TRIP_REPORT_SQL = CURRENT_TRIPS_SQL + """
SELECT partition_date, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month,
       COUNT(*) AS trips, MIN(tpep_pickup_datetime) AS first_pickup,
       MAX(tpep_pickup_datetime) AS last_pickup
FROM valid_trips
WHERE CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) <> partition_date
GROUP BY 1, 2
"""


def stray_trip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips per file month whose pickup falls in another month."""
    v = valid_current(spark, tables_dir).withColumn("pickup_month", pickup_month())
    strays = v.where(F.col("pickup_month") != F.col("partition_date"))
    return strays.groupBy("partition_date", "pickup_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.min("tpep_pickup_datetime").alias("first_pickup"),
        F.max("tpep_pickup_datetime").alias("last_pickup"),
    )


DUPLICATE_TRIP_REPORT_SQL = CURRENT_TRIPS_SQL + f"""
SELECT delivery_id, VendorID, tpep_pickup_datetime, PULocationID, total_amount,
       COUNT(*) AS copies
FROM current_trips
GROUP BY {", ".join(TRIP_FIELDS)}, delivery_id
HAVING COUNT(*) >= 2
"""


def duplicate_trip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical current trips within one delivery, with their size.

    Grouping keys compare NULL equal to NULL and NaN equal to NaN.  The
    partial aggregate collapses copies inside each task before the shuffle.
    """
    cur, _, _ = current_inputs(spark, tables_dir)
    g = cur.groupBy(*TRIP_FIELDS, "delivery_id").agg(F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") >= 2).select(
        "delivery_id", "VendorID", "tpep_pickup_datetime", "PULocationID", "total_amount", "copies")


def component_sum() -> F.Column:
    """Sum of the fare components, a NULL component counting as 0, added in file order."""
    total = None
    for c in AMOUNT_COMPONENTS:
        term = F.coalesce(F.col(c), F.lit(0.0))
        total = term if total is None else total + term
    return total


AMOUNT_CONSISTENCY_CHECK_SQL = CURRENT_TRIPS_SQL + """
SELECT delivery_id, tpep_pickup_datetime, total_amount, component_sum,
       total_amount - component_sum AS difference
FROM (SELECT *, """ + " + ".join(f"COALESCE({c}, 0.0)" for c in AMOUNT_COMPONENTS) + """ AS component_sum
      FROM current_trips) AS t
WHERE (total_amount IS NOT NULL AND abs(total_amount - component_sum) > 0.01)
   OR isnan(total_amount)
"""


def amount_consistency_check(spark: SparkSession, tables_dir: str, tolerance: float = 0.01) -> DataFrame:
    """Current trips whose total differs from the sum of its components by more than a cent."""
    cur, _, _ = current_inputs(spark, tables_dir)
    t = cur.withColumn("component_sum", component_sum())
    total = F.col("total_amount")
    flagged = (total.isNotNull() & (F.abs(total - F.col("component_sum")) > tolerance)) | F.isnan(total)
    return t.where(flagged).select(
        "delivery_id", "tpep_pickup_datetime", "total_amount", "component_sum",
        (total - F.col("component_sum")).alias("difference"))


IMPLAUSIBLE_TRIP_FLAGS_SQL = CURRENT_TRIPS_SQL + """
SELECT partition_date,
       COUNT(*) FILTER (WHERE tpep_dropoff_datetime = tpep_pickup_datetime) AS zero_duration,
       COUNT(*) FILTER (WHERE us > 86400000000) AS over_one_day,
       COUNT(*) FILTER (WHERE us > 0 AND trip_distance / (us / 3600000000.0) > 100) AS too_fast,
       COUNT(*) FILTER (WHERE trip_distance > 1000) AS far,
       COUNT(*) FILTER (WHERE total_amount < 0) AS negative_total,
       COUNT(*) AS trips
FROM (SELECT *, date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) AS us
      FROM valid_trips) AS v
GROUP BY 1
"""


def implausible_trip_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of implausible valid trips per file month; a trip may count under several flags."""
    v = valid_current(spark, tables_dir).withColumn(
        "__us", F.timestamp_diff("MICROSECOND", "tpep_pickup_datetime", "tpep_dropoff_datetime"))
    us, dist = F.col("__us"), F.col("trip_distance")
    return v.groupBy("partition_date").agg(
        F.count_if(F.col("tpep_dropoff_datetime") == F.col("tpep_pickup_datetime")).alias("zero_duration"),
        F.count_if(us > 86_400_000_000).alias("over_one_day"),
        F.count_if((us > 0) & (dist / (us / F.lit(3_600_000_000.0)) > 100)).alias("too_fast"),
        F.count_if(dist > 1000).alias("far"),
        F.count_if(F.col("total_amount") < 0).alias("negative_total"),
        F.count(F.lit(1)).alias("trips"),
    )


UNKNOWN_CODE_REPORT_SQL = CURRENT_TRIPS_SQL + """
SELECT 'vendor' AS kind, CAST(t.VendorID AS BIGINT) AS code, COUNT(*) AS trips,
       COALESCE(SUM(CASE WHEN isfinite(t.total_amount) THEN t.total_amount END), 0.0) AS revenue
FROM valid_trips t LEFT JOIN (SELECT vendor_id, MAX(vendor_name) AS vendor_name FROM vendor_names GROUP BY 1) v
  ON t.VendorID = v.vendor_id
WHERE v.vendor_name IS NULL GROUP BY 1, 2
UNION ALL
SELECT 'payment' AS kind, t.payment_type AS code, COUNT(*) AS trips,
       COALESCE(SUM(CASE WHEN isfinite(t.total_amount) THEN t.total_amount END), 0.0) AS revenue
FROM valid_trips t LEFT JOIN (SELECT payment_type, MAX(payment_type_desc) AS payment_type_desc FROM payment_codes GROUP BY 1) p
  ON t.payment_type = p.payment_type
WHERE p.payment_type_desc IS NULL GROUP BY 1, 2
"""


def unknown_code_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips and revenue per vendor or payment code whose label is missing."""
    cur, vendors, payments = current_inputs(spark, tables_dir)
    v = cur.where(is_valid_trip()).select("VendorID", "payment_type", "total_amount")

    def missing(kind, key, lookup, lookup_key, label):
        labels = lookup.groupBy(lookup_key).agg(F.max(label).alias(label))
        e = enrich(v, labels, key, lookup_key, [label]).where(F.col(label).isNull())
        return e.groupBy(F.lit(kind).alias("kind"), F.col(key).cast("bigint").alias("code")).agg(
            F.count(F.lit(1)).alias("trips"),
            F.coalesce(F.sum(finite_or_null("total_amount")), F.lit(0.0)).alias("revenue"))

    return missing("vendor", "VendorID", vendors, "vendor_id", "vendor_name").unionByName(
        missing("payment", "payment_type", payments, "payment_type", "payment_type_desc"))


MONTHLY_LOAD_SUMMARY_SQL = CURRENT_TRIPS_SQL + """,
listing AS (
  SELECT """ + r"""CAST(strptime(regexp_extract(file_name, 'tripdata_(\d{4}-\d{2})', 1) || '-01', '%Y-%m-%d') AS DATE)""" + """
           AS partition_date, COUNT(DISTINCT file_name) AS files, COUNT(*) AS deliveries
  FROM file_deliveries GROUP BY 1
),
rows AS (
  SELECT c.partition_date, COUNT(t.delivery_id) AS total_rows,
         COUNT(*) FILTER (WHERE t.tpep_pickup_datetime IS NOT NULL
                          AND t.tpep_dropoff_datetime IS NOT NULL
                          AND t.tpep_dropoff_datetime >= t.tpep_pickup_datetime) AS valid_rows,
         COUNT(*) FILTER (WHERE t.tpep_pickup_datetime IS NOT NULL
                          AND t.tpep_dropoff_datetime IS NOT NULL
                          AND t.tpep_dropoff_datetime >= t.tpep_pickup_datetime
                          AND CAST(date_trunc('month', t.tpep_pickup_datetime) AS DATE)
                              <> c.partition_date) AS stray_rows,
         SUM(CASE WHEN t.tpep_pickup_datetime IS NOT NULL AND t.tpep_dropoff_datetime IS NOT NULL
                   AND t.tpep_dropoff_datetime >= t.tpep_pickup_datetime
                   AND isfinite(t.total_amount) THEN t.total_amount END) AS valid_revenue
  FROM current_delivery c LEFT JOIN taxi_trips t ON t.delivery_id = c.delivery_id
  GROUP BY 1
)
SELECT l.partition_date, l.files, l.deliveries, CAST(r.total_rows AS BIGINT) AS total_rows,
       CAST(r.valid_rows AS BIGINT) AS valid_rows,
       CAST(r.total_rows - r.valid_rows AS BIGINT) AS quarantined_rows,
       CAST(r.stray_rows AS BIGINT) AS stray_rows,
       COALESCE(r.valid_revenue, 0.0) AS valid_revenue
FROM listing l JOIN rows r ON r.partition_date = l.partition_date
"""


def monthly_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One operator's line per file month: files, deliveries, rows, quarantine, strays, revenue.

    The trips meet the resolved listing in a size-checked broadcast join and
    are reduced to one row per month by a single partial/final aggregate;
    the listing counts come from the listing alone.
    """
    t = read_tables(spark, tables_dir)
    from fareloom.sources.landing import latest_delivery_ids

    listing = t.deliveries.groupBy(file_month("file_name").alias("partition_date")).agg(
        F.count_distinct("file_name").alias("files"), F.count(F.lit(1)).alias("deliveries"))
    current = latest_delivery_ids(t.deliveries).select(
        "delivery_id", file_month("file_name").alias("partition_date"))
    valid = is_valid_trip()
    cur = t.trips.join(bounded_broadcast(current), "delivery_id")
    per_month = cur.groupBy("partition_date").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(valid).alias("valid_rows"),
        F.count_if(valid & (pickup_month() != F.col("partition_date"))).alias("stray_rows"),
        F.sum(F.when(valid, finite_or_null("total_amount"))).alias("valid_revenue"))
    out = listing.join(current.select("partition_date").distinct(), "partition_date") \
        .join(per_month, "partition_date", "left")
    return out.select(
        "partition_date", "files", "deliveries",
        F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce("valid_rows", F.lit(0)).cast("bigint").alias("valid_rows"),
        (F.coalesce("total_rows", F.lit(0)) - F.coalesce("valid_rows", F.lit(0)))
        .cast("bigint").alias("quarantined_rows"),
        F.coalesce("stray_rows", F.lit(0)).cast("bigint").alias("stray_rows"),
        F.coalesce("valid_revenue", F.lit(0.0)).alias("valid_revenue"))
