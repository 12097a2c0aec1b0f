"""Load jobs over the input tables: each writes to a warehouse and returns what it stored.

Every job takes the session and the folder of input tables; the warehouse
defaults to a fresh folder under the session's shared checkpoint area, so a
job can be run (and re-run) without touching earlier output.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.functions.months import file_month, months_between_inclusive, normalise_month
from fareloom.functions.predicates import is_valid_trip, nan_to_zero
from fareloom.operators.mart import MART_COLUMNS
from fareloom.operators.transforms import load_time
from fareloom.plans import monthly
from fareloom.plans.checks import month_counts
from fareloom.plans.common import CURRENT_TRIPS_SQL, current_inputs
from fareloom.plans.marts import DAILY_REVENUE_SQL
from fareloom.plans.scans import DEFAULT_MONTH
from fareloom.plans.warehouse import FACT, LOAD_LOG, MART, PAYMENTS, STAGING, VENDORS, Warehouse, rebalanced
from fareloom.schemas import TRIP_FIELDS
from fareloom.session import fresh_work_dir
from fareloom.sources.landing import current_trips
from fareloom.sources.parquet import export_file, read_declared, recompress
from fareloom.sources.tables import read_table, read_tables, table_path


def _warehouse(spark: SparkSession, warehouse: str | None, name: str) -> Warehouse:
    return Warehouse(spark, warehouse or fresh_work_dir(spark, name)).create_layers()


def _seeded(spark: SparkSession, tables_dir: str, warehouse: str | None, name: str):
    t = read_tables(spark, tables_dir)
    wh = _warehouse(spark, warehouse, name)
    monthly.seed_dimensions(wh, t.vendors, t.payments)
    return wh, t


# --------------------------------------------------------------------------- files

def recompress_month(spark: SparkSession, tables_dir: str, month=DEFAULT_MONTH,
                     warehouse: str | None = None) -> DataFrame:
    """Validate one month's current files and publish its valid rows as one Snappy file."""
    t = read_tables(spark, tables_dir)
    wh = _warehouse(spark, warehouse, "recompress")
    target = wh.clean_file(month)
    monthly.recompress_month(t.trips, t.deliveries, month, target)
    return spark.read.parquet(target)


RECOMPRESS_MONTH_SQL = CURRENT_TRIPS_SQL + f"""
SELECT {", ".join(TRIP_FIELDS)} FROM valid_trips WHERE partition_date = DATE '2026-01-01'
"""


def parquet_recompress(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Rewrite every current trip file as Snappy Parquet, replacing earlier output; read it back."""
    t = read_tables(spark, tables_dir)
    target = target or fresh_work_dir(spark, "recompressed")
    rows = current_trips(t.trips, t.deliveries, lineage=False)
    recompress(rows.select(*t.trips.columns), target, codec="snappy")
    return spark.read.parquet(target)


PARQUET_RECOMPRESS_SQL = CURRENT_TRIPS_SQL + f"""
SELECT {", ".join(TRIP_FIELDS)}, delivery_id FROM current_trips
"""


def listed_months(deliveries: DataFrame) -> list:
    """Every file month of the landing listing, in order."""
    months = deliveries.select(file_month("file_name").alias("m")).where("m is not null").distinct()
    return sorted(r["m"] for r in months.collect())


def one_month_each(rows: DataFrame, month_col: str, found: list) -> DataFrame:
    """``rows`` in one partition for each month of ``found``, in that order."""
    place = F.array_position(F.array(*[F.lit(m) for m in found]), F.col(month_col)) - 1
    return rows.repartitionById(len(found), place.cast("int"))


def export_month_files(rows: DataFrame, out_dir: str, month_col: str = "partition_date",
                       months: list | None = None) -> list[str]:
    """Publish each month of ``rows`` as exactly one file ``tripdata_YYYY-MM.parquet``.

    One job writes every month: each has a partition of its own, so its writer
    task makes one part file and passes rows on as they come, without sorting a month in memory.
    Each part then replaces any old file in one overwriting rename, so the old
    file is kept until the new one is in place.  Every month must have
    exactly one part file, or the job fails before publishing any.  A month of
    ``months`` without rows gets a file without rows, so no older one stays readable.
    """
    from fareloom.sources import fs

    spark = rows.sparkSession
    tag = uuid.uuid4().hex[:12]
    tmp = f"{out_dir.rstrip('/')}/_incoming-{tag}"
    fs.mkdirs(spark, out_dir)
    published = []
    try:
        found = sorted(r[0] for r in rows.select(month_col).distinct().collect())
        if found:
            (one_month_each(rows, month_col, found).drop(month_col).write.mode("overwrite")
             .option("maxRecordsPerFile", 0).option("compression", "snappy").parquet(tmp))
        # Part files are numbered by partition.
        parts = sorted(n for n in fs.list_names(spark, tmp) if n.startswith("part-") and n.endswith(".parquet"))
        if [int(n.split("-")[1]) for n in parts] != list(range(len(found))):
            raise RuntimeError(f"expected one part file for each of {len(found)} months, found {parts}")
        for month, part in zip(found, parts, strict=True):
            final = f"{out_dir.rstrip('/')}/{monthly.month_file_name(month)}"
            fs.replace(spark, f"{tmp}/{part}", final)
            published.append(final)
        for m in months or []:
            final = f"{out_dir.rstrip('/')}/{monthly.month_file_name(m)}"
            if final not in published:
                published.append(export_file(rows.limit(0).drop(month_col), final))
    finally:
        fs.delete(spark, tmp)
    return published


def single_file_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish each file month's valid current trips as one named file; read them back."""
    cur, _, _ = current_inputs(spark, tables_dir)
    out_dir = out_dir or fresh_work_dir(spark, "export")
    valid = cur.where(is_valid_trip()).select(*TRIP_FIELDS, "partition_date")
    export_month_files(valid, out_dir, months=listed_months(read_table(spark, tables_dir, "file_deliveries")))
    back = spark.read.schema(valid.drop("partition_date").schema).parquet(out_dir)
    return back.select(*TRIP_FIELDS, file_month(F.col("_metadata.file_name")).alias("partition_date"))


SINGLE_FILE_EXPORT_SQL = CURRENT_TRIPS_SQL + f"""
SELECT {", ".join(TRIP_FIELDS)}, partition_date FROM valid_trips
"""


# --------------------------------------------------------------------------- staging and fact

STAGING_SELECT = """
SELECT VendorID AS vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
       trip_distance, RatecodeID AS ratecode_id, store_and_fwd_flag,
       PULocationID AS pu_location_id, DOLocationID AS do_location_id, payment_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       total_amount, congestion_surcharge, Airport_fee AS airport_fee, cbd_congestion_fee,
       source_file, CAST(NULL AS TIMESTAMPTZ) AS load_date, partition_date
FROM valid_trips
"""


def load_staging_month(spark: SparkSession, tables_dir: str, month=DEFAULT_MONTH,
                       warehouse: str | None = None) -> DataFrame:
    """Replace one month of staging with its valid current rows, renamed and stamped."""
    deliveries = read_table(spark, tables_dir, "file_deliveries")
    trips = read_declared(spark, table_path(tables_dir, "taxi_trips"), with_delivery=True)
    wh = _warehouse(spark, warehouse, "staging")
    monthly.stage_month(wh, current_trips(trips, deliveries, month=month), month)
    return wh.read_month(STAGING, month)


def promote_month(spark: SparkSession, tables_dir: str, warehouse: str, month=DEFAULT_MONTH) -> DataFrame:
    """Copy one month that ``warehouse`` has staged into its facts; the input tables are not read."""
    wh = Warehouse(spark, warehouse)
    monthly.promote_month(wh, month)
    return wh.read_month(FACT, month)


def build_mart_month(spark: SparkSession, tables_dir: str, warehouse: str, month=DEFAULT_MONTH) -> DataFrame:
    """Rebuild one month's mart from the facts in ``warehouse`` and the lookups in the input tables."""
    wh, _ = _seeded(spark, tables_dir, warehouse, "mart")
    monthly.build_mart_month(wh, month)
    return _mart_rows(wh, [month])


LOAD_STAGING_MONTH_SQL = CURRENT_TRIPS_SQL + STAGING_SELECT + """
WHERE partition_date = DATE '2026-01-01'
"""


def load_audit_log(spark: SparkSession, tables_dir: str, dag_id: str = "monthly_load",
                   run_id: str = "manual", warehouse: str | None = None,
                   at: dt.datetime | None = None) -> DataFrame:
    """Append one audit row per current file with its valid row count; return this run's rows."""
    t = read_tables(spark, tables_dir)
    wh = _warehouse(spark, warehouse, "audit")
    per_delivery = t.trips.groupBy("delivery_id").agg(F.count_if(is_valid_trip()).alias("n"))
    from fareloom.sources.landing import current_deliveries

    files = current_deliveries(t.deliveries).select("delivery_id", "file_name")
    rows = files.join(per_delivery, "delivery_id", "left").select(
        F.lit(dag_id).alias("dag_id"), F.lit(run_id).alias("run_id"), "file_name",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.lit(load_time(at)).cast("timestamp").alias("load_ts"))
    wh.append(LOAD_LOG, rows)
    return wh.read(LOAD_LOG).where((F.col("dag_id") == dag_id) & (F.col("run_id") == run_id))


def seed_dimensions(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the vendor and payment lookups from their seed rows; return both, read back."""
    wh, _ = _seeded(spark, tables_dir, warehouse, "dimensions")
    v = wh.read(VENDORS).select(F.lit("vendor").alias("kind"), F.col("vendor_id").cast("bigint").alias("code"),
                                F.col("vendor_name").alias("label"))
    p = wh.read(PAYMENTS).select(F.lit("payment").alias("kind"), F.col("payment_type").cast("bigint").alias("code"),
                                 F.col("payment_type_desc").alias("label"))
    return v.unionByName(p)


SEED_DIMENSIONS_SQL = """
SELECT 'vendor' AS kind, CAST(vendor_id AS BIGINT) AS code, vendor_name AS label FROM vendor_names
UNION ALL
SELECT 'payment' AS kind, CAST(payment_type AS BIGINT) AS code, payment_type_desc AS label
FROM payment_codes
"""


# --------------------------------------------------------------------------- whole runs

MART_MONTH_SQL = DAILY_REVENUE_SQL + """
WHERE partition_date = DATE '2026-01-01'
"""


def _mart_rows(wh: Warehouse, months=None) -> DataFrame:
    mart = wh.read(MART)
    if months is not None:
        mart = mart.where(F.col("partition_date").isin([F.lit(normalise_month(m)) for m in months]))
    return mart.select(*MART_COLUMNS, "load_timestamp")


def refresh_month(spark: SparkSession, tables_dir: str, month=DEFAULT_MONTH,
                  warehouse: str | None = None, run_id: str | None = None) -> DataFrame:
    """Take one month from raw files through clean file, staging, fact and audit to its mart rows."""
    wh, t = _seeded(spark, tables_dir, warehouse, "refresh")
    monthly.refresh_month(wh, t.trips, t.deliveries, month, run_id=run_id)
    return _mart_rows(wh, [month])


def month_range(deliveries: DataFrame, first=None, last=None) -> tuple:
    """``first`` and ``last``, by default the earliest and latest file month of the landing listing."""
    months = listed_months(deliveries) if first is None or last is None else []
    today = dt.date.today()
    return first or min(months, default=today), last or max(months, default=today)


def backfill_months(spark: SparkSession, tables_dir: str, first=None, last=None,
                    warehouse: str | None = None, run_id: str | None = None) -> DataFrame:
    """Load a range of file months, all listed ones by default, with per-month gates; return their mart rows."""
    wh, t = _seeded(spark, tables_dir, warehouse, "backfill")
    first, last = month_range(t.deliveries, first, last)
    monthly.backfill(wh, t.trips, t.deliveries, first, last, run_id=run_id)
    return _mart_rows(wh, months_between_inclusive(first, last))


def apply_redelivery(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge every delivery into the fact by file, in landing order; return the fact."""
    t = read_tables(spark, tables_dir)
    wh = _warehouse(spark, warehouse, "redelivery")
    monthly.apply_deliveries(wh, t.trips, t.deliveries)
    return wh.read(FACT)


APPLY_REDELIVERY_SQL = CURRENT_TRIPS_SQL + STAGING_SELECT


def sorted_mart_write(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store the mart by file month and pickup month, sorted within files; read it back."""
    wh, t = _seeded(spark, tables_dir, warehouse, "mart")
    cur = current_trips(t.trips, t.deliveries)
    from fareloom.operators.mart import build_mart, with_mart_load_time

    mart = with_mart_load_time(build_mart(cur, wh.read(VENDORS), wh.read(PAYMENTS)))
    wh.replace_partitions(MART, mart.withColumn("pickup_month", F.trunc("pickup_date", "MM")))
    return wh.read(MART).select(*MART_COLUMNS, "pickup_month")


SORTED_MART_WRITE_SQL = """
SELECT *, CAST(date_trunc('month', pickup_date) AS DATE) AS pickup_month FROM (
""" + DAILY_REVENUE_SQL + ") AS m"


MART_FACT_RECONCILIATION_SQL = CURRENT_TRIPS_SQL + """,
mart AS (""" + DAILY_REVENUE_SQL.replace(CURRENT_TRIPS_SQL, "") + """),
counts AS (
  SELECT c.partition_date, COUNT(t.delivery_id) AS total_rows,
         COUNT(*) FILTER (WHERE t.tpep_pickup_datetime IS NOT NULL
                          AND t.tpep_dropoff_datetime IS NOT NULL
                          AND t.tpep_dropoff_datetime >= t.tpep_pickup_datetime) AS valid_rows,
         SUM(CASE WHEN t.tpep_pickup_datetime IS NOT NULL AND t.tpep_dropoff_datetime IS NOT NULL
                   AND t.tpep_dropoff_datetime >= t.tpep_pickup_datetime
                   AND NOT isnan(t.total_amount) THEN t.total_amount END) AS valid_revenue
  FROM current_delivery c LEFT JOIN taxi_trips t ON t.delivery_id = c.delivery_id
  GROUP BY 1
),
mart_month AS (
  SELECT partition_date, SUM(total_trips) AS mart_trips, SUM(total_revenue) AS mart_revenue
  FROM mart GROUP BY 1
)
SELECT c.partition_date, CAST(c.total_rows AS BIGINT) AS total_rows,
       CAST(c.valid_rows AS BIGINT) AS valid_rows,
       CAST(COALESCE(m.mart_trips, 0) AS BIGINT) AS mart_trips,
       COALESCE(m.mart_revenue, 0.0) - COALESCE(c.valid_revenue, 0.0) AS revenue_diff,
       COALESCE(m.mart_trips, 0) = c.valid_rows AS ok
FROM counts c LEFT JOIN mart_month m ON m.partition_date = c.partition_date
WHERE c.total_rows > 0
"""


def mart_fact_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file month: mart trips against valid rows, and mart revenue against valid revenue."""
    from fareloom.operators.mart import build_mart

    t = read_tables(spark, tables_dir)
    cur = current_trips(t.trips, t.deliveries)
    mart = build_mart(cur, t.vendors, t.payments).groupBy("partition_date").agg(
        F.sum("total_trips").alias("mart_trips"), F.sum("total_revenue").alias("mart_revenue"))
    valid = is_valid_trip()
    amount = F.col("total_amount")
    counts = month_counts(t.trips, t.deliveries)
    revenue = cur.groupBy("partition_date").agg(
        F.sum(F.when(valid & ~F.isnan(amount), amount)).alias("valid_revenue"))
    out = counts.where(F.col("total_rows") > 0).join(revenue, "partition_date", "left") \
        .join(mart, "partition_date", "left")
    mart_trips = F.coalesce("mart_trips", F.lit(0)).cast("bigint")
    return out.select(
        "partition_date", "total_rows", "valid_rows", mart_trips.alias("mart_trips"),
        (nan_to_zero(F.coalesce("mart_revenue", F.lit(0.0)))
         - F.coalesce("valid_revenue", F.lit(0.0))).alias("revenue_diff"),
        (mart_trips == F.col("valid_rows")).alias("ok"),
    )


def reload_properties_check(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load every file month ascending, descending and twice; compare fact and mart contents.

    Each order runs month by month into its own warehouse.  The current trips are first stored
    by file month, so that a load reads its own month only.  Contents compare
    as multisets (load times excluded): equal numbers of rows, and nothing left by Spark's ``exceptAll``.
    """
    t = read_tables(spark, tables_dir)
    months = sorted(r["partition_date"] for r in month_counts(t.trips, t.deliveries)
                    .where(F.col("valid_rows") > 0).select("partition_date").collect())
    base = work_dir or fresh_work_dir(spark, "reload-check")
    by_month = fresh_work_dir(spark, "trips-by-month")
    rebalanced(current_trips(t.trips, t.deliveries), ["partition_date"]).write.partitionBy("partition_date").parquet(by_month)
    current = spark.read.parquet(by_month)
    orders = {"ascending": months, "descending": list(reversed(months)), "twice": months + months}
    results = {}
    for name, seq in orders.items():
        wh = Warehouse(spark, f"{base}/{name}").create_layers()
        monthly.seed_dimensions(wh, t.vendors, t.payments)
        for m in seq:
            monthly.stage_month(wh, current, m)
            monthly.promote_month(wh, m, run_id=name, at=dt.datetime(2000, 1, 1))
            monthly.build_mart_month(wh, m, at=dt.datetime(2000, 1, 1))
        results[name] = (wh.read(FACT).drop("load_date"), wh.read(MART).drop("load_timestamp"))

    counts = {name: (fact.count(), mart.count()) for name, (fact, mart) in results.items()}
    rows = []
    for name, tables in results.items():
        ok = name == "ascending" or (counts[name] == counts["ascending"] and all(
            stored.exceptAll(first).isEmpty() for stored, first in zip(tables, results["ascending"], strict=True)))
        rows.append((name, *counts[name], ok))
    return spark.createDataFrame(rows, "order_name string, fact_rows bigint, mart_rows bigint, "
                                       "same_as_ascending boolean")
