"""The monthly load, step by step and as whole runs.

One file month moves raw files -> clean file -> staging -> fact -> mart, with
an audit row per load::

    recompress_month   validate, gate, publish one Snappy file
    stage_month        conform, stamp lineage, replace the staging month, gate
    promote_month      copy the staging month into the fact, audit row
    build_mart_month   join lookups, aggregate, replace the mart month

Each step replaces whole partitions, so any step can be rerun and a rerun
equals one run (audit rows aside).  Whole runs write a month aside and show it once it is complete.  Steps collect only per-month counts.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fareloom.functions.months import file_month, months_between_inclusive, normalise_month
from fareloom.functions.predicates import is_valid_trip
from fareloom.operators.mart import build_mart, with_mart_load_time
from fareloom.operators.transforms import cast_timestamps, conform_typed, load_time
from fareloom.plans.checks import GateError, month_counts, require_rows
from fareloom.plans.warehouse import (FACT, LOAD_LOG, MART, PAYMENTS, STAGING, VENDORS,
                                      Warehouse, rebalanced)
from fareloom.sources.landing import current_trips
from fareloom.sources.parquet import export_file, read_month

log = logging.getLogger(__name__)


def month_file_name(month) -> str:
    """Name of a month's published clean file."""
    return f"tripdata_{normalise_month(month):%Y-%m}.parquet"


# --------------------------------------------------------------------------- steps

def recompress_month(trips: DataFrame, deliveries: DataFrame, month, target: str) -> dict:
    """Validate one file month and publish its valid rows as one Snappy Parquet file.

    The month's current rows are read with their stored schema, trip times
    are cast to wall-clock timestamps, and total and valid rows are counted
    by an observation on the same pass that writes the temporary file.  The
    gate runs before the file is swapped in: a month with rows but no valid
    row raises and leaves earlier output as it was; an empty month passes
    and publishes an empty file.
    """
    spark = trips.sparkSession
    raw = cast_timestamps(read_month(trips, deliveries, month))
    obs = Observation(f"validation-{uuid.uuid4().hex[:8]}")
    observed = raw.observe(obs, F.count(F.lit(1)).alias("total_rows"),
                           F.count_if(is_valid_trip()).alias("valid_rows"))
    clean = observed.where(is_valid_trip()).select(*[c for c in raw.columns if c != "delivery_id"])
    stats: dict = {}

    def gate():
        try:
            got = obs.get
        except Exception:
            got = {}
        if "total_rows" not in got:
            # The observation is missing when no task ran it (an empty input);
            # count directly instead.
            got = raw.agg(F.count(F.lit(1)).alias("total_rows"),
                          F.count_if(is_valid_trip()).alias("valid_rows")).first().asDict()
        stats.update(total_rows=int(got.get("total_rows", 0) or 0),
                     valid_rows=int(got.get("valid_rows", 0) or 0))
        log.info("validation %s: total=%d valid=%d", normalise_month(month),
                 stats["total_rows"], stats["valid_rows"])
        if stats["total_rows"] > 0 and stats["valid_rows"] == 0:
            raise GateError(f"no valid trips in month {normalise_month(month)}; nothing written")

    try:
        export_file(clean, target, before_publish=gate)
    except RuntimeError as err:
        if isinstance(err, GateError) or "part file" not in str(err):
            raise
        # An empty month writes no part file through a shuffle; publish an empty one.
        if stats.get("total_rows", 0) == 0:
            export_file(spark.createDataFrame([], clean.schema), target, before_publish=gate)
        else:
            raise
    return stats


def stage_month(wh: Warehouse, current: DataFrame, month, gate: bool = True) -> None:
    """Replace the staging month with its valid current rows, then require it non-empty."""
    m = normalise_month(month)
    rows = current.where((F.col("partition_date") == F.lit(m)) & is_valid_trip())
    staged = conform_typed(rows, keep=["source_file"]).withColumns({
        "load_date": F.lit(None).cast("timestamp"),
        "partition_date": F.lit(m),
    })
    wh.replace_month(STAGING, staged, m, rebalance=True)
    if gate:
        require_rows(wh.read(STAGING), m)


def audit_rows(spark: SparkSession, dag_id: str, run_id: str, counts: list[tuple[str, int]],
               at: dt.datetime | None = None) -> DataFrame:
    """Audit rows for (file name, rows loaded) pairs, all stamped with one load time."""
    ts = load_time(at)
    rows = [(dag_id, run_id, name, int(n), ts) for name, n in counts]
    from fareloom.schemas import AUDIT_SCHEMA

    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def copy_to_fact(wh: Warehouse, month, at: dt.datetime | None = None) -> int:
    """Copy the staging month into the fact unchanged, with one load time; return its stored rows.

    The fact month is defined if missing, then overwritten whole, so a rerun gives the same rows.  Parquet
    answers the count from the file footers without reading the data.
    """
    m = normalise_month(month)
    wh.ensure_partition(FACT, m)
    rows = wh.read_month(STAGING, m).withColumn("load_date", F.lit(load_time(at)).cast("timestamp"))
    wh.replace_month(FACT, rows, m)
    return wh.read_month(FACT, m).count()


def promote_month(wh: Warehouse, month, dag_id: str = "monthly_load", run_id: str | None = None,
                  at: dt.datetime | None = None) -> int:
    """Copy the staging month into the fact and append an audit row with this month's stored rows."""
    n = copy_to_fact(wh, month, at)
    wh.append(LOAD_LOG, audit_rows(wh.spark, dag_id, run_id or uuid.uuid4().hex, [(month_file_name(month), n)], at))
    return n


def seed_dimensions(wh: Warehouse, vendors: DataFrame, payments: DataFrame) -> None:
    """Write both lookup tables from their seed rows; reseeding replaces them."""
    wh.overwrite(VENDORS, vendors.select(F.col("vendor_id").cast("int"), "vendor_name"))
    wh.overwrite(PAYMENTS, payments.select(F.col("payment_type").cast("bigint"), "payment_type_desc"))


def mart_from_fact(fact: DataFrame, vendors: DataFrame, payments: DataFrame) -> DataFrame:
    """Daily revenue rows from fact rows (warehouse column names)."""
    renamed = fact.select(
        F.col("vendor_id").alias("VendorID"), "tpep_pickup_datetime", "tpep_dropoff_datetime",
        "passenger_count", "payment_type", "tip_amount", "total_amount", "partition_date")
    return build_mart(renamed, vendors, payments)


def build_mart_month(wh: Warehouse, month, at: dt.datetime | None = None) -> None:
    """Rebuild one file month's mart rows from the fact and replace them.

    A month missing from the mart is simply written; other months stay.
    """
    m = normalise_month(month)
    mart = mart_from_fact(wh.read_month(FACT, m), wh.read(VENDORS), wh.read(PAYMENTS))
    stored = with_mart_load_time(mart, at).withColumn("pickup_month", F.trunc("pickup_date", "MM"))
    wh.replace_month(MART, stored, m)


def replace_mart_month(wh: Warehouse, mart_rows: DataFrame, month, at: dt.datetime | None = None) -> None:
    """Replace one file month of the stored mart with ``mart_rows``, tolerating its absence."""
    m = normalise_month(month)
    rows = mart_rows.where(F.col("partition_date") == F.lit(m))
    if "load_timestamp" not in rows.columns:
        rows = with_mart_load_time(rows, at)
    wh.replace_month(MART, rows.withColumn("pickup_month", F.trunc("pickup_date", "MM")), m)


# --------------------------------------------------------------------------- whole runs

def refresh_month(wh: Warehouse, trips: DataFrame, deliveries: DataFrame, month,
                  run_id: str | None = None, at: dt.datetime | None = None) -> dict:
    """One month from raw files to mart rows and an audit row; a failed gate stops the rest.

    Staging, fact and mart change together once all three are written; until then readers see the old month.
    """
    m = normalise_month(month)
    stats = recompress_month(trips, deliveries, m, wh.clean_file(m))
    aside = wh.begin_load([m])
    stage_month(aside, current_trips(trips, deliveries, month=m), m)
    stats["fact_rows"] = copy_to_fact(aside, m, at)
    build_mart_month(aside, m, at)
    aside.publish()
    wh.append(LOAD_LOG, audit_rows(wh.spark, "monthly_load", run_id or uuid.uuid4().hex,
                                   [(month_file_name(m), stats["fact_rows"])], at))
    return stats


def backfill(wh: Warehouse, trips: DataFrame, deliveries: DataFrame, first, last,
             dag_id: str = "backfill", run_id: str | None = None, at: dt.datetime | None = None,
             batch_months: int | None = None,
             on_batch_done: Callable[[list[dt.date]], None] | None = None) -> list:
    """Load every file month from ``first`` to ``last`` in a few multi-month jobs.

    One aggregate gives every month's total and valid counts; months without a
    valid row are reported and keep what they had, as when refreshed alone.  The
    remaining months are written aside by one job per table and then shown, each month in all
    tables at once, so a run that stops anywhere leaves no month half loaded.  A month counts as done
    once its audit row is written, right after it is shown: a restart with the same
    ``dag_id``/``run_id`` skips done months and reloads any other in full.
    ``batch_months`` bounds how many months one job carries.
    """
    run_id = run_id or uuid.uuid4().hex
    done = completed_months(wh, dag_id, run_id)
    todo = [m for m in months_between_inclusive(first, last) if m not in done]
    if not todo:
        return []
    counts = month_counts(trips, deliveries).where(F.col("partition_date").isin([F.lit(m) for m in todo])).collect()
    stats = {r["partition_date"]: r.asDict() | {"passed": r["valid_rows"] > 0} for r in counts}
    load = [m for m in todo if m in stats and stats[m]["passed"]]
    for m in sorted(stats.keys() - set(load)):
        log.error("backfill: month %s has no valid row; not loaded", m)
    step = batch_months or max(len(load), 1)
    for batch in (load[i:i + step] for i in range(0, len(load), step)):
        _load_batch(wh, trips, deliveries, batch, at)
        loaded = [(month_file_name(m), int(stats[m]["valid_rows"])) for m in batch]
        wh.append(LOAD_LOG, audit_rows(wh.spark, dag_id, run_id, loaded, at))
        if on_batch_done is not None:
            on_batch_done(batch)
    return list(stats.values())


def completed_months(wh: Warehouse, dag_id: str, run_id: str) -> set[dt.date]:
    """Months a backfill run has finished, read from its audit rows."""
    audit = wh.read(LOAD_LOG).where((F.col("dag_id") == dag_id) & (F.col("run_id") == run_id))
    rows = audit.select(file_month("file_name").alias("m")).distinct().collect()
    return {r["m"] for r in rows if r["m"] is not None}


def _load_batch(wh: Warehouse, trips: DataFrame, deliveries: DataFrame, months: list[dt.date], at) -> None:
    """Write the months' staging, fact and mart aside, one job each, then show them."""
    aside = wh.begin_load(months)
    in_batch = F.col("partition_date").isin([F.lit(m) for m in months])
    current = current_trips(trips, deliveries).where(in_batch & is_valid_trip())
    staged = conform_typed(current, keep=["source_file", "partition_date"]).withColumn(
        "load_date", F.lit(None).cast("timestamp"))
    aside.write_load(STAGING, rebalanced(staged, ["partition_date", "source_file"]))
    aside.write_load(FACT, aside.read(STAGING).where(in_batch).withColumn("load_date", F.lit(load_time(at)).cast("timestamp")))
    mart = mart_from_fact(aside.read(FACT).where(in_batch), wh.read(VENDORS), wh.read(PAYMENTS))
    aside.write_load(MART, with_mart_load_time(mart, at).withColumn("pickup_month", F.trunc("pickup_date", "MM")))
    aside.publish()


def apply_deliveries(wh: Warehouse, trips: DataFrame, listing: DataFrame,
                     dag_id: str = "apply_redelivery", run_id: str | None = None,
                     at: dt.datetime | None = None) -> None:
    """Merge deliveries into the fact so each file's rows are its latest delivery's valid rows.

    Deliveries apply in (delivered_at, delivery_id) order; the net effect of
    a batch is that each file name holds its latest delivery's rows.  Only the
    (month, source file) partitions of the batch's files are rewritten, in
    one job; a latest delivery without valid rows empties its file.  One audit
    row is appended per applied delivery.
    """
    from fareloom.operators.enrich import bounded_broadcast, materialize
    from fareloom.sources.landing import current_deliveries

    run_id = run_id or uuid.uuid4().hex
    latest = current_deliveries(listing).select("delivery_id", "file_name").withColumn(
        "partition_date", file_month("file_name"))
    rows = trips.join(bounded_broadcast(latest), "delivery_id").where(is_valid_trip())
    fact = conform_typed(rows, keep=[F.col("file_name").alias("source_file"), "partition_date"]) \
        .withColumn("load_date", F.lit(load_time(at)).cast("timestamp"))
    wh.replace_partitions(FACT, fact)
    per_delivery = trips.groupBy("delivery_id").agg(F.count_if(is_valid_trip()).alias("n"))
    with_counts = materialize(listing.select("delivery_id", "file_name", "delivered_at").join(
        per_delivery, "delivery_id", "left").withColumn("n", F.coalesce("n", F.lit(0))))
    emptied = latest.join(with_counts.select("delivery_id", "n"), "delivery_id") \
        .where(F.col("n") == 0).select("partition_date", "file_name").collect()
    for r in emptied:
        wh.clear_file(FACT, r["partition_date"], r["file_name"])
    ts = load_time(at)
    audit = with_counts.select(
        F.lit(dag_id).alias("dag_id"), F.lit(run_id).alias("run_id"), "file_name",
        F.col("n").cast("bigint").alias("rows_loaded"), F.lit(ts).cast("timestamp").alias("load_ts"))
    wh.append(LOAD_LOG, audit)
