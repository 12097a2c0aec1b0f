"""Reload properties of the warehouse on hand-written January and February trips."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fareloom.plans import monthly
from fareloom.plans.warehouse import FACT, LOAD_LOG, MART, STAGING, PartitionMissing, Warehouse
from fareloom.sources.landing import current_trips
from tests.helpers import T, UTC, edge_case_tables, frames, listing_row, trip

AT = dt.datetime(2026, 5, 1, 12)


def load(wh, tables, months):
    t, d, v, p = tables
    monthly.seed_dimensions(wh, v, p)
    for m in months:
        monthly.stage_month(wh, current_trips(t, d, month=m), m, gate=False)
        monthly.promote_month(wh, m, run_id=str(m), at=AT)
        monthly.build_mart_month(wh, m, at=AT)


def content(wh):
    def rows(table):
        return sorted(tuple(r) for r in wh.read(table).collect())
    return rows(STAGING), rows(FACT), rows(MART)


def new_wh(spark, tmp_dir, name="wh"):
    return Warehouse(spark, os.path.join(tmp_dir, name)).create_layers()


def test_reload_equals_one_load_with_two_audit_rows(spark, tmp_dir):
    tables = edge_case_tables(spark)
    once, twice = new_wh(spark, tmp_dir, "once"), new_wh(spark, tmp_dir, "twice")
    load(once, tables, ["2026-01"])
    load(twice, tables, ["2026-01", "2026-01-15"])
    assert content(once) == content(twice)
    assert twice.read(LOAD_LOG).count() == 2
    assert [r["rows_loaded"] for r in twice.read(LOAD_LOG).collect()] == [3, 3]


def test_load_order_does_not_matter(spark, tmp_dir):
    tables = edge_case_tables(spark)
    a, b = new_wh(spark, tmp_dir, "a"), new_wh(spark, tmp_dir, "b")
    load(a, tables, ["2026-01", "2026-02"])
    load(b, tables, ["2026-02", "2026-01", "2026-02", "2026-01"])
    assert content(a) == content(b)
    mart = {(r["partition_date"], r["pickup_date"], r["total_trips"], r["total_revenue"])
            for r in a.read(MART).collect()}
    assert (dt.date(2026, 2, 1), dt.date(2026, 1, 31), 1, 6.0) in mart
    assert (dt.date(2026, 2, 1), dt.date(2026, 2, 2), 2, 60.0) in mart


def test_reload_without_a_stray_removes_its_mart_row(spark, tmp_dir):
    wh = new_wh(spark, tmp_dir)
    load(wh, edge_case_tables(spark), ["2026-01", "2026-02"])
    assert wh.read(MART).where(F.col("pickup_date") == dt.date(2025, 12, 31)).count() == 1
    fewer = [trip(1, T(2026, 1, 5, 10), T(2026, 1, 5, 10, 20), 2, 1, 2.0, 20.0, 1)]
    load(wh, edge_case_tables(spark, jan_trips=fewer), ["2026-01"])
    assert wh.read(MART).where(F.col("pickup_date") == dt.date(2025, 12, 31)).count() == 0
    assert wh.read_month(MART, "2026-02").count() == 2


def test_empty_month_overwrite_leaves_other_months(spark, tmp_dir):
    wh = new_wh(spark, tmp_dir)
    tables = edge_case_tables(spark)
    load(wh, tables, ["2026-01", "2026-02"])
    feb = content(wh)
    load(wh, edge_case_tables(spark, jan_trips=[]), ["2026-01"])
    for table in (STAGING, FACT, MART):
        assert wh.read_month(table, "2026-01").count() == 0
        assert wh.has_partition(table, "2026-01")
    assert sorted(tuple(r) for r in wh.read_month(FACT, "2026-02").collect()) == \
        sorted(r for r in feb[1] if r[-1] == dt.date(2026, 2, 1))


def test_partitions_are_created_and_truncated(spark, tmp_dir):
    wh = new_wh(spark, tmp_dir)
    with pytest.raises(PartitionMissing):
        wh.truncate_month(FACT, "2026-01")
    assert wh.ensure_partition(FACT, "2026-01") is True
    assert wh.ensure_partition(FACT, "2026-01-20") is False
    load(wh, edge_case_tables(spark), ["2026-01", "2026-02"])
    wh.truncate_month(FACT, "2026-01")
    assert wh.has_partition(FACT, "2026-01") and wh.read_month(FACT, "2026-01").count() == 0
    assert wh.read_month(FACT, "2026-02").count() == 3
    assert wh.delete_month(STAGING, "2030-01") is False


def test_mart_files_are_sorted_by_keys(spark, tmp_dir):
    wh = new_wh(spark, tmp_dir)
    load(wh, edge_case_tables(spark), ["2026-01", "2026-02"])
    df = wh.read(MART).withColumn("f", F.input_file_name())
    for f in [r[0] for r in df.select("f").distinct().collect()]:
        rows = spark.read.parquet(f).collect()
        keys = [(r["pickup_date"], r["vendor_name"], r["payment_type_desc"]) for r in rows]
        assert keys == sorted(keys)


def test_backfill_equals_month_by_month_and_resumes(spark, tmp_dir):
    tables = edge_case_tables(spark)
    t, d, v, p = tables
    single = new_wh(spark, tmp_dir, "single")
    load(single, tables, ["2026-01", "2026-02"])
    bulk = new_wh(spark, tmp_dir, "bulk")
    monthly.seed_dimensions(bulk, v, p)

    class Stop(Exception):
        pass

    def stop(batch):
        raise Stop(batch)

    with pytest.raises(Stop):
        monthly.backfill(bulk, t, d, "2025-12", "2026-02", run_id="r1", at=AT,
                          batch_months=1, on_batch_done=stop)
    monthly.backfill(bulk, t, d, "2025-12", "2026-02", run_id="r1", at=AT, batch_months=1)
    monthly.backfill(bulk, t, d, "2025-12", "2026-02", run_id="r1", at=AT, batch_months=1)
    drop = ["load_timestamp"]
    assert sorted(tuple(r) for r in single.read(MART).drop(*drop).collect()) == \
        sorted(tuple(r) for r in bulk.read(MART).drop(*drop).collect())
    assert bulk.read(LOAD_LOG).count() == 2


def test_backfill_reload_drops_pickup_months_that_lost_their_rows(spark, tmp_dir):
    wh = new_wh(spark, tmp_dir)
    t, d, v, p = edge_case_tables(spark)
    monthly.seed_dimensions(wh, v, p)
    monthly.backfill(wh, t, d, "2026-01", "2026-02", run_id="first", at=AT)
    assert wh.read(MART).where(F.col("pickup_month") == dt.date(2025, 12, 1)).count() == 1
    fewer = [trip(1, T(2026, 1, 5, 10), T(2026, 1, 5, 10, 20), 2, 1, 2.0, 20.0, 1)]
    t2, d2, _, _ = edge_case_tables(spark, jan_trips=fewer)
    monthly.backfill(wh, t2, d2, "2026-01", "2026-01", run_id="second", at=AT)
    assert wh.read(MART).where(F.col("pickup_month") == dt.date(2025, 12, 1)).count() == 0
    assert wh.read_month(FACT, "2026-01").count() == 1


def test_backfill_reports_an_empty_month_and_leaves_it_as_it_was(spark, tmp_dir):
    rows = [trip(1, T(2026, 1, 5, 10), T(2026, 1, 5, 10, 20), total=20.0, delivery=1),
            trip(1, T(2026, 2, 5, 10), T(2026, 2, 5, 10, 20), total=30.0, delivery=2)]
    listing = [listing_row(1, "2026-01", T(2026, 2, 2, tzinfo=UTC)), listing_row(2, "2026-02", T(2026, 3, 2, tzinfo=UTC))]
    t, d, v, p = frames(spark, rows, listing)
    wh = Warehouse(spark, os.path.join(tmp_dir, "wh")).create_layers()
    monthly.seed_dimensions(wh, v, p)
    monthly.backfill(wh, t, d, "2026-01", "2026-02", run_id="first", at=AT)
    _, emptied, _, _ = frames(spark, rows, [*listing, listing_row(3, "2026-01", T(2026, 4, 2, tzinfo=UTC))])
    stats = monthly.backfill(wh, t, emptied, "2026-01", "2026-02", run_id="second", at=AT)
    assert {r["partition_date"].month: r["passed"] for r in stats} == {1: False, 2: True}
    assert sorted(r["total_amount"] for r in wh.read(FACT).collect()) == [20.0, 30.0]
    assert wh.read(LOAD_LOG).where("run_id = 'second'").count() == 1


class Stopped(RuntimeError):
    """Stands for a driver that ends right after a write."""


def stop_after(monkeypatch, writes: int) -> None:
    """Let this many writes through, counting Parquet tables and marker files, then fail at the end of the last."""
    from pyspark.sql import readwriter

    from fareloom.sources import fs

    done = []

    def counted(write):
        def run(*args, **kwargs):
            write(*args, **kwargs)
            done.append(1)
            if len(done) == writes:
                raise Stopped
        return run

    monkeypatch.setattr(readwriter.DataFrameWriter, "parquet", counted(readwriter.DataFrameWriter.parquet))
    monkeypatch.setattr(fs, "create_empty", counted(fs.create_empty))


@pytest.mark.parametrize("writes", range(1, 7))
def test_a_stop_after_any_write_leaves_whole_months(spark, tmp_dir, monkeypatch, writes):
    wh = new_wh(spark, tmp_dir)
    t, d, v, p = edge_case_tables(spark)
    monthly.seed_dimensions(wh, v, p)
    monthly.backfill(wh, t, d, "2026-01", "2026-02", run_id="old", at=AT)

    def month(m):
        return [sorted(tuple(map(str, r)) for r in wh.read_month(x, m).drop("load_date", "load_timestamp").collect())
                for x in (STAGING, FACT, MART)]

    months = ["2026-01", "2026-02"]
    old = {m: month(m) for m in months}
    changed = t.withColumn("total_amount", F.col("total_amount") + 1).where("passenger_count is not null or VendorID <> 1")
    with monkeypatch.context() as patch:
        stop_after(patch, writes)
        try:
            monthly.backfill(wh, changed, d, "2026-01", "2026-02", run_id="new", at=AT)
        except Stopped:
            pass
    stopped = {m: month(m) for m in months}
    monthly.backfill(wh, changed, d, "2026-01", "2026-02", run_id="new", at=AT)
    new = {m: month(m) for m in months}
    assert all(old[m] != new[m] for m in months)
    assert all(stopped[m] in (old[m], new[m]) for m in months)
    assert [stopped[m] == new[m] for m in months] == [writes >= 4, writes >= 5]
    log = wh.read(LOAD_LOG).where("run_id = 'new'").groupBy("file_name").count().collect()
    assert sorted(r["count"] for r in log) == [1, 1]


def test_replaced_loads_are_listed_and_others_are_not(spark, tmp_dir):
    wh = new_wh(spark, tmp_dir)
    t, d, v, p = edge_case_tables(spark)
    monthly.seed_dimensions(wh, v, p)
    monthly.refresh_month(wh, t, d, "2026-01", run_id="a", at=AT)
    assert wh.replaced_loads() == []
    monthly.refresh_month(wh, t, d, "2026-01", run_id="b", at=AT)
    assert len(wh.replaced_loads()) == 3
    assert wh.partitions(FACT) == [dt.date(2026, 1, 1)] and wh.read(FACT).count() == 3


def test_reads_prune_to_the_live_loads(spark, tmp_dir):
    wh = new_wh(spark, tmp_dir)
    t, d, v, p = edge_case_tables(spark)
    monthly.seed_dimensions(wh, v, p)
    for run in ("a", "b"):
        monthly.backfill(wh, t, d, "2026-01", "2026-02", run_id=run, at=AT)
    files = wh.read_month(FACT, "2026-01").select(F.input_file_name().alias("f")).distinct().collect()
    assert len(files) == 1
    plan = wh.read_month(FACT, "2026-01")._jdf.queryExecution().executedPlan().toString()
    assert "load#" in plan.split("PartitionFilters")[1].split("]")[0]
