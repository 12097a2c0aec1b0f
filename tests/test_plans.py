"""Physical plan checks: pruning, pushed filters, partition pruning and join strategies."""

from __future__ import annotations

import contextlib
import io
import os

from fareloom.plans import checks, monthly, scans
from fareloom.plans.warehouse import FACT, Warehouse
from fareloom.sources.landing import current_trips
from tests.helpers import edge_case_tables


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_listing_scan_reads_only_what_resolution_needs(spark, sf001):
    p = plan(checks.validation_stats(spark, sf001))
    assert "ReadSchema: struct<delivery_id:bigint,file_name:string,delivered_at:timestamp>" in p
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,tpep_dropoff_datetime:timestamp_ntz," \
           "delivery_id:bigint>" in p
    assert "SortMergeJoin" not in p


def test_month_read_prunes_warehouse_partitions(spark, tmp_dir):
    t, d, v, p = edge_case_tables(spark)
    wh = Warehouse(spark, os.path.join(tmp_dir, "wh")).create_layers()
    for m in ("2026-01", "2026-02"):
        monthly.stage_month(wh, current_trips(t, d, month=m), m, gate=False)
        monthly.promote_month(wh, m, run_id="x")
    text = plan(wh.read_month(FACT, "2026-02-14").select("total_amount"))
    assert "PartitionFilters: [isnotnull(partition_date" in text and "2026-02-01" in text
    assert "ReadSchema: struct<total_amount:double>" in text


def test_reports_push_validity_to_the_scan(spark, sf001):
    from fareloom.plans import reports

    text = plan(reports.hourly_pickups_by_zone(spark, sf001))
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), IsNotNull(tpep_dropoff_datetime)" in text
    assert text.count("BroadcastHashJoin") >= 1 and "SortMergeJoin" not in text


def test_month_scan_broadcasts_only_that_months_deliveries(spark, sf001):
    text = plan(scans.parquet_month_scan(spark, sf001, month="2026-02-20"))
    assert "BroadcastHashJoin" in text
    assert "2026-02-01" in text
