"""Published month files and month-scoped reads."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from fareloom.plans.loads import export_month_files, listed_months, one_month_each
from fareloom.sources.landing import current_trips
from tests.helpers import edge_case_tables


def test_a_month_that_lost_its_rows_leaves_no_old_file_readable(spark, tmp_dir):
    trips, deliveries, _, _ = edge_case_tables(spark)
    rows = current_trips(trips, deliveries)
    months = listed_months(deliveries)
    export_month_files(rows, tmp_dir, months=months)
    export_month_files(rows.where("partition_date > '2026-01-15'"), tmp_dir, months=months)
    files = sorted(n for n in os.listdir(tmp_dir) if n.endswith(".parquet") and not n.startswith("."))
    assert files == ["tripdata_2026-01.parquet", "tripdata_2026-02.parquet"]
    assert spark.read.parquet(os.path.join(tmp_dir, files[0])).count() == 0
    assert spark.read.parquet(os.path.join(tmp_dir, files[1])).count() == 3


def test_each_month_is_written_from_a_partition_of_its_own(spark, tmp_dir):
    months = [dt.date(2025, m, 1) for m in range(1, 13)]
    rows = spark.createDataFrame([(i, m) for m in months for i in range(m.month)], "n long, partition_date date")
    held = one_month_each(rows, "partition_date", months).groupBy(F.spark_partition_id().alias("p")) \
        .agg(F.collect_set("partition_date").alias("months")).collect()
    assert {r.p: r.months for r in held} == {i: [m] for i, m in enumerate(months)}
    files = export_month_files(rows, tmp_dir)
    assert [spark.read.parquet(f).count() for f in files] == list(range(1, 13))
    assert spark.read.parquet(files[0]).columns == ["n"]


def test_one_month_pushes_its_delivery_range_into_the_scan(spark, tmp_dir):
    trips, deliveries, _, _ = edge_case_tables(spark)
    trips.write.parquet(os.path.join(tmp_dir, "trips"))
    stored = spark.read.parquet(os.path.join(tmp_dir, "trips"))
    month = current_trips(stored, deliveries, month="2026-02")
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(delivery_id,2)" in plan and "LessThanOrEqual(delivery_id,2)" in plan
    assert month.count() == 3
