import os

from fareloom.__main__ import main, parameter
from fareloom.plans import marts


def test_command_line_writes_a_job_result(spark, sf0001, tmp_dir):
    out = os.path.join(tmp_dir, "mart")
    main(["daily_revenue", "--tables", sf0001, "--output", out])
    assert spark.read.parquet(out).count() > 0
    main(["month_slice", "--tables", sf0001, "--month", "2026-02-11", "--output", out + "2"])
    months = {r[0] for r in spark.read.parquet(out + "2").select("partition_date").distinct().collect()}
    assert [str(m) for m in months] == ["2026-02-01"]


def test_steps_of_a_month_run_one_by_one(spark, sf0001, tmp_dir):
    for job in ("load_staging_month", "promote_month", "build_mart_month"):
        main([job, "--tables", sf0001, "--month", "2026-02-01", "--param", f"warehouse={tmp_dir}/wh",
              "--output", f"{tmp_dir}/{job}"])
    rows = marts.daily_revenue_all_months(spark, sf0001).where("partition_date = DATE '2026-02-01'")
    assert spark.read.parquet(f"{tmp_dir}/build_mart_month").count() == rows.count() > 0


def test_parameters_keep_their_types():
    assert dict(map(parameter, ["days=28", "share=0.5", "reset=true", "first=2026-01", "path=a=b"])) == {
        "days": 28, "share": 0.5, "reset": True, "first": "2026-01", "path": "a=b"}
