"""Command line: run one job over a folder of input tables and write its result.

    spark-submit --master yarn -m fareloom refresh_month --tables s3a://bucket/in \\
        --output s3a://bucket/out/mart --month 2026-01

Every job in :data:`JOBS` takes the session and the tables folder; extra
``--param key=value`` pairs are passed as keyword arguments.  Values that read as JSON
(``28``, ``0.5``, ``true``) are passed as such, others as text.
"""

from __future__ import annotations

import argparse
import json

from fareloom.plans import (checks, clustered, corrections, drift, history, landing, layers, loads, marts, models, overlaps,
                            reports, scans, summaries, versions)
from fareloom.session import build_session

JOBS = {
    "daily_revenue": marts.daily_revenue_all_months,
    "create_layers": layers.create_layers,
    "refresh_month": loads.refresh_month,
    "backfill_months": loads.backfill_months,
    "recompress_month": loads.recompress_month,
    "load_staging_month": loads.load_staging_month,
    "promote_month": loads.promote_month,
    "build_mart_month": loads.build_mart_month,
    "load_audit_log": loads.load_audit_log,
    "apply_redelivery": loads.apply_redelivery,
    "single_file_export": loads.single_file_export,
    "validation_stats": checks.validation_stats,
    "column_null_profile": checks.column_null_profile,
    "invalid_trip_quarantine": checks.invalid_trip_quarantine,
    "landing_inventory": landing.landing_inventory,
    "late_delivery_report": landing.late_delivery_report,
    "redelivery_diff": landing.redelivery_diff,
    "month_restatement_history": history.month_restatement_history,
    "peak_trips_underway": history.peak_trips_underway,
    "monthly_drift_report": drift.monthly_drift_report,
    "trip_version_history": versions.trip_version_history,
    "trip_corrections": corrections.trip_corrections,
    "month_range_statistics": summaries.month_range_statistics,
    "shared_ride_potential": overlaps.shared_ride_potential,
    "clustered_fact_write": clustered.clustered_fact_write,
    "hourly_pickups_by_zone": reports.hourly_pickups_by_zone,
    "od_matrix_monthly": reports.od_matrix_monthly,
    "revenue_rollup_cube": reports.revenue_rollup_cube,
    "top_pickup_zones_by_revenue": reports.top_pickup_zones_by_revenue,
    "month_slice": scans.month_slice_rows,
    "zone_flow_rank": models.zone_flow_rank,
    "tip_amount_model": models.tip_amount_model,
    "zone_demand_forecast": models.zone_demand_forecast,
    "fare_anomaly_scores": models.fare_anomaly_scores,
}


def parameter(text: str) -> tuple[str, object]:
    """``key=value`` as a pair."""
    key, _, value = text.partition("=")
    try:
        return key, json.loads(value)
    except ValueError:
        return key, value


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="fareloom", description=__doc__.splitlines()[0])
    ap.add_argument("job", choices=sorted(JOBS))
    ap.add_argument("--tables", required=True, help="folder holding the input tables")
    ap.add_argument("--output", help="write the result here as Parquet (default: show it)")
    ap.add_argument("--month", help="file month for month-scoped jobs (any day of it)")
    ap.add_argument("--param", action="append", default=[], type=parameter, help="extra key=value argument")
    args = ap.parse_args(argv)
    kwargs = dict(args.param)
    if args.month:
        kwargs["month"] = args.month
    spark = build_session(f"fareloom-{args.job}")
    df = JOBS[args.job](spark, args.tables, **kwargs)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(50, truncate=False)


if __name__ == "__main__":
    main()
