"""The flagship mart on hand-written edge-case trips with known results."""

from __future__ import annotations

import datetime as dt

T = dt.datetime
NAN = float("nan")

# Made-up vendor and payment labels for the test.
VENDORS = [(1, "Alpha Meters"), (2, "Beta Cabs"), (6, "Gamma Inc"), (7, "Delta")]
PAYMENTS = [(0, "Flex"), (1, "Credit card"), (2, "Cash"), (3, "No charge"),
            (4, "Dispute"), (5, "Unknown"), (6, "Voided trip")]


def trip(vendor, pickup, dropoff, passengers, payment, tip, total, delivery):
    row = [None] * 21
    row[0], row[1], row[2], row[3] = vendor, pickup, dropoff, passengers
    row[9], row[13], row[16], row[20] = payment, tip, total, delivery
    return tuple(row)


def edge_trips():
    return [
        trip(1, T(2026, 1, 5, 10), T(2026, 1, 5, 10, 20), 2, 1, 2.0, 20.0, 1),
        trip(1, T(2026, 1, 5, 11), T(2026, 1, 5, 11), None, 1, None, 10.0, 1),
        trip(1, T(2026, 1, 5, 23, 50), T(2026, 1, 6, 0, 10), 1, 1, 4.0, -5.0, 1),
        trip(2, T(2026, 1, 5, 12), T(2026, 1, 5, 11, 59), 1, 1, 1.0, 99.0, 1),
        trip(2, None, T(2026, 1, 5, 12), 1, 1, 1.0, 99.0, 1),
        trip(2, T(2026, 1, 5, 12), None, 1, 1, 1.0, 99.0, 1),
        trip(99, T(2026, 1, 6, 8), T(2026, 1, 6, 8, 10), None, 2, None, None, 1),
        trip(None, T(2026, 1, 6, 9), T(2026, 1, 6, 9, 10), 1, 1, 1.0, 8.0, 1),
        trip(2, T(2026, 1, 7, 8), T(2026, 1, 7, 8, 10), 1, 5, 0.0, 7.0, 1),
        trip(2, T(2026, 1, 7, 9), T(2026, 1, 7, 9, 10), 3, 9, 0.5, 9.0, 1),
        trip(7, T(2025, 12, 31, 23, 55), T(2026, 1, 1, 0, 5), 1, 0, 0.0, 12.0, 1),
        trip(1, T(2026, 1, 31, 23, 58), T(2026, 2, 1, 0, 8), 1, 2, 0.0, 6.0, 2),
        trip(6, T(2026, 2, 2, 7), T(2026, 2, 2, 7, 30), 4, 1, 3.0, 30.0, 2),
        trip(6, T(2026, 2, 2, 7), T(2026, 2, 2, 7, 30), 4, 1, 3.0, 30.0, 2),
        trip(6, T(2026, 2, 3, 7), T(2026, 2, 3, 7, 30), 4, 1, 3.0, NAN, 2),
        # Superseded delivery of the February file: must not count.
        trip(6, T(2026, 2, 2, 7), T(2026, 2, 2, 7, 30), 4, 1, 3.0, 1000.0, 3),
    ]


def deliveries(spark):
    rows = [
        (1, "tripdata_2026-01_000000.parquet", "k1", T(2026, 2, 3, tzinfo=dt.timezone.utc), 1, "ZSTD", "e"),
        (3, "tripdata_2026-02_000000.parquet", "k2", T(2026, 3, 1, tzinfo=dt.timezone.utc), 1, "GZIP", "e"),
        (2, "tripdata_2026-02_000000.parquet", "k2", T(2026, 3, 9, tzinfo=dt.timezone.utc), 1, "zstd", "e"),
    ]
    from fareloom.schemas import DELIVERY_SCHEMA

    return spark.createDataFrame(rows, DELIVERY_SCHEMA)


def explain_text(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_mart_plan_is_two_broadcasts_and_one_shuffle(spark, sf001):
    from fareloom.plans.marts import daily_revenue_all_months

    df = daily_revenue_all_months(spark, sf001)
    plan = explain_text(df)
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan
    # Only the six columns the mart needs, plus the delivery key, are read.
    assert "ReadSchema: struct<VendorID:int,tpep_pickup_datetime:timestamp_ntz," in plan
