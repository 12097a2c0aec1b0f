"""Queries without a fixed output, checked against brute-force versions on small rows."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

from pyspark.sql import functions as F

from fareloom.plans import models
from fareloom.schemas import DELIVERED_TRIP_SCHEMA, DELIVERY_SCHEMA, PAYMENT_SCHEMA, VENDOR_SCHEMA
from tests.helpers import PAYMENTS, UTC, VENDORS, listing_row, trip


def write_tables(spark, root, trips, listing):
    spark.createDataFrame(trips, DELIVERED_TRIP_SCHEMA).write.parquet(f"{root}/taxi_trips.parquet")
    spark.createDataFrame(listing, DELIVERY_SCHEMA).write.parquet(f"{root}/file_deliveries.parquet")
    spark.createDataFrame(VENDORS, VENDOR_SCHEMA).write.parquet(f"{root}/vendor_names.parquet")
    spark.createDataFrame(PAYMENTS, PAYMENT_SCHEMA).write.parquet(f"{root}/payment_codes.parquet")


def test_anomaly_scores_match_exact_quantiles(spark, tmp_dir):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        start = dt.datetime(2026, 1, 1 + i % 28, 8, 0)
        minutes = rnd.choice([5, 12, 25])
        total = round(rnd.uniform(5, 40), 2) if i % 50 else 900.0
        rows.append(trip(1, start, start + dt.timedelta(minutes=minutes), total=total,
                         pu=100 + i % 3, distance=rnd.choice([0.5, 3.0, 9.0])))
    root = os.path.join(tmp_dir, "t")
    write_tables(spark, root, rows, [listing_row(1, "2026-01", dt.datetime(2026, 2, 1, tzinfo=UTC))])
    got = models.fare_anomaly_scores(spark, root, prior_trips=30).collect()
    assert len(got) == 400

    def bucket(x):
        return 0 if x < 1 else int(math.floor(math.log2(x))) + 1

    groups, wide = {}, {}
    for r in rows:
        minutes = (r[2] - r[1]).total_seconds() / 60
        groups.setdefault((r[7], bucket(r[4]), bucket(minutes)), []).append(r[16])
        wide.setdefault((bucket(r[4]), bucket(minutes)), []).append(r[16])

    def q(xs, p):
        xs = sorted(xs)
        return xs[max(math.ceil(p * len(xs)), 1) - 1]

    for r in got:
        xs = groups[(r["pu_location_id"], bucket(r["trip_distance"]), bucket(r["duration_minutes"]))]
        every = wide[(bucket(r["trip_distance"]), bucket(r["duration_minutes"]))]
        own = len(xs) / (len(xs) + 30)
        low, med, high = (own * q(xs, p) + (1 - own) * q(every, p) for p in (0.25, 0.5, 0.75))
        spread = max((high - low) / 1.349, 1.0)
        assert math.isclose(r["expected_total"], med)
        assert math.isclose(r["score"], abs(r["total_amount"] - med) / spread, rel_tol=1e-9)
    assert {r["total_amount"] for r in got if r["is_anomaly"]} == {900.0}


def test_demand_forecast_matches_counting_by_hand(spark, tmp_dir):
    rows = []
    # 2026-06-24 is a Wednesday, as is the forecast day 2026-07-01.
    for day in range(3, 31):
        d = dt.datetime(2026, 6, day, 9, 15)
        for _ in range(2 if d.weekday() == 2 else 1):
            rows.append(trip(1, d, d + dt.timedelta(minutes=10), pu=5))
    rows.append(trip(1, dt.datetime(2026, 6, 1, 9), dt.datetime(2026, 6, 1, 9, 5), pu=5))
    root = os.path.join(tmp_dir, "t")
    write_tables(spark, root, rows, [listing_row(1, "2026-06", dt.datetime(2026, 7, 2, tzinfo=UTC))])
    got = models.zone_demand_forecast(spark, root).collect()
    assert len(got) == 1
    r = got[0]
    assert r["forecast_date"] == dt.date(2026, 7, 1) and r["hour"] == 9 and r["pu_location_id"] == 5
    assert r["weekday_mean"] == 2.0
    assert math.isclose(r["recent_mean"], (28 + 4) / 28)
    assert math.isclose(r["forecast_trips"], 0.6 * 2.0 + 0.4 * (32 / 28))


def test_tip_model_beats_the_training_mean(spark, sf001):
    from fareloom.plans.common import valid_current

    scored = models.tip_amount_model(spark, sf001)
    v = valid_current(spark, sf001).where((F.col("payment_type") == 1) & ~F.isnan("tip_amount")
                                          & F.col("tip_amount").isNotNull())
    mean = v.where(F.trunc(F.to_date("tpep_pickup_datetime"), "MM") < F.lit(dt.date(2026, 4, 1))) \
        .agg(F.avg("tip_amount")).first()[0]
    m = scored.agg(F.sqrt(F.avg((F.col("tip_amount") - F.col("predicted_tip")) ** 2)).alias("model"),
                   F.sqrt(F.avg((F.col("tip_amount") - F.lit(mean)) ** 2)).alias("base"),
                   F.count(F.lit(1)).alias("n")).first()
    later = v.where(F.trunc(F.to_date("tpep_pickup_datetime"), "MM") >= F.lit(dt.date(2026, 4, 1))).count()
    assert m["n"] == later
    assert m["model"] <= 0.9 * m["base"]
