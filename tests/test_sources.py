"""File-level cases: declared reads, schema drift, recompression codecs, single-file export."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fareloom.operators.transforms import cast_timestamps, conform_typed, valid_trips
from fareloom.plans.checks import GateError
from fareloom.plans.monthly import recompress_month
from fareloom.schemas import DELIVERED_TRIP_SCHEMA, TRIP_FIELDS
from fareloom.sources.parquet import export_file, footer_codecs, read_declared, recompress
from tests.helpers import T, UTC, frames, listing_row, trip


def test_declared_read_matches_case_widens_and_fills(spark, tmp_dir):
    path = os.path.join(tmp_dir, "drift")
    spark.createDataFrame([(7, 2, 1.75)], "vendorid int, passenger_count int, airport_fee double") \
        .write.parquet(path)
    row = read_declared(spark, path).first()
    assert row["VendorID"] == 7 and row["passenger_count"] == 2 and row["Airport_fee"] == 1.75
    assert row["cbd_congestion_fee"] is None
    assert read_declared(spark, path).schema["passenger_count"].dataType.typeName() == "long"


def test_double_where_bigint_is_declared_needs_infer_then_cast(spark, tmp_dir):
    path = os.path.join(tmp_dir, "double")
    cols = {f: F.lit(None).cast(t) for f, t in
            [(f.name, f.dataType) for f in DELIVERED_TRIP_SCHEMA.fields]}
    cols["passenger_count"] = F.lit(2.0)
    spark.range(1).select(*[c.alias(n) for n, c in cols.items()]).write.parquet(path)
    with pytest.raises(Exception):
        read_declared(spark, path).collect()
    fixed = conform_typed(spark.read.parquet(path)).first()
    assert fixed["passenger_count"] == 2


def test_recompress_writes_snappy_whatever_the_source(spark, tmp_dir):
    for codec in ("zstd", "gzip"):
        src, out = os.path.join(tmp_dir, f"src-{codec}"), os.path.join(tmp_dir, f"out-{codec}")
        spark.range(50).withColumn("x", F.col("id") * 2).write.option("compression", codec).parquet(src)
        assert footer_codecs(src) == {codec.upper()}
        recompress(spark.read.parquet(src), out)
        recompress(spark.read.parquet(src), out)
        assert footer_codecs(out) == {"SNAPPY"}
        assert spark.read.parquet(out).count() == 50


def test_export_replaces_file_and_leaves_no_temporary_folder(spark, tmp_dir):
    target = os.path.join(tmp_dir, "tripdata_2026-01.parquet")
    export_file(spark.range(10).repartition(4), target)
    export_file(spark.range(3).repartition(4), target)
    assert os.path.isfile(target)
    assert sorted(os.listdir(tmp_dir)) == [".tripdata_2026-01.parquet.crc", "tripdata_2026-01.parquet"] \
        or sorted(n for n in os.listdir(tmp_dir) if not n.endswith(".crc")) == ["tripdata_2026-01.parquet"]
    assert spark.read.parquet(target).count() == 3


def test_failed_gate_keeps_the_earlier_file(spark, tmp_dir):
    good = [trip(1, T(2026, 1, 5, 10), T(2026, 1, 5, 11), delivery=1)]
    bad = [trip(1, T(2026, 1, 5, 12), T(2026, 1, 5, 11), delivery=2)]
    listing = [listing_row(1, "2026-01", T(2026, 2, 1, tzinfo=UTC)),
               listing_row(2, "2026-01", T(2026, 2, 9, tzinfo=UTC))]
    target = os.path.join(tmp_dir, "tripdata_2026-01.parquet")
    t, d, _, _ = frames(spark, good, listing[:1])
    assert recompress_month(t, d, "2026-01", target) == {"total_rows": 1, "valid_rows": 1}
    t, d, _, _ = frames(spark, good + bad, listing)
    with pytest.raises(GateError):
        recompress_month(t, d, "2026-01-20", target)
    assert spark.read.parquet(target).count() == 1
    assert footer_codecs(target) == {"SNAPPY"}
    assert [n for n in os.listdir(tmp_dir) if n.startswith("_")] == []


def test_empty_month_publishes_an_empty_file(spark, tmp_dir):
    listing = [listing_row(1, "2026-03", T(2026, 4, 1, tzinfo=UTC))]
    t, d, _, _ = frames(spark, [], listing)
    target = os.path.join(tmp_dir, "tripdata_2026-03.parquet")
    assert recompress_month(t, d, "2026-03", target) == {"total_rows": 0, "valid_rows": 0}
    assert os.path.isfile(target) and spark.read.parquet(target).count() == 0
    assert spark.read.parquet(target).columns == TRIP_FIELDS


def test_valid_trip_across_a_dst_gap_is_kept(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = [trip(1, dt.datetime(2026, 3, 8, 2, 30), dt.datetime(2026, 3, 8, 3, 10))]
        df = spark.createDataFrame(rows, DELIVERED_TRIP_SCHEMA)
        assert valid_trips(cast_timestamps(df)).count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_zoned_cast_reads_wall_time_as_utc(spark):
    rows = [trip(1, dt.datetime(2026, 7, 1, 12, 0), dt.datetime(2026, 7, 1, 12, 30))]
    df = cast_timestamps(spark.createDataFrame(rows, DELIVERED_TRIP_SCHEMA), zoned=True)
    got = df.select(F.unix_seconds("tpep_pickup_datetime")).first()[0]
    assert got == int(dt.datetime(2026, 7, 1, 12, tzinfo=dt.timezone.utc).timestamp())


def test_landed_objects_are_read_and_tagged_with_their_delivery(spark, tmp_dir):
    from fareloom.schemas import DELIVERY_SCHEMA, TRIP_SCHEMA
    from fareloom.sources.parquet import read_landing_files

    keys = []
    for i, n in ((7, 2), (9, 3)):
        rows = [trip(1, T(2026, 1, 5, h), T(2026, 1, 5, h, 30))[:20] for h in range(n)]
        folder = os.path.join(tmp_dir, f"obj{i}")
        spark.createDataFrame(rows, TRIP_SCHEMA).coalesce(1).write.parquet(folder)
        part = [f for f in os.listdir(folder) if f.startswith("part-")][0]
        keys.append((i, os.path.join(folder, part)))
    listing = spark.createDataFrame(
        [(i, f"tripdata_2026-01_{i:06d}.parquet", k, T(2026, 2, 1, tzinfo=UTC), 1, "SNAPPY", "0" * 32)
         for i, k in keys], DELIVERY_SCHEMA)
    got = read_landing_files(listing).groupBy("delivery_id").count().collect()
    assert {r["delivery_id"]: r["count"] for r in got} == {7: 2, 9: 3}


def test_quarantine_reads_back_when_nothing_fails(spark, tmp_dir):
    from fareloom.plans.checks import invalid_trip_quarantine
    from tests.test_models import write_tables

    root = os.path.join(tmp_dir, "t")
    write_tables(spark, root, [trip(1, T(2026, 1, 5, 10), T(2026, 1, 5, 11))],
                 [listing_row(1, "2026-01", T(2026, 2, 1, tzinfo=UTC))])
    out = invalid_trip_quarantine(spark, root, out_dir=os.path.join(tmp_dir, "q"))
    assert out.count() == 0 and out.columns[-1] == "reason"
