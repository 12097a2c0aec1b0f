import datetime as dt

import pytest
from pyspark.sql import functions as F

from fareloom.functions.months import (file_month, month_keys, months_between_inclusive,
                                       normalise_month, pickup_hour)


def test_normalise_month_accepts_any_day():
    assert normalise_month("2026-01-15") == dt.date(2026, 1, 1)
    assert normalise_month("2026-01") == dt.date(2026, 1, 1)
    assert normalise_month(dt.datetime(2026, 3, 9, 7)) == dt.date(2026, 3, 1)
    with pytest.raises(ValueError):
        normalise_month("2026")


def test_month_range_crosses_the_year():
    assert months_between_inclusive("2025-11-20", "2026-02-01") == [
        dt.date(2025, 11, 1), dt.date(2025, 12, 1), dt.date(2026, 1, 1), dt.date(2026, 2, 1)]


def test_file_month_and_name_forms(spark):
    df = spark.createDataFrame([("tripdata_2026-02_000003.parquet",), ("junk.parquet",),
                                ("tripdata_2026-13_000000.parquet",), (None,)], "f string")
    got = [r[0] for r in df.select(file_month("f")).collect()]
    assert got == [dt.date(2026, 2, 1), None, None, None]
    keys = month_keys(F.lit(dt.date(2025, 12, 17)))
    row = spark.range(1).select(*[c.alias(n) for n, c in keys.items()]).first()
    assert row.asDict() == {"partition_date": dt.date(2025, 12, 1), "month_text": "2025-12",
                            "month_file": "tripdata_2025-12", "partition_name": "p2025_12",
                            "month_number": 202512}


def test_pickup_hour_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 2, 30, 5),)], "t timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(pickup_hour("t")).first()[0] == dt.datetime(2026, 3, 8, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
