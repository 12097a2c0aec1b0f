import datetime as dt

import pytest

from fareloom.plans.checks import GateError, month_counts, require_rows, require_some_valid
from fareloom.schemas import STAGING_SCHEMA
from tests.helpers import T, UTC, frames, listing_row, trip


def test_all_invalid_month_fails_and_empty_month_passes(spark):
    trips = [trip(1, T(2026, 1, 5, 12), T(2026, 1, 5, 11), delivery=1),
             trip(1, None, T(2026, 1, 5, 11), delivery=1),
             trip(1, T(2026, 2, 5, 12), T(2026, 2, 5, 13), delivery=2)]
    listing = [listing_row(1, "2026-01", T(2026, 2, 2, tzinfo=UTC)),
               listing_row(2, "2026-02", T(2026, 3, 2, tzinfo=UTC)),
               listing_row(3, "2026-03", T(2026, 4, 2, tzinfo=UTC))]
    t, d, _, _ = frames(spark, trips, listing)
    stats = month_counts(t, d)
    got = {r["partition_date"]: (r["total_rows"], r["valid_rows"]) for r in stats.collect()}
    assert got == {dt.date(2026, 1, 1): (2, 0), dt.date(2026, 2, 1): (1, 1), dt.date(2026, 3, 1): (0, 0)}
    with pytest.raises(GateError, match="2026-01-01"):
        require_some_valid(stats)
    require_some_valid(stats.where("partition_date <> DATE'2026-01-01'"))


def test_non_empty_gate_by_month_and_whole_table(spark):
    staging = spark.createDataFrame(
        [tuple([None] * 22 + [dt.date(2026, 2, 1)])], STAGING_SCHEMA)
    require_rows(staging)
    require_rows(staging, "2026-02-10")
    with pytest.raises(GateError):
        require_rows(staging, "2026-01")
    with pytest.raises(GateError):
        require_rows(staging.limit(0))
