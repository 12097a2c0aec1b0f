"""Answers from stored summaries against exact ones."""

from __future__ import annotations

import bisect
import math

import pytest

from fareloom.plans.common import CURRENT_TRIPS_SQL
from fareloom.plans.summaries import month_range_statistics, read_summaries, span_statistics, write_summaries
from tests.helpers import T, UTC, frames, listing_row, trip
from tests.oracle import duckdb_rows


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_spans_are_within_the_stated_error(spark, request, tables):
    folder = request.getfixturevalue(tables)
    _, rows = duckdb_rows(CURRENT_TRIPS_SQL + "SELECT partition_date, total_amount, PULocationID, DOLocationID FROM valid_trips", folder)
    months = sorted({r[0] for r in rows})
    got = {(r.first_month, r.last_month): r for r in month_range_statistics(spark, folder).collect()}
    assert set(got) == {(a, b) for a in months for b in months if a <= b}
    for (first, last), r in got.items():
        span = [x for x in rows if first <= x[0] <= last]
        amounts = sorted(x[1] for x in span if x[1] is not None and math.isfinite(x[1]))
        assert r.trips == len(span)
        for p, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            low, high = bisect.bisect_left(amounts, value) + 1, bisect.bisect_right(amounts, value)
            assert low <= high and low - 0.01 * len(amounts) <= math.ceil(p * len(amounts)) <= high + 0.01 * len(amounts)
        routes = len({x[2:] for x in span})
        assert abs(r.routes - routes) <= 0.05 * routes


def test_a_redelivery_replaces_only_its_own_summary(spark, tmp_dir):
    def ride(total, delivery):
        return trip(1, T(2026, 1, 5, 10), T(2026, 1, 5, 11), total=total, delivery=delivery)

    listing = [listing_row(1, "2026-01", T(2026, 2, 1, tzinfo=UTC)), listing_row(2, "2026-01", T(2026, 2, 1, tzinfo=UTC), seq=1),
               listing_row(3, "2026-02", T(2026, 3, 1, tzinfo=UTC))]
    trips, deliveries, _, _ = frames(spark, [ride(1.0, 1), ride(2.0, 1), ride(3.0, 2), ride(float("nan"), 3)], listing)
    write_summaries(trips, deliveries, tmp_dir + "/s")
    found = {(r.first_month.month, r.last_month.month): (r.trips, r.p50, r.p99, r.routes)
             for r in span_statistics(read_summaries(spark, tmp_dir + "/s")).collect()}
    assert found == {(1, 1): (3, 2.0, 3.0, 1), (1, 2): (4, 2.0, 3.0, 1), (2, 2): (1, None, None, 1)}

    # The first file's earlier rows are gone from the input, and its new delivery holds no rows at all.
    later, deliveries, _, _ = frames(spark, [ride(9.0, 5)], [*listing, listing_row(4, "2026-01", T(2026, 4, 1, tzinfo=UTC)),
                                                           listing_row(5, "2026-02", T(2026, 4, 2, tzinfo=UTC))])
    write_summaries(later, deliveries, tmp_dir + "/s", since=T(2026, 4, 1, tzinfo=UTC))
    rows = {(r.source_file[9:16], r.delivery_id): r.trips for r in read_summaries(spark, tmp_dir + "/s").collect()}
    assert rows == {("2026-01", 4): 0, ("2026-01", 2): 1, ("2026-02", 5): 1}
