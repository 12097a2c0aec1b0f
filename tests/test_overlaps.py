"""Trips alongside others against a join of every two trips."""

from __future__ import annotations

import pytest

from fareloom.plans.overlaps import SHARED_RIDE_POTENTIAL_SQL, shared_ride_potential, trips_alongside
from tests.helpers import T, frames, trip
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_counts_match_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert assert_same_rows(shared_ride_potential(spark, folder), SHARED_RIDE_POTENTIAL_SQL, folder) > 0


def test_borders_copies_and_hours(spark):
    def ride(start, end, **more):
        return trip(1, T(2026, 1, 5, *start), T(2026, 1, 5, *end), **more)

    rows = [ride((10,), (10, 30)), ride((10, 30), (10, 40)), ride((10, 20), (13,)), ride((12,), (12, 1)), ride((12,), (12, 1)),
            ride((10, 25), (10, 25)), ride((10,), (13,), pu=None), ride((10,), (13,), do=7)]
    got = trips_alongside(frames(spark, rows, [])[0]).collect()
    assert sorted((str(r[1].time()), str(r[2].time()), r.others) for r in got) == [
        ("10:00:00", "10:30:00", 1), ("10:00:00", "13:00:00", 0), ("10:00:00", "13:00:00", 0), ("10:20:00", "13:00:00", 4),
        ("10:25:00", "10:25:00", 0), ("10:30:00", "10:40:00", 1), ("12:00:00", "12:01:00", 2), ("12:00:00", "12:01:00", 2)]
