"""Trip versions and corrections on small made-up deliveries, against SQL and a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from fareloom.functions.predicates import is_valid_trip
from fareloom.plans.corrections import OTHERS, correct_trips
from fareloom.plans.versions import (TRIP_VERSION_HISTORY_SQL, facts_as_of, read_versions, trip_version_history, write_versions)
from fareloom.schemas import TRIP_FIELDS
from fareloom.sources.landing import current_trips
from tests.helpers import T, UTC, frames, listing_row, trip
from tests.oracle import assert_same_rows


def day(n: int) -> dt.datetime:
    return T(2026, 2, n, tzinfo=UTC)


def ride(total, delivery):
    return trip(1, T(2026, 1, 5, 10), T(2026, 1, 5, 10, 20), total=total, delivery=delivery)


def test_versions_match_sql(spark, sf001, odd):
    for tables in (sf001, odd):
        assert assert_same_rows(trip_version_history(spark, tables), TRIP_VERSION_HISTORY_SQL, tables) > 0


def test_a_row_that_leaves_and_returns_has_two_periods(spark, tmp_dir):
    held = {1: [7.0] * 3 + [float("nan")], 2: [7.0], 3: [], 4: [7.0] * 2 + [float("nan")], 5: [8.0]}
    rows = [ride(x, d) for d, totals in held.items() for x in totals]
    rows += [trip(1, T(2026, 1, 5, 10), T(2026, 1, 5, 9), total=7.0, delivery=3)]
    listing = [listing_row(d, "2026-01", day(d)) for d in (1, 2, 3, 4)] + [listing_row(5, "2026-01", day(5), seq=1)]
    trips, deliveries, _, _ = frames(spark, rows, listing)
    write_versions(trips, deliveries, tmp_dir + "/history")
    versions = read_versions(spark, tmp_dir + "/history")
    got = Counter((str(r.total_amount), r.valid_from.day, r.valid_to and r.valid_to.day) for r in versions.collect())
    assert got == Counter({("7.0", 1, 2): 2, ("7.0", 1, 3): 1, ("nan", 1, 2): 1, ("7.0", 4, None): 2, ("nan", 4, None): 1,
                           ("8.0", 5, None): 1})
    for n in range(1, 7):
        landed = deliveries.where(F.col("delivered_at") <= F.lit(day(n)))
        want = current_trips(trips, landed).where(is_valid_trip()).select(*TRIP_FIELDS)
        have = facts_as_of(versions, day(n)).select(*TRIP_FIELDS)
        assert have.exceptAll(want).isEmpty() and want.exceptAll(have).isEmpty()

    more = trips.unionByName(frames(spark, [ride(9.0, 6)], listing)[0])
    listing += [listing_row(6, "2026-01", day(9), seq=1)]
    write_versions(more, frames(spark, rows, listing)[1], tmp_dir + "/history", since=day(9))
    versions = read_versions(spark, tmp_dir + "/history")
    again = {(r.total_amount, r.valid_from.day, r.valid_to and r.valid_to.day) for r in versions.collect() if r.total_amount > 7}
    assert {(8.0, 5, 9), (9.0, 9, None)} <= again and versions.count() == 9


def brute_force(old: list[tuple], new: list[tuple]) -> Counter:
    """All pairs of a block, sorted, taken one after another."""
    def order(row):
        return [(x is not None, x) for x in row]

    at = [TRIP_FIELDS.index(c) for c in OTHERS]
    block = [TRIP_FIELDS.index(c) for c in TRIP_FIELDS if c not in OTHERS]
    same = Counter(old) & Counter(new)
    old, new = (sorted((Counter(x) - same).elements(), key=order) for x in (old, new))
    pairs = sorted((sum(a[k] != b[k] for k in at), order(a), order(b), i, j) for i, a in enumerate(old) for j, b in enumerate(new)
                   if all(a[k] == b[k] for k in block))
    out, used_old, used_new = Counter(), set(), set()
    for _, _, _, i, j in pairs:
        if i not in used_old and j not in used_new:
            used_old.add(i)
            used_new.add(j)
            columns = tuple(TRIP_FIELDS[k] for k in at if old[i][k] != new[j][k])
            out["corrected", old[i][8], columns, old[i][16], new[j][16]] += 1
    for side, used, change in ((old, used_old, "withdrawn"), (new, used_new, "added")):
        for i, row in enumerate(side):
            if i not in used:
                out[change, row[8], None, row[16] if side is old else None, row[16] if side is new else None] += 1
    return out


def test_corrections_equal_brute_force(spark):
    pick = random.Random(4)
    rows = [trip(pick.choice([1, 2, None]), T(2026, 1, 5, 10), T(2026, 1, 5, 11), passengers=pick.choice([1, 2]), total=pick.choice(
        [5.0, 6.0, None]), tip=pick.choice([0.0, 1.0]), do=pick.choice([1, 2, 2, None, 3 + i % 40]), delivery=pick.choice([1, 2, 3]))
        for i in range(500)]
    listing = [listing_row(d, "2026-01", day(d)) for d in (1, 2, 3)]
    trips, deliveries, _, _ = frames(spark, rows, listing)
    got = defaultdict(Counter)
    for r in correct_trips(trips, deliveries).collect():
        columns = None if r.changed_columns is None else tuple(r.changed_columns)
        got[r.delivery_id][r.change, r.DOLocationID, columns, r.old_total, r.new_total] += 1
        assert r.previous_id == r.delivery_id - 1
    held = {d: [r[:20] for r in rows if r[20] == d] for d in (1, 2, 3)}
    assert got == {d: brute_force(held[d - 1], held[d]) for d in (2, 3)}
    assert correct_trips(trips, deliveries.where("delivery_id = 1")).isEmpty()


def test_equal_values_cancel_out(spark):
    rows = [ride(float("nan"), 1), ride(-0.0, 1), ride(float("nan"), 2), ride(0.0, 2)]
    trips, deliveries, _, _ = frames(spark, rows, [listing_row(d, "2026-01", day(d)) for d in (1, 2)])
    assert correct_trips(trips, deliveries).isEmpty()
