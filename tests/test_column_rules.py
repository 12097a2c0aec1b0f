"""Column rules against a plain count of every rule with pandas."""

from __future__ import annotations

from itertools import combinations

import pytest

from fareloom.plans import column_rules
from fareloom.plans.column_rules import COLUMNS, monthly_errors, search
from fareloom.plans.common import current_inputs
from fareloom.plans.drift import CODES
from tests.helpers import T, frames, trip


def plain_error(rows, by, column):
    counts = rows.groupby([*by, column] if by else [column], sort=False).size()
    most = counts.groupby(level=list(range(len(by))), sort=False).max() if by else counts.agg(["max"])
    left = len(rows) - len(most)
    return (len(rows) - most.sum()) / left if left else None


def plain_rules(trips):
    """Month and total error of each listed rule; nulls become a text of their own first."""
    rows = trips.selectExpr("partition_date", *[
        f"coalesce(string(`{c}`{'' if c in CODES else ' + 0D'}), '-') as `{c}`" for c in COLUMNS]).toPandas()
    codes = [c for c in COLUMNS if c in CODES]
    errors = {(by, c): plain_error(rows, by, c) for n in range(3) for by in combinations(codes, n)
              for c in COLUMNS if c not in by}

    def listed(by, column):
        e = errors[by, column]
        before = [errors[tuple(x for x in by if x != out), column] for out in by]
        return e is not None and e <= 0.05 and all(b is not None and e < b / 2 for b in before)

    return {(",".join(by), column, month): (plain_error(part, by, column), errors[by, column])
            for by, column in filter(lambda rule: listed(*rule), errors) for month, part in rows.groupby("partition_date")}


def check(trips):
    wanted = plain_rules(trips)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in monthly_errors(trips, search(trips)).collect()}
    assert found.keys() == wanted.keys()
    for key, errors in wanted.items():
        assert found[key] == tuple(e if e is None else pytest.approx(e, abs=1e-12) for e in errors), key
    return wanted


def test_rules_match_a_plain_search(spark, sf0001):
    assert check(current_inputs(spark, sf0001)[0])


def test_constant_columns_nulls_and_zeros(spark):
    """Columns that never change need no determining column; -0.0 is 0.0, and a null is a value."""
    day = T(2026, 1, 5, 10)
    rows = [trip(i % 3, day, day, passengers=None if i % 5 == 0 else i % 5, pu=i % 7, do=i // 7,
                 tip=0.0 if i % 2 else -0.0, fare=float("nan") if i % 3 == 1 else float(i % 3), total=float(i % 7 * 3 + i % 3))
            for i in range(60)]
    trips = frames(spark, rows, [])[0].selectExpr("*", "date'2026-01-01' as partition_date")
    names = {key[:2] for key in check(trips)}
    assert {("", "tip_amount"), ("VendorID", "fare_amount"), ("VendorID,PULocationID", "total_amount")} <= names
    assert monthly_errors(trips.limit(0), search(trips.limit(0))).count() == 0


def test_few_rules_are_counted_over_all_trips_together(spark, monkeypatch):
    """Parts of the trips prove most rules hopeless, so their groups never leave the tasks."""
    day = T(2026, 1, 5, 10)
    rows = [trip(i % 3, day, day, pu=i % 5, do=i % 4, total=float(i * i % 101), fare=float(i * 7 % 97)) for i in range(2000)]
    trips = frames(spark, rows, [])[0].selectExpr("*", "date'2026-01-01' as partition_date")
    counted = []
    measured = column_rules.measured
    monkeypatch.setattr(column_rules, "measured", lambda trips, rules, sizes: counted.append(rules) or measured(trips, rules, sizes))
    check(trips)
    assert not [r for r in sum(counted[1:], []) if r.column in ("total_amount", "fare_amount")]
