"""Column drift against a plain computation over the collected rows."""

from __future__ import annotations

import numpy as np
import pytest

from fareloom.plans.common import current_inputs
from fareloom.plans.drift import CODES, MEASURES, monthly_drift_report


def expected(before, after, column):
    if column in CODES:
        a, b = (x[column].astype(object).where(x[column].notna(), None).value_counts(normalize=True, dropna=False)
                for x in (before, after))
        return a.subtract(b, fill_value=0).abs().sum() / 2
    a, b = (np.sort(x[column].to_numpy()) for x in (before, after))
    if not len(a) or not len(b):
        return None
    points = np.concatenate([a, b])
    return np.abs(np.searchsorted(a, points, "right") / len(a) - np.searchsorted(b, points, "right") / len(b)).max()


def test_drift_matches_a_plain_computation(spark, sf0001):
    trips, _, _ = current_inputs(spark, sf0001)
    found = {(r["partition_date"], r["column_name"]): r for r in monthly_drift_report(spark, sf0001).collect()}
    codes = trips.select("partition_date", *CODES).toPandas()
    months = sorted(codes["partition_date"].unique())
    assert len(found) == (len(months) - 1) * len(CODES + MEASURES)
    for column in CODES + MEASURES:
        rows = codes if column in CODES else trips.select("partition_date", column).where(f"{column} is not null").toPandas()
        for before, after in zip(months, months[1:]):
            want = expected(*(rows[rows["partition_date"] == m] for m in (before, after)), column)
            got = found[after, column]
            assert got["previous_date"] == before
            assert got["drift"] == (None if want is None else pytest.approx(want, abs=1e-9)), (after, column)
