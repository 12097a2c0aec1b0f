"""Trip predicates and numeric guards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareloom.schemas import DROPOFF, PICKUP


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_trip(start: str | Column = PICKUP, end: str | Column = DROPOFF) -> Column:
    """Both times present and the trip does not end before it starts.

    Zero-length trips, repeats and negative amounts are all kept: only the
    time interval is validated.  Never NULL, so it can be counted directly.
    """
    s, e = _col(start), _col(end)
    return s.isNotNull() & e.isNotNull() & (e >= s)


def is_finite(c: str | Column) -> Column:
    """Non-null, not NaN and not infinite."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def finite_or_null(c: str | Column) -> Column:
    """The value if finite, else NULL, so aggregates skip NaN and infinities."""
    x = _col(c)
    return F.when(is_finite(x), x)


def nan_to_zero(c: str | Column) -> Column:
    """NULL and NaN become 0.0; used where a missing measure reads as zero."""
    x = _col(c)
    return F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(x)


def duration_minutes(start: str | Column = PICKUP, end: str | Column = DROPOFF) -> Column:
    """Trip duration in minutes as a double, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(60_000_000.0)
