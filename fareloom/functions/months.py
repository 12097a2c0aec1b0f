"""Month arithmetic as column expressions.

A load is addressed by its *file month*: the ``YYYY-MM`` in the delivered file
name.  Every month argument, whatever day it names, is normalised to the first
day of its month, so ``2026-01-15`` and ``2026-01`` address the same load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareloom.schemas import PICKUP

FILE_MONTH_PATTERN = r"tripdata_(\d{4})-(\d{2})"
"""File names carry their month as ``tripdata_YYYY-MM``."""


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalise_month(value: str | dt.date | dt.datetime) -> dt.date:
    """First day of the month named by ``value`` ('YYYY-MM', 'YYYY-MM-DD' or a date)."""
    if isinstance(value, dt.datetime):
        return dt.date(value.year, value.month, 1)
    if isinstance(value, dt.date):
        return dt.date(value.year, value.month, 1)
    text = str(value).strip()
    parts = text.split("-")
    if len(parts) < 2:
        raise ValueError(f"not a month: {value!r}")
    return dt.date(int(parts[0]), int(parts[1][:2]), 1)


def months_between_inclusive(first, last) -> list[dt.date]:
    """Every month start from ``first`` to ``last``, both included."""
    a, b = normalise_month(first), normalise_month(last)
    out = []
    while a <= b:
        out.append(a)
        a = dt.date(a.year + (a.month == 12), a.month % 12 + 1, 1)
    return out


def file_month(file_name: str | Column = "file_name") -> Column:
    """First day of the file month in a delivered file name; NULL if it has none."""
    name = _col(file_name)
    year = F.regexp_extract(name, FILE_MONTH_PATTERN, 1).try_cast("int")
    month = F.regexp_extract(name, FILE_MONTH_PATTERN, 2).try_cast("int")
    ok = year.isNotNull() & month.between(1, 12)
    return F.when(ok, F.make_date(year, month, F.lit(1)))


def month_start(d: str | Column) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(_col(d)), "MM")


def month_end(d: str | Column) -> Column:
    """First day of the following month: the exclusive end of the month's range."""
    return F.add_months(month_start(d), 1)


def month_bounds(d: str | Column) -> tuple[Column, Column]:
    """Half-open ``[start, end)`` date range of the month containing ``d``."""
    return month_start(d), month_end(d)


def month_keys(d: str | Column) -> dict[str, Column]:
    """Name forms of a month used in file names, partition names and mart partitions."""
    start = month_start(d)
    text = F.date_format(start, "yyyy-MM")
    return {
        "partition_date": start,
        "month_text": text,
        "month_file": F.concat(F.lit("tripdata_"), text),
        "partition_name": F.concat(F.lit("p"), F.date_format(start, "yyyy_MM")),
        "month_number": (F.year(start) * 100 + F.month(start)).cast("int"),
    }


def pickup_date(ts: str | Column = PICKUP) -> Column:
    """Calendar date of a wall-clock pickup time."""
    return F.to_date(_col(ts))


def pickup_month(ts: str | Column = PICKUP) -> Column:
    """First day of the pickup's calendar month."""
    return F.trunc(F.to_date(_col(ts)), "MM")


def pickup_hour(ts: str | Column = PICKUP) -> Column:
    """Wall-clock pickup time truncated to the hour, kept as ``timestamp_ntz``.

    ``date_trunc`` would return a zoned timestamp; building the value from its
    parts keeps the result independent of the session time zone.
    """
    c = _col(ts)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)
    )
