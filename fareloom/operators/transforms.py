"""Row-level transforms of trip files: casts, validity, renames, lineage, fills, clocks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions.months import normalise_month
from fareloom.functions.predicates import is_valid_trip
from fareloom.schemas import DROPOFF, PICKUP, RENAMES, TRIP_COLUMNS, UNKNOWN


def cast_timestamps(df: DataFrame, cols=(PICKUP, DROPOFF), zoned: bool = False) -> DataFrame:
    """Give the trip times a timestamp type; other columns pass through.

    By default the times stay wall-clock ``timestamp_ntz``, so results never
    depend on the session time zone.  ``zoned=True`` reads the same wall times
    as UTC instants (``timestamp``), the form some export targets want.
    """
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    out = {}
    for c in cols:
        ntz = F.col(c).cast("timestamp_ntz")
        # Microseconds since the epoch of the wall time, read as a UTC instant.
        out[c] = F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, ntz)) if zoned else ntz
    return df.withColumns(out)


def valid_trips(df: DataFrame, start: str = PICKUP, end: str = DROPOFF) -> DataFrame:
    """Rows with both times present and the dropoff at or after the pickup."""
    return df.where(is_valid_trip(start, end))


def invalid_trips(df: DataFrame, start: str = PICKUP, end: str = DROPOFF) -> DataFrame:
    """The complement of :func:`valid_trips`, with the ``reason`` each row fails."""
    s, e = F.col(start), F.col(end)
    reason = (F.when(s.isNull(), "no_pickup")
              .when(e.isNull(), "no_dropoff")
              .otherwise("ends_before_start"))
    return df.where(~is_valid_trip(start, end)).withColumn("reason", reason)


def conform(df: DataFrame, mapping: dict[str, str] | None = None, keep=()) -> DataFrame:
    """Select the 20 trip columns in file order under their warehouse names.

    Names match case-insensitively (Spark's default resolution); values and
    types are unchanged, and other columns are dropped except those in ``keep``.
    """
    mapping = RENAMES if mapping is None else mapping
    cols = [F.col(src).alias(mapping.get(src, src)) for src, _, _ in TRIP_COLUMNS]
    return df.select(*cols, *keep)


def typed_columns() -> list[Column]:
    """The 20 trip columns under their warehouse names, cast to their declared types."""
    return [F.col(src).cast(t).alias(dst) for src, dst, t in TRIP_COLUMNS]


def conform_typed(df: DataFrame, keep=()) -> DataFrame:
    """:func:`conform` with every column cast to its declared type.

    For files whose stored types drift from the declaration (a ``double``
    where ``bigint`` is declared), read with the inferred schema and cast here.
    """
    return df.select(*typed_columns(), *keep)


def with_lineage(df: DataFrame, file_name: str | Column | None = None, month=None) -> DataFrame:
    """Stamp rows with ``source_file`` and ``partition_date``.

    With a fixed ``file_name`` and ``month`` every row gets the same stamp;
    otherwise existing ``source_file``/``partition_date`` columns are kept.
    """
    out = {}
    if file_name is not None:
        out["source_file"] = F.lit(file_name) if isinstance(file_name, str) else file_name
    if month is not None:
        out["partition_date"] = F.lit(normalise_month(month))
    return df.withColumns(out) if out else df


def month_slice(df: DataFrame, month, column: str = "partition_date") -> DataFrame:
    """Rows of one file month; on a partitioned table this prunes to one folder."""
    return df.where(F.col(column) == F.lit(normalise_month(month)))


def fill_defaults(df: DataFrame, values: dict | None = None) -> DataFrame:
    """Fill NULL labels with 'Unknown' and NULL or NaN measures with 0, after grouping.

    Filling after the aggregate keeps trips whose label is NULL apart from a
    real 'Unknown' label, so a visible key can repeat.  NaN is replaced as
    well as NULL, so one NaN amount zeroes its group's sum.
    """
    values = values or {
        "vendor_name": UNKNOWN, "payment_type_desc": UNKNOWN,
        "total_revenue": 0.0, "avg_tip": 0.0, "total_passengers": 0,
    }
    out = {}
    for name, v in values.items():
        c = F.col(name)
        if isinstance(v, float):
            out[name] = F.when(c.isNull() | F.isnan(c), F.lit(v)).otherwise(c)
        else:
            out[name] = F.coalesce(c, F.lit(v))
    return df.withColumns(out)


def load_time(at: dt.datetime | None = None) -> dt.datetime:
    """One load instant per write (UTC), injectable for repeatable tests."""
    if at is None:
        return dt.datetime.now(dt.timezone.utc)
    return at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)


def with_load_time(df: DataFrame, name: str = "load_date", at: dt.datetime | None = None) -> DataFrame:
    """Stamp every row with the same load instant."""
    return df.withColumn(name, F.lit(load_time(at)).cast("timestamp"))
