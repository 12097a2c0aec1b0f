"""Lookup joins with a size-checked broadcast.

The vendor and payment lookups are tiny, but nothing declares them so: a
lookup is broadcast only after counting that it holds at most ``max_rows``
rows.  Beyond that the join is left to Spark, which shuffles both sides (or
lets AQE pick a broadcast from run-time sizes).  Lookup keys are not unique
by declaration, so a repeated key repeats the trip: plain left-join semantics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int | None = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the answer is no.  It is a job of its own; None leaves the choice to Spark, which goes by the size of the files.
    """
    if max_rows is None:
        return df
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def materialize(df: DataFrame) -> DataFrame:
    """Compute a derived, small DataFrame once and cut its lineage (reliable checkpoint).

    Used before size-checking a side that is itself an aggregate over a large
    input, so the count and the join read the stored result instead of
    recomputing the aggregate twice.
    """
    from fareloom.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def enrich(df: DataFrame, lookup: DataFrame, left_key: str, right_key: str,
           labels: list[str], max_rows: int | None = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Left-join ``lookup``'s ``labels`` onto ``df`` by ``left_key = right_key``.

    A NULL or unmatched key keeps the row with NULL labels; a key repeated in
    the lookup repeats the row.
    """
    side = lookup.select(F.col(right_key).alias("__key"), *labels)
    joined = df.join(bounded_broadcast(side, max_rows), F.col(left_key) == F.col("__key"), "left")
    return joined.drop("__key")


def enrich_trips(trips: DataFrame, vendors: DataFrame, payments: DataFrame,
                 vendor_key: str = "VendorID", payment_key: str = "payment_type",
                 max_rows: int | None = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Attach ``vendor_name`` and ``payment_type_desc`` to every trip, labels unfilled."""
    with_vendor = enrich(trips, vendors, vendor_key, "vendor_id", ["vendor_name"], max_rows)
    payment_side = payments.select(
        F.col("payment_type").alias("__pay"), "payment_type_desc")
    joined = with_vendor.join(
        bounded_broadcast(payment_side, max_rows), F.col(payment_key) == F.col("__pay"), "left")
    return joined.drop("__pay")
