"""The landing listing: which delivery of each file is in force.

Every delivered object has one listing row.  A file name may be delivered
again; the latest delivery (greatest ``delivered_at``, then greatest
``delivery_id``) supersedes the earlier ones.  The listing has one row per
object, so it stays small next to the trip rows: it is resolved with one
partial/final hash aggregate (no sort) and joined to the trips as the build
side of a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.functions.months import file_month
from fareloom.operators.enrich import bounded_broadcast

LISTING_COLUMNS = ["delivery_id", "file_name", "object_key", "delivered_at",
                   "size_bytes", "codec", "etag"]


def current_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per file name: its delivery in force, unchanged, plus ``deliveries``.

    ``deliveries`` counts how many listing rows the file name has.  File names
    compare exactly, case and spaces included.
    """
    others = [c for c in LISTING_COLUMNS if c not in ("file_name", "delivered_at", "delivery_id")]
    latest = F.max(F.struct("delivered_at", "delivery_id", *others)).alias("latest")
    resolved = deliveries.groupBy("file_name").agg(latest, F.count(F.lit(1)).alias("deliveries"))
    return resolved.select(
        F.col("latest.delivery_id").alias("delivery_id"),
        "file_name",
        *[F.col(f"latest.{c}").alias(c) for c in ["object_key", "delivered_at", *others[1:]]],
        "deliveries",
    ).select(*LISTING_COLUMNS, "deliveries")


def latest_delivery_ids(deliveries: DataFrame) -> DataFrame:
    """``delivery_id`` and ``file_name`` of each file name's delivery in force.

    Reads only the three columns the choice needs, so the listing scan is
    pruned to them.
    """
    latest = F.max(F.struct("delivered_at", "delivery_id")).alias("latest")
    return deliveries.groupBy("file_name").agg(latest).select(
        F.col("latest.delivery_id").alias("delivery_id"), "file_name")


def delivery_lineage(deliveries: DataFrame, current_only: bool = True) -> DataFrame:
    """``delivery_id`` with its ``source_file`` name and file month ``partition_date``."""
    base = latest_delivery_ids(deliveries) if current_only else deliveries
    return base.select(
        "delivery_id",
        F.col("file_name").alias("source_file"),
        file_month("file_name").alias("partition_date"),
    )


def current_trips(trips: DataFrame, deliveries: DataFrame, lineage: bool = True,
                  month=None, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Trip rows of the deliveries in force, with ``source_file`` and ``partition_date``.

    Rows of superseded deliveries drop out; repeats within a delivery stay.
    With ``month`` only that file month's deliveries are kept; the range of
    their ids is pushed into the trip scan, which skips other months' row groups.
    The resolved listing is broadcast only if its row count is under
    ``max_broadcast_rows``; otherwise the join shuffles on ``delivery_id``.
    """
    keys = delivery_lineage(deliveries)
    if month is not None:
        from fareloom.functions.months import normalise_month

        keys = keys.where(F.col("partition_date") == F.lit(normalise_month(month)))
        first, last = keys.agg(F.min("delivery_id"), F.max("delivery_id")).first()
        trips = trips.where(F.col("delivery_id").between(F.lit(first), F.lit(last)))
    keys = bounded_broadcast(keys, max_broadcast_rows)
    joined = trips.join(keys, "delivery_id", "inner")
    cols = [c for c in trips.columns] + (["source_file", "partition_date"] if lineage else [])
    return joined.select(*cols)
