"""Intermediate tables of a job, written once to the shared work folder and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.session import fresh_work_dir

BROADCAST_BYTES = 32 * 1024 * 1024


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and return the table read back.

    Later steps read the files, so a lost executor never causes the work before
    them to run again, and steps that number rows see one fixed order.
    """
    path = fresh_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, row_bytes, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` if its rows' ``row_bytes`` add up to at most ``max_bytes``, else ``df``.

    ``df`` should be a stored table, since it is read once more for the sum.
    Beyond the bound the join shuffles both sides instead; the result is the same.
    """
    total = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if total <= max_bytes else df
