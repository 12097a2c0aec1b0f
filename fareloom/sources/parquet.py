"""Parquet scans and writers: month scans, declared scans, recompression and single-file export."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareloom.functions.months import normalise_month
from fareloom.schemas import DELIVERED_TRIP_SCHEMA, TRIP_SCHEMA
from fareloom.sources import fs
from fareloom.sources.landing import current_trips


def read_month(trips: DataFrame, deliveries: DataFrame, month) -> DataFrame:
    """Current rows of every file of one file month, columns exactly as stored.

    Repeats, NULLs, NaN and invalid times all pass; a month without files
    yields no rows.  The month filter applies to the listing before the join,
    so only that month's deliveries are broadcast.
    """
    m = normalise_month(month)
    cur = current_trips(trips, deliveries, month=m)
    return cur.select(*trips.columns)


def read_declared(spark: SparkSession, path: str, schema: T.StructType = TRIP_SCHEMA,
                  with_delivery: bool = False) -> DataFrame:
    """Read trip files through a fixed declaration instead of their footers.

    Names match case-insensitively, a narrower integer widens to the declared
    type and a missing column reads as NULL.  A ``double`` stored where
    ``bigint`` is declared cannot be read this way: read it with the inferred
    schema and cast (``conform_typed``).
    """
    if with_delivery and "delivery_id" not in schema.fieldNames():
        schema = T.StructType(schema.fields + [DELIVERED_TRIP_SCHEMA["delivery_id"]])
    return spark.read.schema(schema).parquet(path)


def read_landing_files(listing: DataFrame) -> DataFrame:
    """Read the objects a (resolved) landing listing names, tagging rows with ``delivery_id``.

    Each row's source object comes from Spark's ``_metadata.file_path`` and
    is matched to the listing's ``object_key``.  The listing is small (one
    row per object); only its paths reach the driver.
    """
    spark = listing.sparkSession
    pairs = [(r["object_key"], r["delivery_id"]) for r in
             listing.select("object_key", "delivery_id").distinct().collect()]
    if not pairs:
        return spark.createDataFrame([], DELIVERED_TRIP_SCHEMA)
    # Spark reports each row's file as a qualified URI; qualify the keys alike.
    tags = spark.createDataFrame([(fs.qualify(spark, k), d) for k, d in pairs],
                                 "__path string, delivery_id bigint")
    rows = spark.read.schema(TRIP_SCHEMA).parquet(*[k for k, _ in pairs]).withColumn(
        "__path", F.col("_metadata.file_path"))
    return rows.join(F.broadcast(tags), "__path").drop("__path")


def recompress(df: DataFrame, path: str, codec: str = "snappy") -> None:
    """Rewrite rows as Parquet with ``codec``, replacing earlier output at ``path``.

    The write runs with the input's own parallelism: one file per task.
    """
    df.write.mode("overwrite").option("compression", codec).parquet(path)


def export_file(df: DataFrame, path: str, codec: str = "snappy", before_publish=None) -> str:
    """Publish ``df`` as exactly one Parquet file at ``path``, swapping it in safely.

    The rows are written through a fresh temporary folder beside the target;
    the job fails if no part file appears.  The new file then replaces any
    existing one in a single overwriting rename, so the old file stays in
    place until the new one is complete, and the temporary folder (made by
    this call) is always removed.
    ``repartition(1)`` keeps the upstream scan parallel and funnels only the
    final rows into the one writer task.  ``before_publish``, if given, runs
    after the write and before the swap; raising there leaves the old file.
    Temporary names start with an underscore, so readers of the folder skip them.
    """
    spark = df.sparkSession
    tag = uuid.uuid4().hex[:12]
    parent, name = path.rstrip("/").rsplit("/", 1)
    tmp = f"{parent}/_incoming-{name}-{tag}"
    try:
        df.repartition(1).write.mode("overwrite").option("compression", codec).parquet(tmp)
        parts = [n for n in fs.list_names(spark, tmp) if n.startswith("part-") and n.endswith(".parquet")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file in {tmp}, found {len(parts)}")
        if before_publish is not None:
            before_publish()
        fs.replace(spark, f"{tmp}/{parts[0]}", path)
    finally:
        fs.delete(spark, tmp)
    return path


def footer_codecs(path: str) -> set[str]:
    """Compression codecs named in the footers of the Parquet files under a local path."""
    import glob
    import os

    import pyarrow.parquet as pq

    files = [path] if os.path.isfile(path) else glob.glob(os.path.join(path, "**", "*.parquet"),
                                                          recursive=True)
    out = set()
    for f in files:
        md = pq.ParquetFile(f).metadata
        for i in range(md.num_row_groups):
            rg = md.row_group(i)
            for j in range(rg.num_columns):
                out.add(rg.column(j).compression.upper())
    return out
