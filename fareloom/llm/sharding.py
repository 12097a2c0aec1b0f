"""Shards that all carry the collection's mixture of sources.

Rows of each source are put in a seeded random order and ranked; a row's
fractional rank says how far through its source it lies.  Sorted by that, every
stretch of the whole table holds each source in proportion, so equal cuts give
shards with the mixture of the whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.llm.ordering import with_positions
from fareloom.llm.storage import small_side, stored
from fareloom.sources.tables import read_table


def interleaved_shards(docs: DataFrame, n_shards: int, id_col: str = "doc_id", source_col: str = "source",
                       seed: int = 11) -> DataFrame:
    """``(id, shard, slot)`` for every row: shard sizes differ by one row at most, slots are gapless.

    Every shard holds each source in its share of all rows, to about one row.  A null
    source is a source of its own.  Rows with equal ids fall in any order among
    themselves; the assignment is otherwise fixed by ``seed``.  An empty table gives an empty result.
    """
    if n_shards < 1:
        raise ValueError("at least one shard is needed")
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       F.xxhash64(F.lit(seed), F.col(id_col)).alias("shuffle"))
    ranked = with_positions(rows, ["source", "shuffle", "id"], "rank")
    spans = stored(ranked.groupBy("source").agg(F.min("rank").alias("first"), F.count("*").alias("n")), "source-spans")
    total = spans.agg(F.sum("n")).first()[0] or 0
    placed = ranked.join(small_side(spans.withColumnRenamed("source", "of"), F.lit(64)),
                         F.col("source").eqNullSafe(F.col("of"))) \
        .select("id", "shuffle", ((F.col("rank") - F.col("first") + 0.5) / F.col("n")).alias("through"))
    place = with_positions(placed, ["through", "shuffle", "id"], "place")
    return place.selectExpr("id", f"cast(place * {n_shards} div {max(total, 1)} as int) shard", "place") \
        .selectExpr(f"id as `{id_col}`", "shard",
                    f"place - (cast(shard as long) * {total} + {n_shards - 1}) div {n_shards} as slot")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in eight shards of equal row counts, each with the mixture of all sources."""
    docs = read_table(spark, tables, "documents")
    sizes = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return sizes.join(interleaved_shards(docs, 8), "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
