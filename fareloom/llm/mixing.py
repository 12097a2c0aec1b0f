"""Mixing sources to target weights by capped water-filling.

Each source gets its weight's share of the wanted words, but at most ``max_epochs``
times its own; what it cannot take is shared among the rest by weight until nothing
exceeds its cap.  A source is then repeated whole as often as it fits, and a seeded
part of its documents once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareloom.llm.storage import small_side, stored
from fareloom.llm.text import WORD_PATTERN
from fareloom.sources.tables import read_table

ROWS_PER_BUCKET = 4096


def fill_to_caps(sources: DataFrame, max_epochs: float) -> DataFrame:
    """``sources`` (source, weight, source_size) plus each source's ``target``.

    In order of cap per weight, the water level if all sources before are capped
    rises until the first one that is not, and falls after; its maximum is the level
    at which all fits.  One row per source passes through one task.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    before = Window.orderBy(cap / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(F.lit(0))
    spent, used = (F.coalesce(F.sum(x).over(before), F.lit(0.0)) for x in (cap, F.col("weight")))
    level = (F.sum(F.col("source_size").cast("double")).over(every) - spent) / (F.sum("weight").over(every) - used)
    return sources.withColumn("level", level).withColumn("level", F.max("level").over(every)) \
        .withColumn("target", F.least(cap, F.col("level") * F.col("weight"))).drop("level")


def mixture(docs: DataFrame, weights: DataFrame, max_epochs: float = 3, id_col: str = "doc_id",
            source_col: str = "source", text_col: str = "text", seed: int = 5) -> DataFrame:
    """How often each document enters the mixture.

    ``weights`` has ``source`` and a positive ``weight``, one row for each source that
    occurs, null included.  Returns one row per document: id, ``size`` (words; 0 for a
    null or empty text), ``source_size``, ``target`` (words wanted of its source) and
    ``copies``.  The words taken of a source miss its target by half a document at most, if
    ids are unique.  The same seed gives the same result.  A source without words has the target 0.
    """
    sized = stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("order")), "sized-documents")
    buckets = sized.count() // ROWS_PER_BUCKET + 1
    sized = sized.withColumn("bucket", F.pmod("order", F.lit(buckets)))
    totals = sized.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    sources = totals.groupBy("source").agg(F.sum("words").alias("source_size")) \
        .join(weights.select(F.col("source").alias("of"), F.col("weight").cast("double").alias("weight")),
              F.col("source").eqNullSafe(F.col("of"))).drop("of")
    plan = stored(fill_to_caps(sources, max_epochs)
                  .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                              .otherwise(F.lit(0.0)))
                  .withColumn("whole", F.floor("rate"))
                  .withColumn("part", (F.col("rate") - F.col("whole")) * F.col("source_size"))
                  .withColumnRenamed("source", "of"), "source-targets")
    plan = small_side(plan, F.lit(96))
    filled = stored(totals.withColumn("before", F.sum("words").over(
        Window.partitionBy("source").orderBy("bucket")) - F.col("words"))
        .select(F.col("source").alias("in"), F.col("bucket").alias("b"), "before", "words"), "bucket-sums")
    rows = sized.join(plan, F.col("source").eqNullSafe(F.col("of"))) \
        .join(small_side(filled, F.lit(64)), F.col("source").eqNullSafe(F.col("in")) & (F.col("bucket") == F.col("b")))
    inside = F.col("before") + F.col("words") <= F.col("part")
    edge = ~inside & (F.col("before") < F.col("part"))
    within = F.sum("size").over(Window.partitionBy("source", "bucket").orderBy("order", "id")
                                .rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    columns = [F.col("id").alias(id_col), "size", "source_size", "target"]
    return rows.where(~edge).select(*columns, (F.col("whole") + inside.cast("int")).cast("int").alias("copies")) \
        .unionByName(rows.where(edge).withColumn("more", F.col("before") + within <= F.col("part"))
                     .select(*columns, (F.col("whole") + F.col("more").cast("int")).cast("int").alias("copies")))


def alternating_weights(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), source_col: str = "source") -> DataFrame:
    """Weights dealt in turn to the sources in code-point order, null last."""
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    return docs.select(F.col(source_col).alias("source")).distinct() \
        .select("source", F.array(*map(F.lit, weights))[turn].alias("weight"))


def document_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Words each document contributes to a mixture of all sources weighing 5, 2 and 1 in turn."""
    docs = read_table(spark, tables, "documents")
    return mixture(docs, alternating_weights(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
