"""Gapless positions over a whole table without passing it through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareloom.llm.storage import stored

LOCAL = 2**33 - 1


def with_positions(df: DataFrame, order: list[str | Column], name: str = "position") -> DataFrame:
    """``df`` plus a 0-based position in ``order``, which should tell all rows apart.

    Rows are range-partitioned and sorted, numbered inside each partition, and moved up
    by the row counts of the partitions before; only those counts, one per partition,
    are summed in one place.
    """
    numbered = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                      .withColumn("_at", F.monotonically_increasing_id()), "ordered-rows")
    part = F.shiftright("_at", 33)
    before = numbered.groupBy(part.alias("_part")).agg(F.count("*").alias("_n")).select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    return numbered.join(F.broadcast(before), part == F.col("_part")) \
        .withColumn(name, F.col("_before") + F.col("_at").bitwiseAND(F.lit(LOCAL))).drop("_at", "_part", "_before")
