"""Which trips a redelivered file corrected, withdrew or added.

Rows that both deliveries hold cancel out.  Of the rest, an old and a new row between the same zones with the
same pickup time may be one trip before and after a correction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.operators.batches import codes, group_starts, whole_groups
from fareloom.operators.enrich import bounded_broadcast
from fareloom.plans.landing import previous_deliveries
from fareloom.schemas import PICKUP, TRIP_FIELDS
from fareloom.sources.tables import read_tables

SAME = [PICKUP, "PULocationID", "DOLocationID"]
OTHERS = [c for c in TRIP_FIELDS if c not in SAME]
BLOCK = ["delivery_id", *SAME]


def matched(values: np.ndarray, surplus: np.ndarray, n_old: int) -> Iterator[tuple[int, int, int]]:
    """``(old, new, copies)`` pairs of one block, most alike first; rows ``0`` to ``n_old`` are old, all in sort order.

    Compares one old row with all new ones at a time, so memory grows with the rows of a block, not with its pairs.
    """
    left = np.abs(surplus)
    differing = range(1, values.shape[1] + 1)
    for wanted in differing:
        for old in np.flatnonzero(left[:n_old]):
            new = n_old + np.flatnonzero(left[n_old:])
            for at in new[(values[new] != values[old]).sum(1) == wanted]:
                copies = min(left[old], left[at])
                if copies:
                    left[[old, at]] -= copies
                    yield int(old), int(at), int(copies)
        if not left[:n_old].any() or not left[n_old:].any():
            return


def pair_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: one row per pair or unpaired row; old rows have a negative ``surplus`` and come first."""
    for table in whole_groups(batches, BLOCK):
        surplus = table["surplus"].to_numpy()
        values = np.stack([codes(table[c]) for c in OTHERS], 1)
        starts = np.append(group_starts(table, BLOCK), len(table))
        olds = np.add.reduceat(surplus < 0, starts[:-1], dtype=np.int64)
        sizes = np.diff(starts)
        alone = starts[:-1][(olds == 1) & (sizes == 2)]
        pairs = [np.stack([alone, alone + 1, np.minimum(-surplus[alone], surplus[alone + 1])], 1)]
        for i in np.flatnonzero((olds > 0) & (olds < sizes) & (sizes > 2)):
            low, high = starts[i], starts[i + 1]
            found = np.array(list(matched(values[low:high], surplus[low:high], int(olds[i]))), np.int64)
            pairs.append(found + [low, low, 0])
        old, new, copies = np.concatenate(pairs).T
        left = np.abs(surplus)
        np.subtract.at(left, old, copies)
        np.subtract.at(left, new, copies)
        rest = np.flatnonzero(left)
        names = np.array(OTHERS, object)
        changed = [names[x].tolist() for x in values[old] != values[new]] + [None] * len(rest)
        gone = surplus[rest] < 0
        total, nothing = table["total_amount"].combine_chunks(), np.zeros(len(rest), bool)
        rows = table.select(BLOCK).take(pa.array(np.append(new, rest)))
        change = ["corrected"] * len(old) + np.where(gone, "withdrawn", "added").tolist()
        before = pa.array(np.append(old, rest), mask=np.append(np.zeros(len(old), bool), ~gone))
        after = pa.array(np.append(new, rest), mask=np.append(np.zeros(len(new), bool), gone | nothing))
        for name, column in (("change", pa.array(change, pa.string())), ("changed_columns", pa.array(changed, pa.list_(pa.string()))),
                             ("old_total", total.take(before)), ("new_total", total.take(after)),
                             ("copies", pa.array(np.append(copies, left[rest])))):
            rows = rows.append_column(name, column)
        yield from rows.combine_chunks().to_batches()


def correct_trips(trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per corrected, withdrawn or added trip of every delivery that replaced another.

    Pairs form one by one, those with the fewest differing columns first; among equals the old row and then the new
    row that sorts first wins.  Deliveries are compared as multisets by one aggregate, in which copies cancel out.
    """
    previous = previous_deliveries(deliveries)
    roles = previous.select("delivery_id", F.col("delivery_id").alias("target"), F.lit(1).alias("sign")).unionByName(
        previous.select(F.col("previous_id").alias("delivery_id"), F.col("delivery_id").alias("target"), F.lit(-1).alias("sign")))
    surplus = trips.join(bounded_broadcast(roles), "delivery_id").groupBy(F.col("target").alias("delivery_id"), *TRIP_FIELDS) \
        .agg(F.sum("sign").alias("surplus")).where("surplus <> 0")
    types = dict(surplus.dtypes)
    found = surplus.repartition(*BLOCK).sortWithinPartitions(*BLOCK, F.col("surplus") > 0, *TRIP_FIELDS).mapInArrow(
        pair_blocks, ", ".join(f"{c} {types[c]}" for c in BLOCK) + ", change string, changed_columns array<string>, "
        "old_total double, new_total double, copies long")
    return found.withColumn("copy", F.explode(F.expr("sequence(1, copies)"))) \
        .join(bounded_broadcast(previous), "delivery_id") \
        .select("delivery_id", "previous_id", "change", *SAME, "changed_columns", "old_total", "new_total")


def trip_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each redelivered file corrected, withdrew and added, trip by trip."""
    t = read_tables(spark, tables_dir)
    return correct_trips(t.trips, t.deliveries)
