"""Packing documents into windows without padding, by minimum bin slack.

Texts longer than a window fill whole windows of their own; what remains of each text is shorter
than a window.  Only the number of remainders of each length matters for the plan.  For
the longest one left, a bitset of reachable sums finds the set of others that fills its
window best, and walking back through the sums gives how many of each length are in it.  The
same set is used as often as its lengths allow, so a plan has about as many entries as there are lengths.

Lengths whose best set leaves a window short are laid end to end instead and cut where a window is full.  The last
of these windows is cut into powers of two, a length that needs no padding either.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareloom.llm.storage import small_side, stored
from fareloom.llm.text import slices
from fareloom.llm.tokens import SLICE_BYTES, encoder, tokenizer_file, with_end
from fareloom.sources.tables import read_table


class Plan(NamedTuple):
    """Where remainders go.

    ``places`` has rows ``(length, low, high, at, each, stride)``: of the remainders of a length, number ``low`` to
    ``high`` lie from token ``at`` on, ``each`` to a window, and the next window is ``stride`` tokens further.  ``cuts`` are
    the places in the last window where one sequence ends and the next begins; ``end`` is the first free place.
    """

    places: list[tuple[int, int, int, int, int, int]]
    cuts: list[int]
    end: int


def fullest_set(left: Counter, room: int) -> Counter:
    """The pieces of ``left`` whose lengths add up closest to ``room`` without passing it."""
    reachable, steps = 1, []
    within = (1 << room + 1) - 1
    for length in sorted((x for x in left if left[x] and x <= room), reverse=True):
        count, some = min(left[length], room // length), 1
        while count:
            some = min(some, count)
            steps.append((length, some, reachable))
            reachable |= reachable << length * some & within
            count, some = count - some, 2 * some
        if reachable >> room:
            break
    total, chosen = reachable.bit_length() - 1, Counter()
    for length, some, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += some
            total -= length * some
    return chosen


def packing_plan(counts: dict[int, int], capacity: int) -> Plan:
    """Places of all remainders, ``counts[length]`` of each length under ``capacity``."""
    left, taken = Counter(counts), Counter()
    places, loose, at = [], [], 0
    for longest in sorted(left, reverse=True):
        while left[longest]:
            chosen = fullest_set(left - Counter([longest]), capacity - longest) + Counter([longest])
            if sum(x * n for x, n in chosen.items()) < capacity:
                loose.append((longest, left[longest]))
                left[longest] = 0
                break
            times, offset = min(left[x] // n for x, n in chosen.items()), 0
            for length, each in chosen.items():
                places.append((length, taken[length], taken[length] + times * each, at + offset, each, capacity))
                taken[length] += times * each
                left[length] -= times * each
                offset += length * each
            at += times * capacity
    for length, n in loose:
        places.append((length, taken[length], taken[length] + n, at, n, 0))
        at += length * n
    rest, cuts = at % capacity, []
    for bit in reversed(range(rest.bit_length())):
        if rest >> bit & 1:
            cuts.append((cuts[-1] if cuts else at - rest) + (1 << bit))
    return Plan(places, cuts, -(-at // capacity) * capacity)


def numbered_texts(path: str, end_id: int, capacity: int):
    """Task function: each text's ids, with the task's windows and equally long remainders before it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen, windows = TaskContext.get().partitionId(), np.zeros(capacity, np.int64), 0
        for batch in batches:
            for low, high in slices(batch["text"], SLICE_BYTES):
                tokens = with_end(encoder(path).encode(batch["text"][low:high]), end_id)
                sizes = np.diff(tokens.bounds)
                whole, rest = np.divmod(sizes, capacity)
                order = np.argsort(rest, kind="stable")
                rank = np.empty(len(rest), np.int64)
                rank[order] = seen[rest[order]] + np.arange(len(rest)) - np.searchsorted(rest[order], rest[order])
                before = windows + np.cumsum(whole) - whole
                seen += np.bincount(rest, minlength=capacity)
                windows += int(whole.sum())
                ids = pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [
                    None, pa.py_buffer((tokens.bounds * 4).astype(np.int32)), pa.py_buffer(tokens.ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([
                    batch["id"][low:high], ids, pa.array(sizes), pa.array(whole), pa.array(rest), pa.array(before), pa.array(rank),
                    pa.array(np.full(len(sizes), task, np.int32))],
                    ["id", "ids", "doc_tokens", "whole", "rest", "window", "rank", "task"])
    return run


def pack_without_padding(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Token pieces of all texts in sequences of exactly ``capacity`` tokens, and a few shorter ones of powers of two.

    Returns one row per piece: the id, ``start`` (tokens of its text before it), ``length``, ``ids`` (little-endian unsigned
    32-bit), ``doc_tokens`` (of its text), ``sequence_id`` and ``offset``.  Every text ends with ``end_id``, so a null or
    empty one is one token.  Apart from texts longer than a sequence, only those for whose length no exact filling
    is left may be cut.  Repeated rows are packed as often as they occur.  An empty table gives an empty result.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        numbered_texts(tokenizer, end_id, capacity), f"id {kind}, ids binary, doc_tokens long, whole long, rest long, "
        "window long, rank long, task int"), "numbered-texts")
    counts = stored(texts.groupBy("rest", "task").agg(F.count("*").alias("n"), F.sum("whole").alias("whole")), "rest-counts")
    histogram = {r["rest"]: r["n"] for r in counts.where("rest > 0").groupBy("rest").agg(F.sum("n").alias("n")).collect()}
    plan = packing_plan(histogram, capacity)
    places = docs.sparkSession.createDataFrame(plan.places, "rest long, low long, high long, at long, each long, stride long")

    tasks = counts.groupBy("task").agg(F.sum("whole").alias("whole")).select(
        "task", (F.sum("whole").over(Window.orderBy("task")) - F.col("whole")).alias("windows_before"))
    earlier = counts.select("rest", "task", (F.sum("n").over(Window.partitionBy("rest").orderBy("task")) - F.col("n"))
                            .alias("earlier"))
    whole = texts.where("whole > 0").join(F.broadcast(tasks), "task") \
        .select("id", "ids", "doc_tokens", F.col("window").alias("first"), "windows_before", F.posexplode(
            F.sequence(F.lit(0), F.col("whole") - 1)).alias("number", "_")) \
        .select("id", (F.col("number") * capacity).cast("long").alias("start"), F.lit(capacity).cast("long").alias("length"), "ids",
                "doc_tokens", (plan.end + (F.col("windows_before") + F.col("first") + F.col("number")) * capacity).alias("at"))

    number = F.col("rank") - F.col("low")
    own = F.col("at") + F.floor(number / F.col("each")) * F.col("stride") + number % F.col("each") * F.col("rest")
    cuts = F.array(*map(F.lit, plan.cuts)).cast("array<long>")
    window_ends = F.array((F.floor(F.col("own") / capacity) + 1) * capacity)
    inside = F.filter(F.concat(window_ends, cuts), lambda c: (c > F.col("own")) & (c < F.col("own") + F.col("rest")))
    points = F.array_sort(F.array_distinct(F.concat(F.array("own"), inside)))
    rests = texts.where("rest > 0").join(small_side(stored(earlier, "earlier-counts"), F.lit(32)), ["rest", "task"]) \
        .withColumn("rank", F.col("rank") + F.col("earlier")).join(F.broadcast(places), "rest") \
        .where("rank >= low and rank < high").withColumn("own", own).withColumn("points", points) \
        .select("*", F.posexplode("points").alias("part", "from")) \
        .withColumn("to", F.coalesce(F.try_element_at("points", F.col("part") + 2), F.col("own") + F.col("rest"))) \
        .select("id", (F.col("doc_tokens") - F.col("rest") + F.col("from") - F.col("own")).alias("start"),
                (F.col("to") - F.col("from")).alias("length"), "ids", "doc_tokens", F.col("from").alias("at"))

    full = F.floor(F.col("at") / capacity) * capacity
    sequence = F.greatest(full, F.array_max(F.filter(cuts, lambda c: c <= F.col("at")))) if plan.cuts else full
    sequence = F.when(F.col("at") < plan.end, sequence).otherwise(full)
    piece = F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int"))
    return whole.unionByName(rests).select(F.col("id").alias(id_col), "start", "length", piece.alias("ids"), "doc_tokens",
                                           sequence.alias("sequence_id"), (F.col("at") - sequence).alias("offset"))


def fully_packed_documents(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document in training sequences of 1,024 tokens without padding, with a checksum of each piece's ids."""
    packed = pack_without_padding(read_table(spark, tables, "documents"),
                                  tokenizer_file("byte_bpe_50k.json", tokenizer_dir), end_id=0, capacity=1024)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
