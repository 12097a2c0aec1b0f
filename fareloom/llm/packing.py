"""Packing documents into training sequences of a fixed token length.

Only the number of pieces of each length matters for where pieces go, so the plan is
made on a histogram with one entry per possible length:

1. Dominance reduction.  For the longest piece left, a partner set that is at least as
   good as any other is fixed for good: one that fills the sequence exactly, or the
   largest pieces that fit when no more pieces could.
2. Best fit, longest first, for the rest.

Pieces of one length are interchangeable.  Each gets its place from its rank among them,
which is counted per task and moved up by the counts of the tasks before.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareloom.llm.storage import small_side, stored
from fareloom.llm.text import slices
from fareloom.llm.tokens import SLICE_BYTES, encoder, tokenizer_file, with_end
from fareloom.sources.tables import read_table

Pattern = tuple[int, tuple[tuple[int, int], ...]]
"""How many sequences, and the (piece length, pieces) that each of them holds."""


def dominating_partners(longest: int, left: Counter, capacity: int) -> tuple[int, ...] | None:
    """Pieces that can join ``longest`` with no loss whatever else the best packing does, if provable.

    ``left`` has the remaining pieces without ``longest``.
    """
    room = capacity - longest
    lengths = sorted(x for x in left if left[x] and x <= room)
    if not lengths:
        return ()
    smallest = [x for x in lengths[:3] for _ in range(min(left[x], 3))][:3]
    best = lengths[-1]
    if best == room or sum(smallest[:2]) > room or len(smallest) < 2:
        return (best,)
    if len(smallest) == 3 and sum(smallest) <= room:
        return None
    rest = left - Counter([best])
    second = max((x for x in lengths if rest[x] and x <= room - best), default=0)
    above = [x for x in lengths if x > second for _ in range(min(left[x], 2))][:2]
    if len(above) == 2 and sum(above) <= room:
        return None
    return (best, second) if second else (best,)


def reduce_by_dominance(left: Counter, capacity: int) -> list[Pattern]:
    """Fix provably good sequences, longest piece first, and take their pieces out of ``left``."""
    fixed = []
    for length in sorted(left, reverse=True):
        while left[length]:
            partners = dominating_partners(length, left - Counter([length]), capacity)
            if partners is None:
                break
            members = Counter((length, *partners))
            exact = sum(members.elements()) == capacity or not partners
            times = min(left[x] // n for x, n in members.items()) if exact else 1
            fixed.append((times, tuple(members.items())))
            for x, n in members.items():
                left[x] -= times * n
    return fixed


def best_fit(left: Counter, capacity: int) -> list[Pattern]:
    """Longest pieces first, each into the fullest sequence that still holds it; equal sequences move together."""
    open_by_room: dict[int, list[Pattern]] = {}
    rooms: list[int] = []

    def keep(room: int, times: int, members: tuple) -> None:
        if times:
            if room not in open_by_room:
                open_by_room[room] = []
                insort(rooms, room)
            open_by_room[room].append((times, members))

    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = capacity // length
                keep(capacity, -(-n // each), ())
                continue
            room = rooms[at]
            times, members = open_by_room[room].pop()
            if not open_by_room[room]:
                del open_by_room[room], rooms[at]
            each = min(room // length, n)
            used = min(times, n // each)
            keep(room - each * length, used, (*members, (length, each)))
            keep(room, times - used, members)
            n -= used * each
    return [pattern for same in open_by_room.values() for pattern in same]


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Rows ``(length, low, high, sequence, each, offset)``: where ranks ``low`` to ``high`` of a length go.

    Rank ``r`` goes to sequence ``sequence + (r - low) // each``, behind ``offset`` tokens and the
    ``(r - low) % each`` pieces of its length before it.
    """
    left = Counter(counts)
    patterns = reduce_by_dominance(left, capacity) + best_fit(+left, capacity)
    rows, sequence, taken = [], 0, Counter()
    for times, members in patterns:
        offset = 0
        for length, each in members:
            rows.append((length, taken[length], taken[length] + times * each, sequence, each, offset))
            taken[length] += times * each
            offset += length * each
        sequence += times
    return rows


def token_pieces(path: str, end_id: int, capacity: int):
    """Task function: each text's ids cut into pieces, only the first of which may be shorter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for low, high in slices(batch["text"], SLICE_BYTES):
                tokens = with_end(encoder(path).encode(batch["text"][low:high]), end_id)
                sizes = np.diff(tokens.bounds)
                pieces = -(-sizes // capacity)
                text_of = np.repeat(np.arange(high - low), pieces)
                number = np.arange(len(text_of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                ends = sizes[text_of] - (pieces[text_of] - 1 - number) * capacity
                starts = np.maximum(ends - capacity, 0)
                lengths = ends - starts
                order = np.argsort(lengths, kind="stable")
                ordered = lengths[order]
                rank = np.empty(len(lengths), np.int64)
                rank[order] = seen[ordered] + np.arange(len(ordered)) - np.searchsorted(ordered, ordered)
                seen += np.bincount(lengths, minlength=capacity + 1)
                bounds = np.append(0, np.cumsum(lengths) * 4).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch["id"][low:high].take(pa.array(text_of)), pa.array(number.astype(np.int32)), pa.array(starts),
                    pa.array(lengths), pa.BinaryArray.from_buffers(
                        pa.binary(), len(lengths), [None, pa.py_buffer(bounds), pa.py_buffer(tokens.ids.astype("<u4"))]),
                    pa.array(np.full(len(lengths), task, np.int32)), pa.array(rank),
                ], ["id", "piece", "start", "length", "ids", "task", "rank"])
    return run


def pack_sequences(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Token pieces of all texts with their places in as few sequences of ``capacity`` tokens as best fit finds.

    Returns one row per piece: the id, ``piece`` (from 0), ``start`` (tokens of its text before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and ``offset``.  Every text ends with
    ``end_id``, so a null or empty one is a piece of one token.  Only texts longer than a sequence
    are cut.  Repeated rows are packed as often as they occur.  An empty table gives an empty result.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    pieces = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        token_pieces(tokenizer, end_id, capacity),
        f"id {kind}, piece int, start long, length long, ids binary, task int, rank long"), "token-pieces")
    counts = stored(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "length-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = docs.sparkSession.createDataFrame(
        packing_plan(histogram, capacity),
        "length long, low long, high long, sequence long, each long, place long")
    before = counts.select("length", "task", (F.sum("n").over(Window.partitionBy("length").orderBy("task"))
                                              - F.col("n")).alias("before"))
    rank = F.col("rank") + F.col("before")
    return pieces.join(small_side(stored(before, "earlier-counts"), F.lit(32)), ["length", "task"]) \
        .withColumn("rank", rank).join(F.broadcast(plan), "length") \
        .where("rank >= low and rank < high") \
        .select(F.col("id").alias(id_col), "piece", "start", "length", "ids",
                F.expr("sequence + (rank - low) div each").alias("sequence_id"),
                F.expr("place + (rank - low) % each * length").alias("offset"))


def packed_documents(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document in training sequences of 1,024 tokens, with a checksum of each piece's ids."""
    packed = pack_sequences(read_table(spark, tables, "documents"),
                            tokenizer_file("byte_bpe_50k.json", tokenizer_dir), end_id=2, capacity=1024)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
