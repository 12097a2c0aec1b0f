"""Removing passages that occur more than once anywhere in a collection of texts.

A passage is ``length`` consecutive words.  Repeats are found level by level:

1. Windows of half the length are counted first.  Of those inside a passage only
   the ones with the smallest hash are looked at; equal passages choose equal
   windows, so about a tenth of all windows stands for the rest.
2. Only passages around a window that occurs twice are extended to the full
   length (at most twice the level before) and counted there.  Doubling ends
   when the wanted length is reached or nothing is left to extend: whatever
   repeats at a greater length is already covered.

Exact copies of a whole text are settled by a text digest beforehand; one of
them stands for all.  Counts are hash aggregates with map-side combine, so a
passage shared by a third of all texts is one row per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.llm.storage import small_side, stored
from fareloom.llm.text import owner, slices, whole_windows, window_hashes, words_of
from fareloom.sources.tables import read_table


def sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` consecutive values."""
    span, out = 1, values
    while 2 * span <= width:
        out = pick(out[:-span], out[span:])
        span *= 2
    rest = width - span
    return pick(out[:len(out) - rest], out[rest:]) if rest else out


def smallest_inside(words, length: int, half: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of half-length windows; the smallest of them inside each passage; whole passages."""
    parts = window_hashes(words.hashes, half)
    whole = whole_windows(words.bounds, length)
    if not len(whole):
        return parts, np.zeros(0, np.uint64), whole
    return parts, sliding(parts, length - half + 1, np.minimum), whole


def representatives(length: int, half: int):
    """Task function: ``(part, id)`` for each half-length window that stands for a passage."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch["text"]):
                words = words_of(batch["text"][low:high])
                parts, least, whole = smallest_inside(words, length, half)
                if not whole.any():
                    continue
                reach = length - half
                bound = np.zeros(len(parts) + reach, np.uint64)
                bound[reach:reach + len(least)] = np.where(whole, least, np.uint64(0))
                chosen = np.flatnonzero(sliding(bound, reach + 1, np.maximum)[:len(parts)] == parts)
                ids = batch["id"][low:high].take(pa.array(owner(words.bounds)[chosen]))
                yield pa.RecordBatch.from_arrays([pa.array(parts[chosen].view(np.int64)), ids], ["part", "id"])
    return run


def extended(words, length: int, half: int, parts: list) -> np.ndarray:
    """Starts of whole passages whose smallest half-length window is among the text's ``parts``."""
    _, least, whole = smallest_inside(words, length, half)
    if not len(whole):
        return np.zeros(0, np.int64)
    text_of = owner(words.bounds)[:len(whole)]
    found = np.zeros(len(whole), bool)
    for i, known in enumerate(parts):
        if known is not None and len(known):
            low, high = words.bounds[i], min(words.bounds[i + 1], len(whole))
            found[low:high] = np.isin(least[low:high], np.asarray(known, np.int64).view(np.uint64))
    return np.flatnonzero(found & whole & (text_of >= 0))


def passages(length: int, half: int):
    """Task function: ``(passage, id, at)`` for each passage worth counting."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch["text"]):
                words = words_of(batch["text"][low:high])
                starts = extended(words, length, half, part_lists(batch["parts"][low:high]))
                text_of = owner(words.bounds)[starts]
                yield pa.RecordBatch.from_arrays([
                    pa.array(window_hashes(words.hashes, length)[starts].view(np.int64)),
                    batch["id"][low:high].take(pa.array(text_of)),
                    pa.array((starts - words.bounds[text_of]).astype(np.int32)),
                ], ["passage", "id", "at"])
    return run


def part_lists(column: pa.Array) -> list:
    return [x.values.to_numpy(zero_copy_only=False) if x.is_valid else None for x in column]


def cleaned(length: int, half: int, keep_spacing: bool):
    """Task function: each text without its repeated passages, the counts and the row's other columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch["text"]):
                yield clean_slice(batch.slice(low, high - low), length, half, keep_spacing)
    return run


def clean_slice(batch: pa.RecordBatch, length: int, half: int, keep_spacing: bool) -> pa.RecordBatch:
    parts = part_lists(batch["parts"])
    words = words_of(batch["text"], hashed=any(x is not None for x in parts))
    covered = np.zeros(int(words.bounds[-1]) + 1, np.int32)
    starts = extended(words, length, half, parts) if len(words.hashes) else np.zeros(0, np.int64)
    single = [words.bounds[i] + x for i, x in enumerate(part_lists(batch["single"])) if x is not None]
    starts = np.setdiff1d(starts, np.concatenate(single)) if single else starts
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + length, -1)
    gone = np.cumsum(covered)[:-1] > 0
    copied = batch["copied"].to_numpy(zero_copy_only=False).astype(bool)
    counts = np.diff(words.bounds)
    gone |= (copied & (counts >= length))[owner(words.bounds)]
    removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.bounds])
    data = words.data.tobytes()
    kept = []
    for i, (first, last) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
        if keep_spacing and not removed[i]:
            kept.append(data[words.offsets[i]:words.offsets[i + 1]] if batch["text"][i].is_valid else None)
            continue
        at = np.flatnonzero(~gone[first:last]) + first
        kept.append(b" ".join([data[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)]))
    return pa.RecordBatch.from_arrays([
        batch["id"], pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts.astype(np.int64)),
        pa.array(removed.astype(np.int64)), batch["beside"],
    ], ["id", "kept", "n_words", "n_removed", "beside"])


def remove_repeated_passages(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text",
                             keep_spacing: bool = False, beside: Column | None = None) -> DataFrame:
    """Take every passage of ``length`` words that starts in two or more places out of the texts.

    Returns one row per input row: the id, ``kept`` (the remaining words joined by one
    space), ``n_words`` and ``n_removed``.  All occurrences go, the first included, and
    passages are judged on the input, not on what is left.  Ids must be unique and not
    null.  A null or empty text, or one shorter than a passage, loses nothing; ``kept`` is
    then its words, or ''.  An empty table gives an empty result.  Other columns are not
    read, so their names cannot clash.

    With ``keep_spacing`` a text that loses nothing is returned as it is, null included.  ``beside`` is a column
    to return with the result, as ``beside``, which saves a join back to ``docs``.
    """
    if length < 2:
        raise ValueError("a passage has two words at least")
    half = (length + 1) // 2
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    same = stored(texts.where("length(text) > 0").select("id", F.sha2("text", 256).alias("digest"))
                  .groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
                  .where("n > 1"), "copied-texts")
    copies = stored(texts.select("id", F.sha2("text", 256).alias("digest"))
                    .join(small_side(same, F.lit(120)), "digest")
                    .select("id", (F.col("id") == F.col("first")).alias("stands")), "copies")
    others = small_side(copies.where("not stands").select("id"), F.lit(16))
    distinct = texts.join(others, "id", "left_anti")

    level = distinct.mapInArrow(representatives(length, half), f"part long, id {kind}")
    twice = stored(level.groupBy("part").count().where("count > 1").select("part"), "parts-found-twice")
    repeated = stored(level.join(small_side(twice, F.lit(16)), "part", "left_semi").groupBy("id")
                      .agg(F.collect_set("part").alias("parts")), "repeated-parts")
    side = small_side(repeated, 32 + 8 * F.size("parts"))

    found = distinct.join(side, "id").mapInArrow(passages(length, half), f"passage long, id {kind}, at int")
    single = stored(found.groupBy("passage").agg(F.count("*").alias("n"), F.max("id").alias("id"),
                                                 F.max("at").alias("at"))
                    .where("n = 1").groupBy("id").agg(F.collect_list("at").alias("single")), "single-passages")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       (F.lit(False) if beside is None else beside).alias("beside"))
    marked = (rows.join(side, "id", "left")
              .join(small_side(single, 32 + 4 * F.size("single")), "id", "left")
              .join(small_side(copies, F.lit(20)), "id", "left")
              .select("id", "text", "parts", "single", F.col("stands").isNotNull().alias("copied"), "beside"))
    carried = marked.schema["beside"].dataType.simpleString()
    found = marked.mapInArrow(cleaned(length, half, keep_spacing),
                              f"id {kind}, kept string, n_words long, n_removed long, beside {carried}")
    return (found.drop("beside") if beside is None else found).withColumnRenamed("id", id_col)


def repeated_passage_digest(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without passages of 35 words that occur elsewhere, as counts and a SHA-256."""
    result = remove_repeated_passages(read_table(spark, tables, "documents"), length=35)
    return result.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
