"""Token files: the ids of a whole collection in id order, Huffman-coded in independent blocks.

A file is a folder with two Parquet tables.  ``code`` holds the code length of every
token id, from which the canonical code follows.  ``blocks`` holds whole documents in order:
``shard`` and ``first`` (tokens of the shard before the block), ``doc_ids``, ``lengths``, the
coded ``bits`` and the bit offset of every ``CHECKPOINT``-th token.  Any block can be
decoded alone, from any checkpoint on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareloom.llm import huffman
from fareloom.llm.storage import stored
from fareloom.llm.text import slices
from fareloom.llm.tokens import SLICE_BYTES, encoder, tokenizer_file, with_end
from fareloom.session import fresh_work_dir
from fareloom.sources.tables import read_table

CHECKPOINT = 256
BLOCK_FIELDS = "shard int, first long, doc_ids array<long>, lengths array<long>"


def raw_blocks(path: str, end_id: int):
    """Task function: ids of consecutive texts, one block for each slice of text.

    A last row without a block holds in ``uses`` how often each id occurs in the task's blocks.
    """
    fields = pa.schema([("shard", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("width", pa.int32()), ("ids", pa.binary()),
                        ("uses", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first, uses = TaskContext.get().partitionId(), 0, np.zeros(0, np.int64)
        for batch in batches:
            for low, high in slices(batch["text"], SLICE_BYTES // 2, max_rows=100_000):
                tokens = with_end(encoder(path).encode(batch["text"][low:high]), end_id)
                narrow = tokens.ids.astype("<u2" if len(tokens.ids) == 0 or tokens.ids.max() < 2**16 else "<u4")
                yield pa.RecordBatch.from_pylist([{
                    "shard": shard, "first": first, "doc_ids": batch["id"][low:high].to_pylist(),
                    "lengths": np.diff(tokens.bounds), "width": narrow.itemsize, "ids": narrow.tobytes()}], fields)
                first += len(tokens.ids)
                more = np.bincount(tokens.ids, minlength=len(uses))
                more[:len(uses)] += uses
                uses = more
        yield pa.RecordBatch.from_pylist([{"uses": uses}], fields)
    return run


def ids_of(row: dict) -> np.ndarray:
    return np.frombuffer(row["ids"], f"<u{row['width']}").astype(np.int64)


def summed_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: how often each token id occurs, one row per id, from the ``uses`` of several tasks."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        for row in batch["uses"]:
            more = row.values.to_numpy().copy()
            if len(more) < len(total):
                total, more = more, total
            more[:len(total)] += total
            total = more
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token", "n"])


def coded_blocks(lengths: bytes):
    """Task function: blocks with their ids Huffman-coded."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = huffman.canonical(np.frombuffer(lengths, np.uint8))
        for batch in batches:
            for i in range(len(batch)):
                block = batch.slice(i, 1)
                bits, offsets = huffman.encode(ids_of(block.select(["width", "ids"]).to_pylist()[0]), code, CHECKPOINT)
                yield pa.RecordBatch.from_arrays(
                    [*(block[c] for c in ("shard", "first", "doc_ids", "lengths")), pa.array([bits], pa.binary()),
                     pa.array([offsets], pa.list_(pa.int64()))],
                    ["shard", "first", "doc_ids", "lengths", "bits", "checkpoints"])
    return run


def decoded_texts(lengths: bytes):
    """Task function: ``(doc_id, start, ids)`` of every text in the blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = huffman.canonical(np.frombuffer(lengths, np.uint8))
        for batch in batches:
            for i in range(len(batch)):
                sizes, offsets = (batch[c][i].values.to_numpy() for c in ("lengths", "checkpoints"))
                ends = np.cumsum(sizes)
                ids = huffman.decode(batch["bits"][i].as_py(), int(ends[-1]), offsets, code, CHECKPOINT)
                bounds = np.append(0, ends * 4).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_ids"][i].values, pa.array(ends - sizes + batch["start"][i].as_py()), pa.array(sizes),
                    pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [
                        None, pa.py_buffer(bounds), pa.py_buffer(ids.astype("<u4"))]),
                ], ["doc_id", "start", "n_tokens", "ids"])
    return run


def write_token_file(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                     text_col: str = "text") -> None:
    """Encode every text, add ``end_id``, and write all ids in ascending id order to the new folder ``path``.

    Ids must be integers and not null; rows with equal ids lie next to each other.  A null or empty text
    is just its end id.  An empty table gives a file without blocks.  Other columns are not read.
    """
    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .repartitionByRange("id").sortWithinPartitions("id")
    encoded = stored(ordered.mapInArrow(
        raw_blocks(tokenizer, end_id), f"{BLOCK_FIELDS}, width int, ids binary, uses array<long>"), "token-blocks")
    counted = encoded.select("uses").where("uses is not null").mapInArrow(summed_uses, "token long, n long") \
        .groupBy("token").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r["token"] for r in counted), default=0) + 1, np.int64)
    for row in counted:
        counts[row["token"]] = row["n"]
    lengths = huffman.limited_lengths(counts)
    docs.sparkSession.createDataFrame([(lengths.tobytes(),)], "lengths binary").write.parquet(f"{path}/code")
    encoded.where("shard is not null").drop("uses") \
        .mapInArrow(coded_blocks(lengths.tobytes()), f"{BLOCK_FIELDS}, bits binary, checkpoints array<long>") \
        .write.option("compression", "uncompressed").parquet(f"{path}/blocks")


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all texts before), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    lengths = bytes(spark.read.parquet(f"{path}/code").first()["lengths"])
    blocks = spark.read.schema(f"{BLOCK_FIELDS}, bits binary, checkpoints array<long>").parquet(f"{path}/blocks")
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    shards = blocks.groupBy("shard").agg(F.max(F.col("first") + size).alias("size")) \
        .select("shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("before"))
    return blocks.join(F.broadcast(shards), "shard") \
        .select("doc_ids", "lengths", "bits", "checkpoints", (F.col("before") + F.col("first")).alias("start")) \
        .mapInArrow(decoded_texts(lengths), "doc_id long, start long, n_tokens long, ids binary")


def token_file_round_trip(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to a token file and describe what reading it returns."""
    path = fresh_work_dir(spark, "token-file")
    write_token_file(read_table(spark, tables, "documents"), path,
                     tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=1)
    return read_token_file(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
