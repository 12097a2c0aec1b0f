"""Nearest vectors by cosine, found through randomly rotated one-bit codes.

Every vector is rotated by one random orthogonal matrix and kept as the signs of its
components, one bit each, with one correction scalar.  From these the inner product with a
rotated query is estimated together with an error bound.  A first few candidates are
compared exactly; after that only vectors whose bound still reaches the nearest ones found
are.  Vectors and queries are cut into blocks, and each pair of blocks is one unit of work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareloom.llm.storage import stored
from fareloom.sources.tables import read_table

BLOCK_ROWS = 4096
QUERY_ROWS = 512
BOUND = 4.0


def rotation(dimensions: int, seed: int = 1) -> np.ndarray:
    """A random orthogonal matrix, the same for every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign bits, and each code's inner product with the vector it stands for."""
    turned = unit(vectors) @ rotation(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(1) / np.sqrt(vectors.shape[1])


def estimate(bits: np.ndarray, scale: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines (query by vector) and the bound on each vector's error."""
    n = queries.shape[1]
    signs = np.unpackbits(bits, axis=1, count=n).astype(np.float32) * 2 - 1
    turned = (unit(queries) @ rotation(n)).astype(np.float32)
    found = turned @ signs.T / (np.sqrt(n) * scale).astype(np.float32)
    return found, BOUND * np.sqrt(np.maximum(1 - scale**2, 0) / scale**2 / max(n - 1, 1)) + 1e-5


def cosines(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosines in double precision, summed in the same order for every row so that copies tie."""
    norms = np.sqrt((vectors * vectors).sum(1)) * np.sqrt((query * query).sum())
    return (vectors * query).sum(1) / norms


def blocks(rows: int, coded: bool):
    """Task function: gather vectors into rows of packed arrays."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), rows):
                part = batch.slice(low, rows)
                vectors = np.stack(part["vector"].to_numpy(zero_copy_only=False)).astype(np.float64)
                bits, scale = encode(vectors) if coded else (np.zeros(0, np.uint8), np.zeros(0))
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (
                    part["id"].to_numpy().astype(np.int64), vectors, bits, scale)], ["ids", "vectors", "bits", "scale"])
    return run


def nearest_in_block(k: int, dimensions: int):
    """Task function: the ``k`` nearest of a block of vectors for each query of a block."""
    def search(row: dict) -> tuple[list, list, list]:
        ids, query_ids = (np.frombuffer(row[c], np.int64) for c in ("ids", "query_ids"))
        vectors, queries = (np.frombuffer(row[c]).reshape(-1, dimensions) for c in ("vectors", "query_vectors"))
        bits = np.frombuffer(row["bits"], np.uint8).reshape(len(ids), -1)
        found, error = estimate(bits, np.frombuffer(row["scale"]), queries)
        few = min(4 * k + 1, len(ids))
        likely = np.argpartition(-found, few - 1, axis=1)[:, :few]
        out: tuple[list, list, list] = ([], [], [])
        for i, own in enumerate(query_ids):
            first = likely[i][ids[likely[i]] != own]
            reach = np.sort(cosines(queries[i], vectors[first]))[-k] if len(first) >= k else -np.inf
            at = np.flatnonzero((found[i] + error >= reach) & (ids != own))
            at = np.union1d(at, first)
            exact = cosines(queries[i], vectors[at])
            best = np.lexsort((ids[at], -exact))[:k]
            for column, values in zip(out, (np.full(len(best), own), ids[at][best], exact[best]), strict=True):
                column.append(values)
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                found = search(batch.slice(i, 1).to_pylist()[0])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in found], ["query_id", "id", "score"])
    return run


def usable(vector: Column) -> Column:
    """Neither null nor zero, and without null or non-finite components."""
    plain = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(plain & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` vectors of largest cosine for every row where ``is_query`` holds.

    A query is not its own neighbour.  Ties go to the smaller id; with fewer than ``k`` other vectors all are
    returned.  Vectors that are null, zero, or hold null or non-finite components take no part, nor do
    those whose length is not the most frequent one.  Ids must be integers and unique.  Of equal
    vectors only the ``k + 1`` smallest ids can be among the nearest, so only these are searched.
    An empty table gives an empty result.
    """
    rows = vectors.where(usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), F.transform(vector_col, lambda x: x.cast("double")).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dimensions = common["n"] if common else 1
    rows = rows.where(F.size("vector") == dimensions)
    copies = Window.partitionBy("vector").orderBy("id")
    searched = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("id", "vector")
    packed = "ids binary, vectors binary, bits binary, scale binary"
    data = stored(searched.mapInArrow(blocks(BLOCK_ROWS, True), packed), "vector-blocks")
    queries = stored(rows.where("is_query").select("id", "vector").coalesce(8).mapInArrow(blocks(QUERY_ROWS, False), packed)
                     .select(F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"),
                             F.monotonically_increasing_id().alias("block")), "query-blocks")
    numbers = [r["block"] for r in queries.select("block").collect()]
    pairs = data.withColumn("block", F.explode(F.array(*map(F.lit, numbers)).cast("array<long>"))).join(queries, "block")
    found = pairs.drop("block").mapInArrow(nearest_in_block(k, dimensions), "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_vectors(read_table(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
