"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

Every step takes one pass over the centred rows: a task multiplies its rows with the
newest direction ``v`` and the result ``u`` with its rows again, so only sums as long as a vector
leave the executors.  Both sides are kept orthogonal to all earlier ones.  The long vectors ``u`` are
not stored: a task works its part of them out again from the few numbers that define
them, so a lost executor costs nothing but its own part.  With as many steps as a vector has
entries, the small bidiagonal matrix holds all deviations of the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.llm.storage import stored
from fareloom.sources.tables import read_table

GRID, SHIFT = 64, 1_000_000
"""Entries are kept as whole numbers ``floor(GRID * entry) + SHIFT``, so that sums are exact."""

TINY = 1e-12
"""A direction this short, compared with the largest one, is rounding noise."""


class Centre(NamedTuple):
    """Number of fitted vectors and the exact sums of their entries."""

    n: int
    sums: np.ndarray

    def scaled(self, vectors: np.ndarray) -> np.ndarray:
        """``n`` times each vector's difference from the mean, in whole numbers."""
        return self.n * vectors - self.sums


class Components(NamedTuple):
    """Unit directions as columns, each one's variance, and the variance of all directions together."""

    directions: np.ndarray
    variances: np.ndarray
    total: float


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of what ``part`` makes of the vectors ``x`` of a batch; a task sends one short array."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(matrix(batch["x"])) for batch in batches if len(batch))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["at", "value"])

    kind = "bigint" if part is column_sums else "double"
    sums = rows.mapInArrow(run, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).coalesce(8)
    return np.array([r["value"] for r in sorted(sums.collect())])


def column_sums(vectors: np.ndarray) -> np.ndarray:
    return vectors.sum(0)


def left_vectors(rows: np.ndarray, directions: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """The part of all earlier vectors ``u`` that belongs to ``rows``, from ``rows @ directions = u @ upper``."""
    out = rows @ directions
    for j, size in enumerate(np.diag(upper)):
        out[:, j] -= out[:, :j] @ upper[:j, j]
        out[:, j] = out[:, j] / size if size else 0
    return out


def orthogonal(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """``vector`` without its parts along the columns of ``basis``; the second round takes out rounding errors."""
    for _ in range(2):
        vector = vector - basis @ (basis.T @ vector)
    return vector


def principal_components(fit: DataFrame, centre: Centre, k: int, steps: int | None = None, seed: int = 1) -> Components:
    """The ``k`` directions of largest variance of the vectors ``x`` of ``fit``, those without any left out.

    ``steps`` is the number of passes, by default one per entry of a vector, which makes the result exact
    even where variances repeat.  For long vectors with few strong directions, fewer passes will do.
    """
    d = len(centre.sums)
    random = np.random.default_rng(seed)
    steps = min(steps or d, d)
    right, upper = np.zeros((d, 0)), np.zeros((0, 0))
    products = np.zeros((d, 0))
    fresh, beta, total = random.normal(size=d), 0.0, 0.0
    for j in range(steps):
        size = np.sqrt(fresh @ fresh)
        if beta <= TINY * np.diag(upper).max(initial=0):
            beta, fresh = 0.0, orthogonal(random.normal(size=d), right)
            size = np.sqrt(fresh @ fresh)
        v = fresh / size

        def both_products(vectors: np.ndarray, v=v, right=right, upper=upper, beta=beta) -> np.ndarray:
            rows = centre.scaled(vectors) / centre.n
            left = left_vectors(rows, right, upper)
            u = rows @ v - (beta * left[:, -1] if beta else 0)
            return np.concatenate([rows.T @ u, left.T @ u, [u @ u, (rows * rows).sum()]])

        sums = summed(fit, both_products)
        back, along, (squared, total) = sums[:d], sums[d:-2], sums[-2:]
        alpha = np.sqrt(max(squared - along @ along, 0))
        if alpha <= TINY * np.diag(upper).max(initial=np.sqrt(total)):
            alpha = 0.0
        column = along + np.append(np.zeros(max(j - 1, 0)), [beta] * (j > 0))
        upper = np.block([[upper, column[:, None]], [np.zeros((1, j)), np.array([[alpha]])]])
        product = (back - products @ along) / alpha if alpha else np.zeros(d)
        right, products = np.column_stack([right, v]), np.column_stack([products, product])
        fresh = orthogonal(product - alpha * v, right)
        beta = np.sqrt(fresh @ fresh)
    bidiagonal = np.diag(np.diag(upper)) + np.diag(np.diag(upper, 1), 1)
    _, deviations, turned = np.linalg.svd(bidiagonal)
    kept = (deviations > TINY * np.sqrt(total))[:k]
    return Components((right @ turned.T)[:, :k][:, kept], deviations[:k][kept] ** 2 / centre.n, total / centre.n)


def identity_error(fit: DataFrame, centre: Centre, found: Components) -> float:
    """How far the covariance of the whitened fitted vectors is from the identity, at its worst entry."""
    scale = found.directions / np.sqrt(found.variances)
    k = scale.shape[1]

    def moments(vectors: np.ndarray) -> np.ndarray:
        white = centre.scaled(vectors) / centre.n @ scale
        return np.append(white.T @ white, white.sum(0))

    sums = summed(fit, moments) / centre.n
    mean = sums[k * k:]
    return float(np.abs(sums[:k * k].reshape(k, k) - np.outer(mean, mean) - np.eye(k)).max())


def whitened_rows(centre: Centre, found: Components):
    """Task function: each row's exact squared deviation, null beyond a long, and its whitened entries."""
    scale = found.directions / np.sqrt(found.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                away = centre.scaled(matrix(batch["x"]))
                white = np.ascontiguousarray(away / centre.n @ scale)
                ends = np.arange(len(batch) + 1, dtype=np.int32) * scale.shape[1]
                yield pa.RecordBatch.from_arrays([
                    batch["id"], pa.array((away * away).sum(1), mask=(away.astype(float) ** 2).sum(1) >= 2.0**63),
                    pa.ListArray.from_arrays(ends, white.ravel())], ["id", "deviation", "whitened"])
    return run


def usable(vector: Column) -> Column:
    """Neither null nor empty, and every entry a number of moderate size."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(F.abs(c) < 1e9, F.lit(False))), F.lit(False))


def whiten(vectors: DataFrame, k: int = 16, id_col: str = "vec_id", vector_col: str = "embedding",
           steps: int | None = None) -> DataFrame:
    """Each vector's values along the ``k`` strongest components, scaled so that they are uncorrelated with variance 1.

    Entries are rounded down to a grid first.  Mean and components are fitted to each distinct vector once, so
    copies don't weigh more.  Returns one row per input row and component: the id, ``component`` (from 1), ``n``
    (fitted vectors), ``deviation`` (sum over the entries of ``(n * x - sums) ** 2``, exact; null if it is beyond a
    long), ``whitened``, ``explained`` (the component's share of the whole variance) and ``identity_error`` (see there).

    Left out are vectors that are null or empty, hold null or non-finite entries or entries of 1e9 or more, or are not as long
    as most.  Components without variance are left out too, so equal vectors alone give no row, like an
    empty table.  Repeated rows are returned as often as they occur; other columns are not read.
    """
    spark = vectors.sparkSession
    on_grid = F.transform(vector_col, lambda c: F.floor(GRID * c.cast("double")) + SHIFT)
    rows = vectors.where(usable(F.col(vector_col))).select(F.col(id_col).alias("id"), on_grid.alias("x"))
    common = rows.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("x") == (common["n"] if common else 1))
    fit = stored(rows.select("x").distinct(), "fitted-vectors")
    n = fit.count()
    centre = Centre(n, summed(fit, column_sums))
    found = principal_components(fit, centre, k, steps) if n > 1 else Components(np.zeros((1, 0)), np.zeros(0), 0.0)
    kind = vectors.schema[id_col].dataType
    if not len(found.variances):
        return spark.createDataFrame([], f"`{id_col}` {kind.simpleString()}, component int, n long, deviation long, "
                                         "whitened double, explained double, identity_error double")
    shares = F.array(*[F.lit(float(e / found.total)) for e in found.variances])
    return rows.mapInArrow(whitened_rows(centre, found), f"id {kind.simpleString()}, deviation long, whitened array<double>") \
        .select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")) \
        .select(F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                "whitened", shares[F.col("at")].alias("explained"), F.lit(identity_error(fit, centre, found)).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """All embeddings along their 16 strongest components."""
    return whiten(read_table(spark, tables, "embeddings"), k=16)
