"""Whitened vectors against a dense eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from fareloom.llm.whitening import whiten


def dense(vectors: np.ndarray, k: int):
    x = np.floor(64 * vectors).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = (n * fit - sums) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:k], directions[:, ::-1][:, :k]
    away = n * x - sums
    return n, (away**2).sum(1), away / n @ directions / np.sqrt(values), values / (centred**2).sum() * n


def check(spark, vectors: np.ndarray, k: int, tolerance: float = 1e-8) -> None:
    rows = [(i, x.tolist(), i) for i, x in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, x int")
    odd = [(-1, None, 0), (-2, [float("nan")] * vectors.shape[1], 0), (-3, [None] * vectors.shape[1], 0), (-4, [1.0], 0), (-5, [], 0)]
    got = whiten(table.unionByName(spark.createDataFrame(odd, table.schema)), k).collect()
    n, deviation, white, share = dense(vectors, k)
    assert len(got) == len(vectors) * k and {r.n for r in got} == {n}
    out = np.zeros_like(white)
    for r in got:
        assert r.deviation == deviation[r.vec_id] and r.identity_error < 1e-9
        assert r.explained == pytest.approx(share[r.component - 1], rel=1e-9)
        out[r.vec_id, r.component - 1] = r.whitened
    signs = np.sign((out * white).sum(0))
    assert np.abs(out * signs - white).max() < tolerance


def test_components_equal_dense_ones(spark):
    made = np.random.default_rng(5).normal(size=(300, 12)) * np.linspace(0.3, 3, 12)
    made[100:180] = made[0]
    check(spark, made, 5)
    check(spark, made[:, :3], 3)


def test_data_in_few_directions(spark):
    random = np.random.default_rng(6)
    check(spark, np.round(random.normal(size=(200, 2)) * 8) @ np.array([[1, 0, 2, 0, 1, 0], [0, 3, 0, 1, 0, 1]]), 2)


def test_repeated_variances_span_all_directions(spark):
    corners = np.concatenate([np.eye(6), -np.eye(6)])
    got = whiten(spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(corners)], "vec_id long, embedding array<double>"), 6)
    rows = got.collect()
    assert len(rows) == 72 and rows[0].identity_error < 1e-9
    assert all(r.explained == pytest.approx(1 / 6) for r in rows)


def test_without_variance_there_is_no_component(spark):
    schema = "vec_id long, embedding array<double>"
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    assert whiten(spark.createDataFrame([], schema)).count() == 0
