"""Whitening against numpy's eigenvectors."""

from __future__ import annotations

import os

import numpy as np
import pytest

from clickpath.llm import whitening

VECTORS = "vec_id LONG, embedding ARRAY<FLOAT>, n STRING"


def spectrum(values: list[float]) -> np.ndarray:
    turned, _ = np.linalg.qr(np.random.default_rng(5).standard_normal((len(values),) * 2))
    matrix = turned @ np.diag(values) @ turned.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("matrix", [
    spectrum(list(range(1, 41))), spectrum([5.0] * 10 + [5 + 1e-9] * 10 + [1.0] * 20), np.eye(7), np.diag([3.0, 1, 3, 0, 1]),
    np.ones((1, 1)), np.kron(np.eye(2), spectrum([4, 3, 2, 1])), spectrum([9, 4] + [0.0] * 6),
])
def test_leading_components(matrix):
    found = whitening.leading_components(matrix, 32)
    want = np.linalg.eigvalsh(matrix)[::-1]
    number = min(32, int((want > 1e-9).sum()))
    np.testing.assert_allclose(found.values, want[:number], rtol=1e-12)
    np.testing.assert_allclose(found.vectors.T @ found.vectors, np.eye(number), atol=1e-13)
    np.testing.assert_allclose(matrix @ found.vectors, found.vectors * found.values, atol=1e-12 * want[0])


def test_whitened_embeddings(spark, mid_dir):
    embeddings = whitening.table(spark, mid_dir, "embeddings")
    rows = sorted((row["vec_id"], row["embedding"]) for row in whitening.usable_vectors(embeddings).collect())
    x = np.floor(np.array([row[1] for row in rows]) * 64.0).astype(int) + 1_000_000
    n = len(x)
    apart = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(apart.T @ apart / n)
    values, vectors = values[::-1][:32], vectors[:, ::-1][:, :32]
    found = sorted(whitening.whitened_embeddings(spark, mid_dir).collect())
    assert [(row["vec_id"], row["component"]) for row in found] == [(i, k + 1) for i, _ in rows for k in range(32)]
    got = np.array([row["whitened"] for row in found]).reshape(n, 32)
    want = apart @ vectors / np.sqrt(values)
    signs = np.sign((got * want).sum(axis=0))
    np.testing.assert_allclose(got, want * signs, atol=1e-8)
    deviation = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert [row["deviation"] for row in found[::32]] == deviation.tolist()
    np.testing.assert_allclose([row["explained"] for row in found[:32]], values / (apart**2).sum() * n, rtol=1e-10)
    assert {row["n"] for row in found} == {n} and 0 < found[0]["identity_error"] < 1e-9


def test_odd_vectors(spark, tmp_path):
    nan, infinite = float("nan"), float("inf")
    rows = [
        (1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0, -2.0]), (3, None), (4, []), (5, [None, 1.0]), (6, [nan, 1.0]),
        (7, [infinite, 1.0]), (8, [1.0, 2.0, 3.0]), (None, [0.5, 3e38]),
    ]
    folder = str(tmp_path)
    spark.createDataFrame([(*row, "x") for row in rows], VECTORS).write.parquet(os.path.join(folder, "embeddings.parquet"))
    found = whitening.whitened_embeddings(spark, folder).collect()
    assert sorted({(row["vec_id"] or 0, row["n"]) for row in found}) == [(0, 4), (1, 4), (2, 4)]
    assert len([row for row in found if row["vec_id"] == 1]) == 2 * len([row for row in found if row["vec_id"] == 2])


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0], "x")] * 3, [(1, None, "x")]])
def test_nothing_to_whiten(spark, tmp_path, rows):
    spark.createDataFrame(rows, VECTORS).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert whitening.whitened_embeddings(spark, str(tmp_path)).collect() == []
