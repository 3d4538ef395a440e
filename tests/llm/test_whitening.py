"""Whitened vectors against numpy's eigenvectors, on made-up vectors with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from shelfstat.llm import whitening

COLUMNS = "vec_id long, embedding array<float>, label int, x int, component int"


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((400, 24)) * np.linspace(0.2, 2, 24)).astype(np.float32)
    rows = [(i, v.tolist(), 1, 2, 3) for i, v in enumerate(vectors)] + [(400, vectors[0].tolist(), 1, 2, 3), (400, vectors[0].tolist(), 1, 2, 3)]
    odd = [None, [], [1.0] * 23, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [3e38] + [1.0] * 23]
    rows += [(500 + i, v, None, None, None) for i, v in enumerate(odd)]
    found = whitening.whiten(spark.createDataFrame(rows, COLUMNS), components=6).toPandas()
    assert len(found) == 402 * 6 and (found["identity_error"] < 1e-10).all() and (found["n"] == 400).all()
    codes = np.floor(vectors.astype(np.float64) * 64).astype(np.int64) + 1_000_000
    values, axes = np.linalg.eigh(np.cov(codes.T, bias=True))
    values, axes = values[::-1][:6], axes[:, ::-1][:, :6]
    scores = (codes - codes.mean(axis=0)) @ axes / np.sqrt(values)
    own = found[found["vec_id"] < 400].sort_values(["vec_id", "component"])
    np.testing.assert_allclose(np.abs(own["whitened"].to_numpy().reshape(400, 6)), np.abs(scores), atol=1e-9)
    np.testing.assert_allclose(own["explained"].to_numpy()[:6], values / np.cov(codes.T, bias=True).trace(), rtol=1e-10)
    exact = ((400 * codes - codes.sum(axis=0)) ** 2).sum(axis=1)
    assert own["deviation"].to_numpy().reshape(400, 6)[:, 0].tolist() == exact.tolist()


@pytest.mark.parametrize("size,wanted,rank", [(60, 16, 60), (150, 5, 150), (30, 8, 4), (3, 8, 3)])
def test_eigenpairs_reach_double_precision(size, wanted, rank):
    rng = np.random.default_rng(size)
    factor = rng.standard_normal((size, rank)) * np.linspace(1, 3, rank)
    matrix = factor @ factor.T / rank
    values, vectors = whitening.leading_eigenpairs(lambda block: matrix @ block, size, wanted)
    expected = np.linalg.eigvalsh(matrix)[::-1][:wanted]
    np.testing.assert_allclose(values, expected, atol=1e-11 * expected[0])
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-11 * expected[0]


def test_deviations_are_exact_beyond_64_bits():
    codes, sums = np.array([[5, 1 << 36], [3, 7]]), np.array([8, (1 << 36) + 7])
    assert whitening.squared_deviations(codes, 2, sums) == [None, None]
    assert whitening.squared_deviations(np.array([[1 << 20, 3]]), 1 << 11, np.array([5, 9])) == [((1 << 31) - 5) ** 2 + (3 * (1 << 11) - 9) ** 2]


def test_one_distinct_vector_or_none_has_no_component(spark):
    same = [(i, [1.0, 2.0], 1, 2, 3) for i in range(3)]
    assert whitening.whiten(spark.createDataFrame(same, COLUMNS)).collect() == []
    assert whitening.whiten(spark.createDataFrame([], COLUMNS)).collect() == []
