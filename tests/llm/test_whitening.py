"""Whitened vectors against exact sums and known eigenvectors."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from shoplake.llm import whitening

VECTORS = "vec_id long, embedding array<float>"


def turned_basis(rng, n):
    """A random orthogonal matrix, to extended precision."""
    q = np.linalg.qr(rng.normal(size=(n, n)))[0].astype(np.longdouble)
    for _ in range(4):
        q = q @ (1.5 * np.eye(n, dtype=np.longdouble) - 0.5 * (q.T @ q))
    return q


@pytest.mark.parametrize("extra", [[], [3.3, 3.3 + 1e-7, 3.3 + 2e-7], [3.3, 3.3 + 1e-10, 3.3 + 2e-10]])
def test_eigenvectors_of_near_eigenvalues(extra):
    rng = np.random.default_rng(3)
    values = np.sort(np.concatenate([np.linspace(1, 5, 40), extra]))[::-1].astype(np.longdouble)
    q = turned_basis(rng, len(values))
    found, x = whitening.eigenvectors((q * values) @ q.T)
    assert np.abs(found - values).max() < 1e-16
    assert np.abs(x.T @ x - np.eye(len(values))).max() < 1e-14
    assert np.abs(np.abs((q * x).sum(0)) - 1).max() < 1e-14


def test_equal_eigenvalues_and_zero_matrix():
    values, x = whitening.eigenvectors(np.eye(5) * 2)
    assert np.abs(values - 2).max() < 1e-15 and np.abs(x.T @ x - np.eye(5)).max() < 1e-14
    assert not whitening.eigenvectors(np.zeros((3, 3)))[0].any()


def test_figures_match_exact_sums(spark):
    rng = np.random.default_rng(4)
    data = (rng.normal(size=(700, 12)) * np.linspace(0.1, 1, 12)).astype(np.float32)
    data[5] = data[6]
    odd = [(900, None), (901, []), (902, [float("nan")] * 12), (903, [None] * 12), (904, [float("inf")] + [0.0] * 11), (905, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + odd
    table = spark.createDataFrame(rows, VECTORS).repartition(5)
    got = whitening.whiten(table, components=8).collect()
    assert len(got) == 700 * 8 and {r.n for r in got} == {700}

    x = np.floor(data.astype(np.float64) * 64).astype(np.int64) + 1_000_000
    sums = x.sum(0)
    deviation = ((700 * x - sums) ** 2).sum(1)
    moved = x - 1_000_000 - np.array([float(Fraction(int(s), 700) - 1_000_000) for s in sums])
    values, axes = np.linalg.eigh(moved.T @ moved / 700)
    values, axes = values[::-1], axes[:, ::-1]
    y = np.zeros((700, 8))
    for r in got:
        assert r.deviation == deviation[r.vec_id]
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-12
        y[r.vec_id, r.component - 1] = r.whitened
    want = moved @ axes[:, :8] / np.sqrt(values[:8])
    assert np.minimum(np.abs(y - want).max(0), np.abs(y + want).max(0)).max() < 1e-9
    assert np.abs(y.T @ y / 700 - np.eye(8)).max() < 1e-9 and {r.identity_error < 1e-9 for r in got} == {True}


def test_flat_single_and_missing_vectors(spark):
    flat = spark.createDataFrame([(i, [float(i), 1.0, 2.0 * i]) for i in range(9)], VECTORS)
    assert {(r.component, round(r.explained, 12)) for r in whitening.whiten(flat).collect()} == {(1, 1.0)}
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0]), (2, [1.0])]):
        assert whitening.whiten(spark.createDataFrame(rows, VECTORS)).count() == 0
