"""Whitening against a direct eigendecomposition in double precision."""

import numpy as np
import pytest

from fxledger.llm import whitening


def test_clustered_eigenvalues_give_exact_eigenvectors():
    rng = np.random.default_rng(5)
    basis = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    for values in (
        np.arange(1.0, 41.0),
        np.repeat([1.0, 2.0, 5.0, 9.0], 10),
        np.concatenate([1 + np.arange(20) * 1e-9, 1e3 + np.arange(20) * 1e-7]),
        np.concatenate([np.zeros(39), [3.0]]),
    ):
        matrix = (basis * values) @ basis.T
        matrix = (matrix + matrix.T) / 2
        found, vectors = whitening.eigenvectors(matrix)
        assert np.allclose(found, np.sort(values)[::-1], rtol=0, atol=1e-13 * values.max())
        assert np.abs(vectors.T @ vectors - np.eye(40)).max() < 1e-14 * 40
        assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14 * 40 * values.max()


def direct(vectors, components=16):
    """Whitened rows by numpy's own double-precision solver, up to each column's sign."""
    x = np.floor(np.array(vectors, float) * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    mean = fit.sum(0) / len(fit)
    v = (fit - mean).T @ (fit - mean) / len(fit)
    values, basis = np.linalg.eigh(v)
    values, basis = values[::-1][:components], basis[:, ::-1][:, :components]
    deviation = ((len(fit) * x - fit.sum(0)) ** 2).sum(1)
    return (x - mean) @ basis / np.sqrt(values), values / np.trace(v), deviation, len(fit)


def test_whitened_vectors_match_a_direct_solution(spark):
    rng = np.random.default_rng(3)
    good = (rng.normal(size=(300, 20)) @ rng.normal(size=(20, 20))).astype(np.float32).tolist()
    rows = [(i, v) for i, v in enumerate(good)] + [(5, good[5]), (None, good[6]), (900, good[7])]
    bad = [(901, None), (902, [None] * 20), (903, [float("nan")] * 20), (904, [float("inf")] + [0.0] * 19), (905, [])]
    table = spark.createDataFrame([(*r, 1, "clash") for r in rows + bad], "vec_id long, embedding array<float>, n int, x string")
    out = whitening.whiten(table).collect()
    assert len(out) == len(rows) * 16
    expected, explained, deviation, n = direct([v for _, v in rows])
    found = {}
    for r in out:
        found.setdefault(r.vec_id, np.zeros(16))[r.component - 1] = r.whitened
        assert r.n == n == 300 and r.identity_error < 1e-10 and np.isclose(r.explained, explained[r.component - 1], rtol=1e-12)
    signs = np.sign(found[0] * expected[0])
    for (vec_id, _), row in zip(rows, expected):
        assert np.allclose(found[vec_id] * signs, row, atol=1e-9)
    assert sorted(r.deviation for r in out if r.component == 1) == sorted(deviation.tolist())


def test_vectors_without_variance_and_of_two_lengths(spark):
    table = spark.createDataFrame(
        [(1, [1.0, 2.0]), (2, [1.0, 4.0]), (3, [1.0, 4.0]), (4, [7.0, 7.0, 7.0])], "vec_id long, embedding array<double>"
    )
    out = {(r.vec_id, r.component): r for r in whitening.whiten(table).collect()}
    assert len(out) == 3 * 2 + 3
    assert abs(out[1, 1].whitened) == pytest.approx(1) and out[2, 1].whitened == -out[1, 1].whitened == out[3, 1].whitened
    assert out[1, 1].explained == pytest.approx(1) and out[1, 1].n == 2
    assert out[1, 2].whitened is None and out[4, 1].whitened is None and out[4, 1].n == 1 and out[4, 1].deviation == 0
    assert whitening.whiten(table.where("vec_id > 9")).count() == 0
