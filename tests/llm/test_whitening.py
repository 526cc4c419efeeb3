"""Whitened vectors against a dense eigensolver."""

import numpy as np
import pytest

from regstream.llm import whitening


def test_whitened_vectors_follow_the_principal_components(spark):
    rng = np.random.default_rng(3)
    made = (rng.standard_normal((400, 12)) * np.geomspace(0.01, 2, 12)).astype(np.float32).tolist()
    odd = [None, [], [float("nan")] * 12, [float("inf"), *[0.0] * 11], [None, *[0.0] * 11]]
    rows = [*enumerate(made), (0, made[0]), (None, made[1]), *((1000 + k, v) for k, v in enumerate(odd))]
    frame = spark.createDataFrame([(k, v, 1) for k, v in rows], "vec_id long, embedding array<float>, component int").repartition(5)
    got = whitening.whiten(frame).collect()
    x = np.floor(1024 * np.array([*made, made[0], made[1]], np.float32).astype(float)) + 100_000
    covariance = np.cov(x.T, bias=True)
    values, vectors = (a[..., ::-1] for a in np.linalg.eigh(covariance))
    projected = (x - x.mean(axis=0)) @ vectors[:, :8] / np.sqrt(values[:8])
    assert len(got) == 8 * len(x)
    whole = x.astype(np.int64).tolist()
    sums = [sum(c) for c in zip(*whole)]
    signs = {}
    for row in got:
        k = 1 if row.vec_id is None else row.vec_id
        value = projected[k, row.component - 1]
        assert abs(abs(row.whitened) - abs(value)) < 1e-7
        if abs(value) > 1e-3:
            assert signs.setdefault(row.component, np.sign(value * row.whitened)) == np.sign(value * row.whitened)
        assert row.n == len(x)
        assert row.deviation == sum((len(x) * a - s) ** 2 for a, s in zip(whole[k], sums))
        assert row.explained == pytest.approx(values[row.component - 1] / np.trace(covariance), rel=1e-9)
        assert row.identity_error < 1e-9


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 5, [None]])
def test_no_variance_gives_no_rows(spark, vectors):
    frame = spark.createDataFrame([(k, v) for k, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    assert whitening.whiten(frame).count() == 0


def test_pivots_count_eigenvalues():
    rng = np.random.default_rng(8)
    matrix = rng.standard_normal((30, 30))
    matrix += matrix.T
    values = np.linalg.eigvalsh(matrix)
    assert all(whitening.count_above(matrix, shift) == (values > shift).sum() for shift in np.linspace(-15, 15, 40))


@pytest.mark.parametrize("values", [np.ones(20), [3, 3, 3, 1, 0, 0], [1e6, *[1 + k / 1e5 for k in range(20)]], np.geomspace(1, 1e-9, 30)])
def test_components_of_close_and_distant_eigenvalues(values):
    values = np.sort(np.array(values, float))[::-1]
    turn, _ = np.linalg.qr(np.random.default_rng(9).standard_normal((len(values), len(values))))
    matrix = turn * values @ turn.T
    found, vectors = whitening.components((matrix + matrix.T) / 2, 8)
    some = values[values > 0][:8]
    np.testing.assert_allclose(found, some, rtol=1e-6, atol=1e-12 * values[0])
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(some)), atol=1e-10)
