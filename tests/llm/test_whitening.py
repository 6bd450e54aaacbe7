"""Whitening against a plain eigenvalue decomposition."""

import numpy as np
import pytest

from pitchline.llm.whitening import principal_directions, whiten


def plain_whitening(vectors, components):
    """Whole numbers, fitted rows, eigenvalues and scaled eigenvectors by numpy."""
    x = np.floor(256 * np.array(vectors, float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    order = np.argsort(-values)
    return x, fit, values[order], axes[:, order[:components]].T


def test_whitened_vectors_equal_an_eigenvalue_decomposition(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 12)) * np.linspace(3, 0.2, 12)).astype(np.float32).tolist()
    vectors += vectors[:40] + [vectors[7]] * 60
    odd = [None, [], [1.0] * 11 + [None], [1.0] * 11 + [float("nan")], [float("-inf")] * 12, [1.0, 2.0]]
    rows = [(i, v, 0.5) for i, v in enumerate(vectors)] + [(-1 - i, v, None) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, x double").repartition(9)
    found, model = whiten(table)
    found = sorted((r["row"]["vec_id"], r["deviation"], r["whitened"]) for r in found.collect())

    x, fit, values, axes = plain_whitening(vectors, 4)
    assert model.n == len(fit) == 300
    assert [r[0] for r in found] == list(range(len(vectors)))
    assert [r[1] for r in found] == ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()
    expected = (x - fit.mean(axis=0)) @ axes.T / np.sqrt(values[:4])
    got = np.array([r[2] for r in found])
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-9)
    assert model.explained == pytest.approx(values[:4] / values.sum(), rel=1e-10)
    assert model.identity_error < 1e-9


def test_vectors_without_variance_and_empty_tables(spark):
    same = spark.createDataFrame([(1, [0.5, 0.25]), (2, [0.5, 0.25])], "id int, embedding array<double>")
    found, model = whiten(same)
    assert [tuple(r[1:]) for r in found.collect()] == [(0, [None, None])] * 2
    assert (model.n, model.explained, model.identity_error) == (1, [None, None], None)

    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 1.0]) for i in range(5)], "id int, embedding array<double>")
    found, model = whiten(line, components=2)
    assert all(r["whitened"][0] is not None and r["whitened"][1] is None for r in found.collect())
    assert model.explained[0] == pytest.approx(1) and model.identity_error < 1e-9

    found, model = whiten(same.where("id > 5"))
    assert model is None and found.count() == 0


@pytest.mark.parametrize("values", [[5, 5, 5, 1, 1, 1, 1, 0], [1, 1e-5, 1e-9, 1e-12, 0, 0, 0, 0], [0] * 8, [3, 3 - 1e-10, 3 - 2e-10, 2, 2, 2, 2, 2]])
def test_directions_of_equal_close_and_tiny_singular_values(values):
    rng = np.random.default_rng(1)
    left, right = (np.linalg.qr(rng.normal(size=(8, 8)))[0] for _ in range(2))
    matrix = left @ np.diag(np.array(values, float)) @ right
    squares, directions = principal_directions(matrix, 5)
    assert np.allclose(np.sqrt(np.maximum(squares, 0)), values, atol=1e-14)
    assert np.allclose(directions @ directions.T, np.eye(5), atol=1e-13)
    assert np.allclose(matrix.T @ matrix @ directions.T, directions.T * squares[:5], atol=1e-13)
