"""Components and whitened values against numpy's own eigenvectors."""

from __future__ import annotations

import numpy as np
import pytest

from distrilytics.llm import whitening

rng = np.random.default_rng(7)


def spectrum(values: list) -> np.ndarray:
    turn, _ = np.linalg.qr(rng.normal(size=(len(values), len(values))))
    return turn @ np.diag(values) @ turn.T


@pytest.mark.parametrize("matrix", [
    spectrum([3.0]), spectrum([2.0, 1.0]), spectrum(list(np.geomspace(1e-6, 1e6, 40))), spectrum([5.0] * 8 + [1.0] * 8 + [0.0] * 8),
    np.eye(12) * 2, np.zeros((5, 5)), np.diag(np.arange(9.0)), np.outer(np.arange(6.0), np.arange(6.0)), spectrum([1.0, 1 + 1e-13, 1 - 1e-13, 4.0])])
def test_axes_are_eigenvectors(matrix):
    matrix = (matrix + matrix.T) / 2
    values, axes = whitening.principal_axes(matrix)
    scale = max(np.abs(matrix).max(), 1e-300)
    assert np.allclose(values, np.maximum(np.linalg.eigvalsh(matrix)[::-1], 0), atol=1e-12 * scale, rtol=0)
    assert np.allclose(axes.T @ axes, np.eye(len(matrix)), atol=1e-12)
    assert np.allclose(matrix @ axes, axes * values, atol=1e-12 * scale)


def test_polar_factor_is_a_sign():
    matrix = spectrum([3.0, 1.0, 0.5, -1e-9, -2.0])
    factor = whitening.polar_factor((matrix + matrix.T) / 2)
    assert np.allclose(factor @ factor, np.eye(5)) and round(np.trace(factor)) == 1


def test_whitened_vectors(spark):
    """Invented vectors: copies, far from the origin, and unusable ones of every kind."""
    vectors = [[float(x) for x in v] for v in rng.normal(40, [3, 2, 1, 1, 0.5], (60, 5))]
    odd = [None, [], [1.0, None, 2.0, 3.0, 4.0], [float("nan")] * 5, [float("inf"), 1.0, 1.0, 1.0, 1.0], [7.0, 8.0]]
    rows = [(i, v, "clash", "clash") for i, v in enumerate([*vectors, *vectors[:1] * 30, *odd])]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>, x string, row string").repartition(4)
    found, model, error = whitening.whiten(table, "v", components=3)
    got = {r.row.vec_id: r for r in found.collect()}
    steps = np.floor(256 * np.array(vectors)).astype(int)
    n, sums = len(steps), steps.sum(0)
    values, axes = np.linalg.eigh(np.cov(steps.T, bias=True))
    assert set(got) == {*range(90), 95} and model.n == n and error < 1e-9
    for i in range(90):
        x = steps[i if i < 60 else 0]
        assert got[i].deviation == ((n * x - sums) ** 2).sum() and got[i].row.x == "clash"
        assert np.allclose(np.abs(got[i].whitened), np.abs((x - sums / n) @ axes[:, :-4:-1] / np.sqrt(values[:-4:-1])), atol=1e-9)
    assert got[95].deviation is None and set(got[95].whitened) == {None}


def test_vectors_without_spread_and_very_large_ones(spark):
    found, model, error = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "id long, v array<double>"), "v")
    assert [(r.deviation, r.whitened) for r in found.collect()] == [(0, [None, None])] * 2 and model.n == 1 and error is None
    found, _, error = whitening.whiten(spark.createDataFrame([(1, [1e12, 0.0]), (2, [-1e12, 0.0])], "id long, v array<double>"), "v")
    assert [r.deviation for r in found.collect()] == [None, None] and error < 1e-9


def test_an_empty_table_has_no_components(spark):
    found, model, error = whitening.whiten(spark.createDataFrame([], "id long, v array<float>"), "v")
    assert (found.count(), model, error) == (0, None, None)
