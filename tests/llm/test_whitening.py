"""Whitening and its exact eigenvalues, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from claimlake.llm.charpoly import FRACTION, characteristic_polynomial, greatest_roots
from claimlake.llm.whitening import whiten


def test_polynomial_and_repeated_roots(spark):
    turn = np.array([[1, 1, 0, 0], [1, -1, 0, 0], [0, 0, 1, 2], [0, 0, 2, -1]])
    matrix = (turn @ np.diag([10, 10, 2, 0]) @ turn.T).tolist()  # eigenvalues 20, 20, 10, 0
    polynomial = characteristic_polynomial(spark, matrix)
    assert polynomial == [0, -4000, 800, -50, 1]
    assert [r / 2**FRACTION for r in greatest_roots(polynomial, 9)] == [20, 20, 10]
    assert [r / 2**FRACTION for r in greatest_roots(polynomial, 1)] == [20]


def whitened(table, **options):
    rows = whiten(table, **options).orderBy("vec_id", "component").collect()
    assert all(r.identity_error < 1e-9 for r in rows)
    return rows


@pytest.mark.parametrize("size", [1.0, 1e9])
def test_components_equal_numpy(spark, size):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 6)) * [9, 5, 3, 2, 1, 0] * size
    vectors[:90] = vectors[0]
    odd = [(900, None), (901, []), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (903, [float("inf")] * 6), (904, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, component int")
    whole = np.floor(64 * vectors)
    spread, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
    expected = ((whole - whole.mean(0)) @ axes / np.sqrt(np.maximum(spread, 1e-300)))[:, ::-1]
    found = whitened(table, components=4)
    assert [(r.vec_id, r.component, r.n) for r in found] == [(i, c, 300) for i in range(300) for c in range(1, 5)]
    assert np.allclose(np.abs(np.array([r.whitened for r in found]).reshape(300, 4)), np.abs(expected[:, :4]), atol=1e-8)
    assert np.allclose([r.explained for r in found[:4]], spread[::-1][:4] / spread.sum())
    exact = [[int(x) for x in row] for row in whole]
    totals = [sum(column) for column in zip(*exact)]
    assert [int(r.deviation) for r in found[::4]] == [sum((300 * x - s) ** 2 for x, s in zip(row, totals)) for row in exact]
    assert {r.component for r in whitened(table)} == {1, 2, 3, 4, 5}  # the sixth dimension doesn't vary


def test_equal_variances_give_uncorrelated_components(spark):
    corners = [(i % 3, [float(i >> k & 1) for k in range(3)]) for i in range(8)]  # repeated ids are rows of their own
    found = whitened(spark.createDataFrame(corners, "vec_id int, embedding array<float>"))
    assert len(found) == 24 and all(abs(r.explained - 1 / 3) < 1e-12 for r in found)


def test_vectors_without_variance(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    for few in (table, table.where("vec_id = 1"), table.where("false")):
        assert whiten(few).count() == 0
