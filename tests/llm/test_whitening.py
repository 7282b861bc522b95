"""Whitened components against a plain eigenvalue decomposition, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from geomarts.llm.whitening import eigenvalues_above, leading_eigenvectors, tridiagonal, whitened_components

SCHEMA = "vec_id long, embedding array<float>, component string"


@pytest.mark.parametrize(
    "values",
    [np.linspace(1, 90, 40), [7] * 12 + [1] * 20, [10.0**-i for i in range(10)] + [0] * 20, [1e6] + [1 + i / 1e4 for i in range(30)], [3] * 30, [2, 1], [5]],
)
def test_no_eigenvalue_is_missed(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))[0]
    matrix = turn * np.array(values, float) @ turn.T
    matrix = (matrix + matrix.T) / 2
    expected = sorted((v for v in values if v), reverse=True)[:16]
    found, vectors = leading_eigenvectors(matrix, 16)
    assert np.allclose(found, expected, rtol=1e-6)
    assert np.allclose(vectors.T @ vectors, np.eye(len(expected)), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-12 * max(values)


def test_counted_eigenvalues():
    matrix = np.random.default_rng(2).standard_normal((30, 30))
    matrix += matrix.T
    np.fill_diagonal(matrix, 0)
    values = np.linalg.eigvalsh(matrix)
    assert [eigenvalues_above(tridiagonal(matrix), bound) for bound in range(-15, 16)] == [(values > bound).sum() for bound in range(-15, 16)]


def test_whitened_vectors_match_a_plain_decomposition(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 20)) * np.linspace(0.2, 2, 20)).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    copies = [(1000 + i, *rows[7][1:]) for i in range(50)] + [rows[8], (None, *rows[9][1:])]
    odd = [(2000, None, None), (2001, [None] * 20, None), (2002, [float("nan")] * 20, None), (2003, [float("inf")] * 20, None), (2004, [], None), (2005, [1.0], None)]
    found = whitened_components(spark.createDataFrame(rows + copies + odd, SCHEMA).repartition(4)).collect()
    whole = np.floor(vectors.astype(float) * 64).astype(int) + 1_000_000
    centred = whole - whole.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / 300)
    values, directions = values[::-1][:16], directions[:, ::-1][:, :16]
    expected = centred @ directions / np.sqrt(values)
    assert len(found) == 16 * (len(rows) + len(copies)) and {r.n for r in found} == {300}
    own = {(r.vec_id, r.component): r for r in found}
    got = np.array([[own[i, k].whitened for k in range(1, 17)] for i in range(300)])
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose([own[0, k].explained for k in range(1, 17)], values / np.trace(centred.T @ centred / 300))
    assert own[0, 1].identity_error < 1e-10
    exact = [sum((300 * int(x) - int(s)) ** 2 for x, s in zip(row, whole.sum(axis=0), strict=True)) for row in whole]
    assert [own[i, 5].deviation for i in range(300)] == exact
    assert own[1003, 2].whitened == own[7, 2].whitened and (None, 1) in own


def test_vectors_without_variance_have_no_components(spark):
    assert whitened_components(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitened_components(spark.createDataFrame([(i, [1.0, 2.0], "x") for i in range(3)], SCHEMA)).count() == 0
    line = spark.createDataFrame([(i, [1.0 * i, 2.0, 0.0], "x") for i in range(5)], SCHEMA)
    assert {r.component for r in whitened_components(line).collect()} == {1}


def test_deviations_beyond_64_bits_are_null(spark):
    rows = [(i, [2.0**38 * (i % 2), float(i)], "x") for i in range(40)]
    assert {r.deviation for r in whitened_components(spark.createDataFrame(rows, SCHEMA)).collect()} == {None}
