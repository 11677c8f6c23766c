"""Whitening: exact polynomials and roots, and white components for odd vectors."""

from __future__ import annotations

from decimal import Decimal, localcontext
from fractions import Fraction

import numpy as np
import pytest

from barlake.llm.whitening import characteristic_polynomial, eigenvectors, greatest_roots, whiten


def plain_whitening(x: np.ndarray, fitted: np.ndarray, count: int):
    """Absolute projections on the principal components of ``fitted``, in floating point."""
    mean = fitted.mean(axis=0)
    values, vectors = np.linalg.eigh((fitted - mean).T @ (fitted - mean) / len(fitted))
    return np.abs((x - mean) @ vectors[:, ::-1][:, :count] / np.sqrt(values[::-1][:count]))


def by_exact_fractions(matrix: list[list[int]]) -> list[int]:
    """Coefficients of det(x - matrix) by the traces of its powers."""
    size, coefficients, power = len(matrix), [1], np.identity(len(matrix), int).astype(object)
    for k in range(1, size + 1):
        power = np.array(matrix, object) @ power
        coefficients.append(-np.trace(power) // k)
        power = power + coefficients[-1] * np.identity(size, int).astype(object)
    return [int(value) for value in coefficients]


@pytest.mark.parametrize("size,reach", [(1, 5), (2, 9), (7, 10 ** 12), (12, 3)])
def test_polynomial_is_exact(spark, size, reach):
    draw = np.random.default_rng(size)
    root = draw.integers(-reach, reach, (size, size)).astype(object)
    root[:, 0] = root[:, -1]
    matrix = root @ root.T
    assert characteristic_polynomial(spark, matrix) == by_exact_fractions(matrix.tolist())


def test_close_repeated_and_zero_roots():
    roots = [Fraction(10 ** 20 + 1), Fraction(10 ** 20), Fraction(7), Fraction(7), Fraction(3), Fraction(0), Fraction(0)]
    polynomial = [1]
    for root in roots:
        polynomial = [a - int(root) * b for a, b in zip([*polynomial, 0], [0, *polynomial])]
    found = greatest_roots(polynomial, 16)
    assert len(found) == 5 and all(abs(root - wanted) < Fraction(1, 10 ** 15) for root, wanted in zip(found, roots))
    assert greatest_roots(polynomial, 3) == found[:3]


def test_vectors_of_repeated_values_are_orthogonal():
    matrix = np.array([[2, 0, 0], [0, 5, 0], [0, 0, 5]], object)
    with localcontext(prec=50):
        found = np.array(eigenvectors(matrix, [Decimal(5), Decimal(5), Decimal(2)])).astype(float)
    assert np.allclose(found @ found.T, np.identity(3)) and np.allclose(found[:, 0], [0, 0, found[2, 0]])


def test_whitened_embeddings_equal_a_plain_version(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(400, 6)) @ np.diag([3, 2, 1, 1, 0.5, 0.1]) + 40).tolist()
    odd = [None, [None] * 6, [1.0, 2.0, 3.0, 4.0, 5.0, float("nan")], [float("inf")] * 6, [1.0, 2.0], []]
    rows = [(i, vector, "a") for i, vector in enumerate(vectors + odd + vectors[:50])]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, x string"), 4).orderBy("vec_id").collect()
    x = np.floor(np.array(vectors + vectors[:50]) * 64) + 1_000_000
    fitted = np.unique(x, axis=0)
    assert [row.vec_id for row in found] == [*range(400), *range(406, 456)]
    assert np.allclose(np.abs([row.whitened for row in found]), plain_whitening(x, fitted, 4), atol=1e-7)
    exact, n = [[int(entry) for entry in row] for row in x], len(fitted)
    sums = [int(total) for total in fitted.sum(axis=0)]
    assert [int(row.deviation) for row in found] == [sum((n * a - s) ** 2 for a, s in zip(row, sums)) for row in exact]
    assert {row.n for row in found} == {n} and found[0].identity_error < 1e-9


def test_directions_without_variance_are_no_components(spark):
    frame = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    flat = whiten(frame([(1, [1.0, 2.0, 3.0]), (2, [2.0, 2.0, 4.0]), (2, [2.0, 2.0, 4.0]), (3, [3.5, 2.0, 5.5])])).collect()
    assert [len(row.whitened) for row in flat] == [1] * 4 and flat[0].explained == [1.0]
    single = whiten(frame([(1, [1e30, 2.0]), (2, [1e30, 2.0])])).collect()
    assert [(row.whitened, row.deviation, row.identity_error) for row in single] == [([], 0, None)] * 2
    assert whiten(frame([])).collect() == [] and whiten(frame([(1, None)])).collect() == []
    huge = whiten(frame([(1, [1e30, 2.0]), (2, [-1e30, 5.0]), (None, [3e9, -5.0])])).collect()
    assert len(huge) == 3 and huge[0].identity_error < 1e-9
