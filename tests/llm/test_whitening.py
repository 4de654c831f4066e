"""Whitening against a dense eigendecomposition of all vectors."""

import numpy as np
import pytest

from vitrine.llm.scratch import Scratch
from vitrine.llm.whitening import eigenvalues_below, leading_eigenpairs, whiten_vectors

SCHEMA = "vec_id long, vector array<long>, n int"


def with_eigenvalues(values, seed=0):
    turned = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    matrix = turned @ np.diag(values) @ turned.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("values", [
    [3.0], [0.0, 0.0], np.arange(20.0), np.repeat([5.0, 2.0, 1.0], 6), 2.0 ** -np.arange(30), [1, 1 + 1e-9, 1 - 1e-9, 0.5]])
def test_leading_eigenpairs(values):
    matrix = with_eigenvalues(np.array(values, float))
    wanted = min(8, len(values))
    found, vectors = leading_eigenpairs(matrix, wanted)
    np.testing.assert_allclose(found, np.sort(values)[::-1][:wanted], atol=1e-12)
    np.testing.assert_allclose(vectors @ vectors.T, np.eye(wanted), atol=1e-12)
    np.testing.assert_allclose(vectors @ matrix, found[:, None] * vectors, atol=1e-11)


def test_counts_of_indefinite_matrices():
    rng = np.random.default_rng(1)
    for size in range(1, 12):
        matrix = rng.integers(-2, 3, (size, size)).astype(float)
        matrix = matrix + matrix.T - np.diag(np.diag(matrix)) * rng.integers(0, 3)
        for shift in (0.137, -1.731, 2.219):
            assert eigenvalues_below(matrix, shift) == (np.linalg.eigvalsh(matrix) < shift).sum()
    assert eigenvalues_below(np.array([[0.0, 1.0], [1.0, 0.0]]), 0) == 1


def test_whitened_vectors_equal_dense_computation(spark):
    rng = np.random.default_rng(2)
    table = 1_000_000 + np.rint(rng.standard_normal((300, 6)) @ np.diag([40, 30, 20, 10, 5, 3])).astype(int)
    table = np.vstack([table, np.repeat(table[:1], 200, axis=0)])  # many copies of one vector count once
    rows = [(i, v.tolist(), 9) for i, v in enumerate(table)]
    odd = [(900, None, 9), (901, [1, None, 3, 4, 5, 6], 9), (902, [1, 2], 9), (903, [], 9)]
    got = whiten_vectors(spark.createDataFrame(rows + odd, SCHEMA), Scratch(spark, "test"), 4).toPandas()
    distinct = np.unique(table, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    apart = distinct - distinct.mean(0)
    values, vectors = np.linalg.eigh(apart.T @ apart / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    want = ((table - sums / n) @ vectors / np.sqrt(values))[:, :4]
    got = got.sort_values(["vec_id", "component"])
    assert got.vec_id.tolist() == np.repeat(np.arange(500), 4).tolist() and set(got.n) == {n}
    white = got.whitened.to_numpy().reshape(-1, 4)
    np.testing.assert_allclose(white * np.sign((white * want).sum(0)), want, atol=1e-8)
    assert (got.deviation.to_numpy()[::4] == ((n * table - sums) ** 2).sum(1)).all()
    np.testing.assert_allclose(got.explained[:4], values[:4] / values.sum(), rtol=1e-9)
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9


def test_tables_without_variance(spark):
    white = lambda rows: whiten_vectors(spark.createDataFrame(rows, SCHEMA), Scratch(spark, "test")).collect()
    assert white([]) == white([(1, None, 1)]) == white([(1, [], 1)]) == white([(1, [4, 5], 1), (2, [4, 5], 1)]) == []
    flat = white([(1, [0, 7], 1), (2, [2, 7], 1)])  # one direction only
    assert [(r.component, abs(r.whitened), r.explained) for r in flat] == [(1, 1.0, 1.0)] * 2
    huge = white([(1, [0], 1), (2, [3_000_000_000], 1), (3, [10 ** 9], 1)])
    assert [r.deviation for r in sorted(huge)] == [None, None, 10 ** 18]
