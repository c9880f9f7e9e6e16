"""Whitened embeddings and the eigenvectors behind them, against numpy."""

import math

import numpy as np
import pytest

from skyledger.llm import whitening
from skyledger.llm.eigen import leading_eigenpairs

RANDOM = np.random.default_rng(7)
BASIS, _ = np.linalg.qr(RANDOM.normal(size=(12, 12)))


@pytest.mark.parametrize("matrix", [
    np.cov(RANDOM.normal(size=(300, 40)).T), np.cov(RANDOM.normal(size=(9, 40)).T), np.eye(6), np.zeros((4, 4)), np.ones((5, 5)),
    np.array([[2.0]]), np.array([[2.0, 1.0], [1.0, 2.0]]), np.diag([3.0, 3, 3, 1, 0]), BASIS @ np.diag([5.0] * 7 + [1.0] * 5) @ BASIS.T,
    np.cov((RANDOM.normal(size=(300, 20)) * np.geomspace(1, 1e-9, 20)).T) * 1e-200], ids=str)
def test_leading_eigenpairs(matrix):
    values, vectors = leading_eigenpairs(matrix, 8)
    size = np.abs(matrix).max() or 1
    assert np.allclose(values / size, np.linalg.eigvalsh(matrix)[::-1][:8] / size, atol=1e-13)
    assert np.allclose(matrix / size @ vectors.T, vectors.T * values / size, atol=1e-13)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-13)


def table(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors)), "id int, v array<double>")


def test_whitened_vectors_have_the_identity_as_covariance(spark):
    vectors = RANDOM.normal(size=(400, 6)) @ RANDOM.normal(size=(6, 6)) + 1e7
    rows = table(spark, vectors.tolist()).repartition(7)
    model = whitening.fit_whitening(rows, "v", 4)
    found = whitening.whiten(rows, "v", model)
    w = np.array([r.whitened for r in found.orderBy("id").collect()])
    assert np.allclose(np.cov(w.T, bias=True), np.eye(4), atol=1e-6)
    assert whitening.identity_error(found) < 1e-6
    centred = vectors - vectors.mean(axis=0)
    values, basis = np.linalg.eigh(centred.T @ centred / 400)
    expected = centred @ basis[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs(w), np.abs(expected), atol=1e-6) and np.isclose(model.total_variance, values.sum())


def test_unusable_vectors_are_left_out(spark):
    good = [[0.0, 1.0], [1.0, 0.0], [2.0, 5.0], [2.0, 5.0]]
    bad = [None, [], [None, 1.0], [math.nan, 1.0], [math.inf, 0.0], [1.0, -math.inf], [1e300, 0.0], [1.0, 2.0, 3.0]]
    rows = table(spark, good + bad).withColumnRenamed("id", "Whitened")
    model = whitening.fit_whitening(rows, "v")
    assert (model.rows, model.sums.tolist()) == (4, [5.0, 11.0])
    found = whitening.whiten(rows, "v", model)
    assert found.columns == ["v", "whitened"] and found.count() == 4


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_without_variance_there_are_no_components(spark, vectors):
    rows = table(spark, vectors)
    found = whitening.whiten(rows, "v", whitening.fit_whitening(rows, "v"))
    assert [r.whitened for r in found.collect()] == [[] for v in vectors if v]
    assert whitening.identity_error(found) == 0
