"""Whitening and its eigenvectors against numpy on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from diskpulse.llm import whitening
from diskpulse.llm.symmetric_eigen import leading_eigen

_MIXED = np.linalg.qr(np.random.default_rng(2).standard_normal((40, 40)))[0]
_PLAIN = np.random.default_rng(3).standard_normal((40, 90))
MATRICES = {
    "one": np.array([[3.0]]),
    "two": np.array([[2.0, -1.0], [-1.0, 2.0]]),
    "plain": _PLAIN @ _PLAIN.T,
    "large numbers": 1e12 * _PLAIN @ _PLAIN.T,
    "equal eigenvalues": _MIXED @ np.diag([5.0] * 10 + [3.0] * 20 + [1.0] * 10) @ _MIXED.T,
    "close eigenvalues": _MIXED @ np.diag(1 + 1e-9 * np.arange(40)) @ _MIXED.T,
    "graded": _MIXED @ np.diag(10.0 ** -np.arange(40)) @ _MIXED.T,
    "diagonal": np.diag(np.arange(40.0)),
    "identity": np.eye(40),
    "zeros": np.zeros((6, 6)),
    "two blocks": np.kron(np.eye(2), np.array([[4.0, 1.0], [1.0, 3.0]])),
}


@pytest.mark.parametrize("name", MATRICES)
def test_eigenvectors(name):
    matrix = MATRICES[name]
    values, vectors = leading_eigen(matrix, 32)
    scale = max(np.abs(matrix).max(), 1e-9)
    assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:32], abs=1e-13 * scale * len(matrix))
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * scale * len(matrix)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13


def rows(spark, vectors, ids=None):
    table = [(i, v, "x", 0.5) for i, v in zip(ids or range(len(vectors)), vectors, strict=True)]
    # Columns named like those of the result stay out of the way.
    frame = spark.createDataFrame(table, "key long, embedding array<double>, vector string, whitened double")
    return whitening.usable_vectors(frame.repartition(5), "key", "embedding")


def test_whitened_vectors_equal_numpy(spark):
    rng = np.random.default_rng(4)
    values = np.round(rng.standard_normal((300, 9)) @ rng.standard_normal((9, 9)) * 50) + 1_000_000
    vectors = rows(spark, values.tolist())
    model = whitening.fit(vectors, 4)
    found = whitening.whiten(vectors, model)
    got = np.array([r.whitened for r in found.orderBy("id").collect()])
    spread, directions = np.linalg.eigh(np.cov((values - 1_000_000).T, bias=True))
    want = (values - values.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(spread[::-1][:4])
    assert model.n == 300 and model.sums.tolist() == values.sum(axis=0).tolist()
    assert np.abs(got) == pytest.approx(np.abs(want), abs=1e-9)
    assert model.explained == pytest.approx(spread[::-1][:4] / spread.sum(), rel=1e-10)
    assert whitening.identity_error(found, 4) < 1e-10
    assert whitening.fit(rows(spark, values[::-1].tolist()), 4).variances.tolist() == model.variances.tolist()


def test_unusable_vectors_are_left_out(spark):
    sound = [[float(i), float(i * i % 7)] for i in range(10)]
    odd = [None, [1.0, None], [float("nan"), 1.0], [1.0, float("inf")], [], [1.0, 2.0, 3.0]]
    vectors = rows(spark, sound + odd + sound[:1], [*range(15), None, 0])
    model = whitening.fit(vectors, 32)
    found = whitening.whiten(vectors, model).collect()
    assert sorted(r.id for r in found) == [0, *range(10)]
    assert model.n == 11 and {len(r.whitened) for r in found} == {2}


def test_directions_without_variance_have_no_component(spark):
    vectors = rows(spark, [[float(i), 2.0 * i, 7.0] for i in range(20)])
    assert len(whitening.fit(vectors, 3).variances) == 1
    same = rows(spark, [[1.0, 2.0]] * 4)
    assert [r.whitened for r in whitening.whiten(same, whitening.fit(same, 2)).collect()] == [[]] * 4


def test_an_empty_table(spark):
    vectors = rows(spark, [[1.0]]).limit(0)
    model = whitening.fit(vectors, 3)
    assert model.n == 0 and whitening.whiten(vectors, model).collect() == []
