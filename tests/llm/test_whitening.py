"""Whitened embeddings against an eigendecomposition of the whole covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest

from crashlens.llm.whitening import leading_eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<float>, x string, n int"


def expected(vectors: list[list[float]], count: int) -> tuple:
    x = np.floor(np.array(vectors, np.float32).astype(float) * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    away = (fit - fit.mean(0)) if len(fit) else fit
    values, directions = np.linalg.eigh(away.T @ away / len(fit))
    values, directions = values[::-1][:count], directions[:, ::-1][:, :count]
    return x, fit, values, directions, values / np.trace(away.T @ away / len(fit))


@pytest.mark.parametrize("length", [5, 70])
def test_components_are_those_of_the_covariance_matrix(spark, length):
    rng = np.random.default_rng(length)
    vectors = (rng.standard_normal((300, length)) * np.linspace(1, 2, length)).round(3).tolist()
    vectors += vectors[:40] + [vectors[0]] * 50
    rows = [(i, v, "other", 1) for i, v in enumerate(vectors)]
    rows += [(-1, None, "", 0), (-2, [None] * length, "", 0), (-3, [float("nan")] * length, "", 0), (-4, [float("inf")] * length, "", 0), (-5, [1.0], "", 0)]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), count=4).collect()
    x, fit, values, directions, explained = expected(vectors, 4)
    assert len(got) == 4 * len(vectors)
    found = np.zeros((len(vectors), 4))
    for r in got:
        found[r.vec_id, r.component - 1] = r.whitened
        assert r.n == len(fit) and r.identity_error < 1e-9
        assert r.explained == pytest.approx(explained[r.component - 1], rel=1e-9)
        assert r.deviation == sum(int(y) ** 2 for y in len(fit) * x[r.vec_id] - fit.sum(0))
    plain = (x - fit.mean(0)) @ directions / np.sqrt(values)
    signs = np.sign((plain * found).sum(0))
    np.testing.assert_allclose(found * signs, plain, atol=1e-7)


def test_a_flat_spectrum_and_a_steep_one():
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.standard_normal((90, 90)))[0]
    for values in (np.linspace(60, 50, 90), 2.0 ** -np.arange(90), np.r_[400, 130, np.linspace(69, 48, 88)]):
        v = turn * values @ turn.T
        found, directions = leading_eigenvectors(lambda q, v=v: v @ q, 90, v.trace(), 8)
        np.testing.assert_allclose(found, values[:8], rtol=1e-9)
        np.testing.assert_allclose(np.abs(np.diag(directions.T @ turn[:, :8])), 1, atol=1e-9)


def test_tables_without_spread_give_no_rows(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0], "", 1), (2, [1.0, 2.0], "", 1)], SCHEMA)).count() == 0


def test_entries_of_any_size(spark):
    rows = [(1, [1e9, 0.0], "", 1), (2, [0.0, 1.0], "", 1), (3, [3e38, 0.0], "", 1)]
    got = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.vec_id for r in got} == {1, 2} and {r.deviation for r in got} == {None}
