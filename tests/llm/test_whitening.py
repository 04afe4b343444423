"""Whitened components against an eigendecomposition of the whole covariance."""

import math

import numpy as np

from ledgerline.llm import whitening
from ledgerline.llm.whitening import rank_one_update, whiten


def table(spark, vectors, parts=5):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], i) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int").repartition(parts)


def check(rows, vectors, used, components):
    x = np.floor(1024 * np.array([vectors[i] for i in used], float)).astype(np.int64) + 100000
    n, centred = len(x), x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    assert len(rows) == n * components and {r.vec_id for r in rows} == set(used)
    deviation = ((n * x - x.sum(0)) ** 2).sum(1)
    want = centred @ axes[:, :components] / np.sqrt(values[:components])
    got = np.zeros((n, components))
    for r in rows:
        at = used.index(r.vec_id)
        got[at, r.component - 1] = r.whitened
        assert r.n == n and r.deviation == deviation[at] and r.identity_error < 1e-9
        assert math.isclose(r.explained, values[r.component - 1] / values.sum(), rel_tol=1e-9)
    got *= np.sign((got * want).sum(0))
    assert np.abs(got - want).max() < 1e-7


def test_components_equal_those_of_the_covariance(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    rng = np.random.default_rng(4)
    vectors = list(rng.normal(size=(300, 12)) * np.linspace(0.1, 1, 12))
    vectors += [vectors[3]] * 150  # one vector holds a third of the rows
    odd = {7: None, 20: [1.0] * 11 + [None], 30: [1.0] * 11 + [math.nan], 40: [math.inf] * 12, 50: [1.0, 2.0], 60: [], 70: [1e30] * 12}
    for at, vector in odd.items():
        vectors[at] = vector
    used = [i for i in range(len(vectors)) if i not in odd]
    check(whiten(table(spark, vectors)).collect(), vectors, used, 8)


def test_few_and_flat_vectors(spark):
    assert whiten(table(spark, [[1.0, 2.0]]).limit(0)).count() == 0
    assert whiten(table(spark, [None, [], [math.nan]])).count() == 0
    assert whiten(table(spark, [[1.0, 2.0]] * 4)).count() == 0
    line = [[i, 2 * i, 5.0] for i in range(6)]
    check(whiten(table(spark, line)).collect(), line, list(range(6)), 1)


def test_a_poor_start_is_refined(spark):
    vectors = np.random.default_rng(2).normal(size=(200, 20)) * np.linspace(1, 2, 20)
    rows = table(spark, vectors).select("embedding")
    spectrum = whitening.joint_spectrum(rows, 20)
    exact, _ = whitening.leading_components(rows, spectrum, 3)
    spectrum.vectors = np.eye(20)
    values, axes = whitening.leading_components(rows, spectrum, 3)
    assert np.allclose(values, exact, rtol=1e-11) and np.allclose(axes @ axes.T, np.eye(3), atol=1e-12)


def test_updates_with_equal_and_untouched_directions():
    rng = np.random.default_rng(1)
    values, vectors, matrix = np.zeros(6), np.eye(6), np.zeros((6, 6))
    for turn in range(200):
        change = rng.integers(-2, 3, 6) * (np.arange(6) != turn % 6)
        weight = float(rng.integers(0, 3))
        values, vectors = rank_one_update(values, vectors, change.astype(float), weight)
        matrix = matrix + weight * np.outer(change, change)
        assert (np.diff(values) >= 0).all()
        assert np.abs(vectors @ vectors.T - np.eye(6)).max() < 1e-12
        assert np.abs(vectors.T * values @ vectors - matrix).max() < 1e-12 * max(1, np.abs(matrix).max())
