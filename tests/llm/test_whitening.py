"""Whitened embeddings against the covariance of all vectors, on made-up ones."""

import math

import numpy as np
import pytest

from coursepulse.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, key string, x int"


def made_vectors(n=60, size=5):
    random = np.random.default_rng(4)
    vectors = (random.normal(size=(n, size)) @ random.normal(size=(size, size))).astype(np.float32).tolist()
    return vectors + [vectors[0]] * 40 + [vectors[1]] * 3  # one vector has over a third of all rows


def expected(vectors, weighted=True):
    x = np.floor(64 * np.array(vectors, float)).astype(int) + 1_000_000
    fit = x if weighted else np.unique(x, axis=0)
    apart = fit - fit.sum(axis=0) / len(fit)
    spread, axes = np.linalg.eigh(apart.T @ apart / len(fit))
    return x, fit, spread[::-1], axes[:, ::-1]


@pytest.mark.parametrize("weighted", [True, False])
def test_whitened_vectors(spark, weighted):
    vectors = made_vectors()
    odd = [None, [], [1.0, None, 2.0, 3.0, 4.0], [math.nan] * 5, [1.0, 2.0, math.inf, 0.0, 0.0], [1.0, 2.0]]
    rows = [(i, v, "own", i) for i, v in enumerate(vectors + odd)]
    table = spark.createDataFrame([*rows, (None, vectors[5], None, None)], SCHEMA)
    vectors = [*vectors, vectors[5]]
    x, fit, spread, axes = expected(vectors, weighted)
    found = whitening.whitened(table, components=4, weighted=weighted).collect()
    assert len(found) == 4 * len(vectors) and {r.n for r in found} == {len(fit)}
    place = {None: len(vectors) - 1}
    sign = {}
    for r in found:
        i, k = place.get(r.vec_id, r.vec_id), r.component - 1
        assert r.deviation == sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(x[i], fit.sum(axis=0)))
        value = (x[i] - fit.sum(axis=0) / len(fit)) @ axes[:, k] / math.sqrt(spread[k])
        sign.setdefault(k, np.sign(value * r.whitened))
        assert r.whitened == pytest.approx(sign[k] * value, abs=1e-9)
        assert r.explained == pytest.approx(spread[k] / spread.sum()) and r.identity_error < 1e-9


def test_no_direction_no_components(spark):
    same = spark.createDataFrame([(i, [0.5, 0.25], "", 0) for i in range(9)], SCHEMA)
    assert whitening.whitened(same).count() == 0
    assert whitening.whitened(same.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [i / 8, 0.25], "", 0) for i in range(9)], SCHEMA)
    assert {r.component for r in whitening.whitened(line).collect()} == {1}


def test_deviations_beyond_a_long():
    x = np.array([[2**40, 0], [3, 4]])
    assert whitening._deviations(x, 10, np.array([0, 0])) == [None, 2500]
