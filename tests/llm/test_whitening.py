"""Whitened embeddings against numpy's own covariance, on small vectors made up for the test."""

import math
import random

import numpy as np
import pytest

from retailflow.llm.whitening import SCALE, SHIFT, components_of, covariance, exact_squares, fit_whitening, whiten

SCHEMA = "vec_id long, embedding array<float>, given int, whitened string"


def codes(vectors):
    return np.unique(np.floor(np.array(vectors, float) * SCALE).astype(np.int64) + SHIFT, axis=0)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    made = (rng.normal(size=(300, 4)) @ rng.normal(size=(4, 5)) + rng.normal(size=(300, 5)) * 0.3).astype(np.float32)
    return np.c_[made, np.full(300, 2.5, np.float32)].tolist()  # the last dimension is constant


def test_components_are_uncorrelated_and_of_variance_one(spark, vectors):
    odd = [None, [], [None] * 6, [math.nan] + [0.0] * 5, [math.inf] + [0.0] * 5, [1.0, 2.0]]
    rows = [(i, v, 1, "x") for i, v in enumerate([*vectors, *[vectors[0]] * 200, *odd])]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA)
    x = codes(vectors)
    model = fit_whitening(df)
    assert model.n == len(x) and model.sums == x.sum(0).tolist() and len(model.values) == 5
    expected = np.cov((x - x.mean(0)).T, bias=True)
    assert np.allclose(model.values, np.linalg.eigvalsh(expected)[::-1][:5]) and model.identity_error < 1e-9
    found = whiten(df, model).collect()
    assert sorted(r.vec_id for r in found) == list(range(500)) and found[0].given == 1
    own = {r.vec_id: r for r in found}
    assert own[0].whitened == own[499].whitened
    for i in range(0, 300, 50):
        code = np.floor(np.array(vectors[i], float) * SCALE).astype(int) + SHIFT
        assert int(own[i].deviation) == sum((model.n * int(a) - s) ** 2 for a, s in zip(code, model.sums))
        assert np.allclose(np.array(own[i].whitened), (code - x.mean(0)) @ model.vectors / np.sqrt(model.values))


def test_squares_are_exact_beyond_a_long():
    rows = np.array([[2**40, 3, -1], [-(2**41), 5, 7], [11, -13, 2**39]])
    exact = [[int(v) for v in r] for r in rows]
    found = exact_squares(rows)
    for i in range(3):
        for j in range(i, 3):
            assert found[i, j] == sum((r[i] + r[j] if i != j else r[i]) ** 2 for r in exact)
    assert np.allclose(covariance(3, [int(s) for s in rows.sum(0)], found), np.cov(rows.T.astype(float), bias=True))


def test_without_variance_there_are_no_components(spark):
    for rows in ([], [(1, None, 1, "x")], [(1, [1.0, 2.0], 1, "x"), (2, [1.0, 2.0], 1, "x")]):
        df = spark.createDataFrame(rows, SCHEMA)
        assert components_of(df).count() == 0
        assert whiten(df, fit_whitening(df)).columns == ["vec_id", "embedding", "given", "whitened", "deviation"]
