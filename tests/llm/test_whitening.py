import math
import random

import numpy as np
import pytest

from wayfarer.llm.whitening import jacobi, pivoted_cholesky, whiten


def plain(rows, components=4):
    """All vectors in one array, eigenvectors by NumPy."""
    rows = [(i, [math.floor(256 * float(np.float32(c))) for c in v]) for i, v in rows]
    fit = np.array(sorted({tuple(x) for _, x in rows}))
    n, sums = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    out = {}
    for i, x in rows:
        deviation = sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums))
        for k in range(components):
            e, v = values[-k - 1], vectors[:, -k - 1]
            out[i, k + 1] = (n, deviation, (np.array(x) - sums / n) @ v / math.sqrt(e), e / np.trace(covariance))
    return out


def made_up_vectors(width, n):
    r = np.random.default_rng(width)
    mixed = r.normal(size=(n, width)) * np.linspace(1, 0.1, width) @ r.normal(size=(width, width)) + r.normal(size=width)
    return [(i, mixed[i % (n - 20)].tolist()) for i in range(n)]


@pytest.mark.parametrize("width", [4, 7, 32])
def test_equals_whitening_in_one_place(spark, width):
    rows = made_up_vectors(width, 300)
    odd = [(900, None), (901, [None] * width), (902, [math.nan] * width), (903, [math.inf] * width), (904, []), (905, [1.0])]
    got = whiten(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(4)).collect()
    want = plain(rows)
    assert len(got) == len(want)
    signs = {k: math.copysign(1, sum(r.whitened * want[r.vec_id, k][2] for r in got if r.component == k)) for k in range(1, 5)}
    for r in got:
        n, deviation, whitened, explained = want[r.vec_id, r.component]
        assert (r.n, r.deviation) == (n, deviation)
        assert r.whitened * signs[r.component] == pytest.approx(whitened, abs=1e-9)
        assert r.explained == pytest.approx(explained, rel=1e-12) and 0 <= r.identity_error < 1e-9


def test_factor_and_eigenvalues_of_any_rank():
    r = np.random.default_rng(1)
    for width, rank in [(1, 1), (5, 2), (6, 6), (9, 4), (40, 33)]:
        half = r.normal(size=(width, rank)) * 10.0 ** r.integers(-3, 3, rank)
        factor = pivoted_cholesky(half @ half.T)
        assert factor.shape[1] <= rank and np.allclose(factor @ factor.T, half @ half.T)
        values, vectors = jacobi(factor)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-10)
        assert np.allclose(vectors * values @ vectors.T, half @ half.T)


def test_fewer_components_than_asked_for(spark):
    line = [(i, [float(i), 2.0 * i, 0.0]) for i in range(5)]
    got = whiten(spark.createDataFrame(line, "vec_id long, embedding array<double>")).collect()
    assert [(r.component, r.n) for r in got] == [(1, 5)] * 5
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect() == []


def test_repeated_ids_extra_columns_and_deviation_beyond_a_bigint(spark):
    r = random.Random(1)
    rows = [(1, [r.random() * 1e9, r.random() * 1e9], i) for i in range(9)] + [(None, [0.5, 0.5], 9)]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int")).collect()
    assert len(got) == 20 and {r.deviation for r in got} == {None}
