"""Whitening against numpy's eigenvectors, on small invented vectors."""

import numpy as np
import pytest

from fleetpulse.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, component string"  # extra columns whose names clash


def _frame(spark, vectors):
    return spark.createDataFrame([(k, v, "x", None) for k, v in vectors], SCHEMA)


def _check(rows, vectors, components):
    x = np.floor(1024 * np.array([v for _, v in vectors], dtype=np.float32).astype(float)) + 100_000
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    values, directions = values[::-1], directions[:, ::-1]
    assert len(rows) == len(vectors) * components
    exact = [sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0), strict=True)) for row in x]
    of = {k: i for i, (k, _) in enumerate(vectors)}
    got = np.zeros((len(x), components))
    for r in rows:
        i = of[r.vec_id]
        got[i, r.component - 1] = r.whitened
        assert (r.n, int(r.deviation)) == (len(x), exact[i])
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9) and r.identity_error < 1e-9
    want = centred @ directions[:, :components] / np.sqrt(values[:components])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-8)
    assert np.allclose(np.abs((got * want).sum(axis=0)), len(x))  # one sign for all rows


@pytest.mark.parametrize("width", [3, 12, 70])
def test_matches_eigenvectors(spark, width):
    rng = np.random.default_rng(width)
    vectors = [(k, v.tolist()) for k, v in enumerate(rng.standard_normal((300, width)) * np.linspace(1, 2, width) + 5)]
    _check(whitening.whiten(_frame(spark, vectors)).collect(), vectors, min(width, 8))


def test_odd_rows_are_left_out(spark):
    rng = np.random.default_rng(1)
    vectors = [(k, v.tolist()) for k, v in enumerate(rng.standard_normal((50, 10)))]
    odd = [(100, None), (101, [1.0] * 9 + [None]), (102, [float("nan")] * 10), (103, [float("inf")] + [0.0] * 9), (104, []), (105, [1.0, 2.0])]
    _check(whitening.whiten(_frame(spark, vectors + odd)).collect(), vectors, 8)


def test_repeated_rows_and_null_ids_stay(spark):
    rng = np.random.default_rng(2)
    vectors = [(k, v.tolist()) for k, v in enumerate(rng.standard_normal((20, 4)))]
    rows = whitening.whiten(_frame(spark, [*vectors, vectors[0], (None, vectors[1][1])])).collect()
    assert len(rows) == 22 * 4 and {r.n for r in rows} == {22}
    assert sum(r.vec_id is None for r in rows) == 4


def test_without_variance(spark):
    assert whitening.whiten(_frame(spark, [])).count() == 0
    assert whitening.whiten(_frame(spark, [(1, None)])).count() == 0
    assert whitening.whiten(_frame(spark, [(k, [1.0, 2.0]) for k in range(5)])).count() == 0
    line = [(k, [float(k), 2.0 * k, 1.0]) for k in range(5)]
    _check(whitening.whiten(_frame(spark, line)).collect(), line, 1)


def test_deviation_beyond_64_bits(spark):
    line = [(k, [float(k % 2) * 2**30, float(k)]) for k in range(40)]
    _check(whitening.whiten(_frame(spark, line)).collect(), line, 1)  # the other's variance is lost in rounding
