"""Whitened components against a dense eigendecomposition, on small made-up vectors."""

import math

import numpy as np
import pytest

from tickline.llm.eigenpairs import leading_eigenpairs, minres
from tickline.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def matrix(values, seed=3):
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return turn * np.array(values, float) @ turn.T


@pytest.mark.parametrize(
    "values",
    [
        [5.0],
        [3, 2, 1],
        np.r_[100, 99.9, 99.8, 99.7, 99.6, np.linspace(99, 1, 195)],
        np.r_[9, 9, 9, 9, 9, np.ones(60)],
        np.r_[4, 1, np.zeros(40)],
        np.geomspace(1e6, 1e-6, 120),
    ],
)
def test_eigenpairs_to_double_precision(values):
    a = matrix(values)
    found, vectors = leading_eigenpairs(lambda x: a @ x, len(a), 4)
    want = np.sort(values)[::-1][:4]
    assert np.allclose(found, want, rtol=0, atol=1e-12 * want[0])
    assert np.linalg.norm(a @ vectors - vectors * found, axis=0).max() <= 1e-12 * want[0]
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)


def test_minres_solves_indefinite_equations():
    a = matrix(np.r_[np.linspace(-3, -1, 10), np.linspace(1, 4, 10)])
    right = np.random.default_rng(1).standard_normal((20, 3))
    right[:, 1] = 0
    assert np.allclose(a @ minres(lambda x: a @ x, right, 60, 1e-13), right, atol=1e-10)


def made_up_rows():
    draw = np.random.default_rng(5)
    vectors = (draw.standard_normal((60, 6)) * [4, 3, 2, 1, 0.5, 0.1]).tolist()
    odd = [None, [1.0] * 5 + [None], [math.inf] + [0.0] * 5, [math.nan] * 6, [1.0, 2.0], [], [-0.0] * 6, [0.0] * 6]
    return [(k, v, "clash") for k, v in enumerate(vectors + vectors[:1] * 40 + odd)] + [(3, vectors[7], None), (None, vectors[8], None)]


def test_whitening_equals_dense_decomposition(spark):
    rows = made_up_rows()
    got = whiten(spark.createDataFrame(rows, SCHEMA))
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    x = {}
    for k, v, _ in rows:
        if v is not None and len(v) == 6 and all(c is not None and math.isfinite(c) for c in v):
            x.setdefault(k, []).append([math.floor(256 * float(np.float32(c))) for c in v])
    fitted = np.array(sorted({tuple(v) for vs in x.values() for v in vs}))
    n, centred = len(fitted), fitted - fitted.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    want = sorted(
        (-1 if k is None else k, c + 1, n, sum((n * a - int(s)) ** 2 for a, s in zip(v, fitted.sum(0))), round(abs((np.array(v) - fitted.mean(0)) @ vectors[:, c]) / math.sqrt(values[c]), 8), round(values[c] / values.sum(), 8))
        for k, vs in x.items()
        for v in vs
        for c in range(4)
    )
    collected = got.collect()
    assert sorted((-1 if r[0] is None else r[0], r[1], r[2], r[3], round(abs(r[4]), 8), round(r[5], 8)) for r in collected) == want
    assert max(r.identity_error for r in collected) < 1e-12


def test_signs_agree_over_all_rows(spark):
    rows = [(k, [float(k), 2.0 * k], None) for k in range(9)]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).orderBy("vec_id").collect()
    assert {r.component for r in got} == {1}  # the points lie on a line
    steps = np.diff([r.whitened for r in got])
    assert (steps > 0).all() or (steps < 0).all()


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, [1.0, 2.0], None)] * 3, [(1, [], None)]])
def test_nothing_to_whiten_gives_no_rows(spark, rows):
    assert whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_squares_beyond_a_long_are_null(spark):
    rows = [(k, [1e15 * k, 1.0], None) for k in range(3)]
    assert [r.deviation for r in whiten(spark.createDataFrame(rows, SCHEMA)).where("vec_id = 0").collect()] == [None]
