"""Whitening against exact fractions and numpy's own covariance."""

import math
from fractions import Fraction

import numpy as np
import pytest

from claimpath.llm.whitening import fit, sound_vectors, whitened

ROWS = "vec_id long, embedding array<float>, n string"


def table(spark, vectors):
    rows = [(i, [float(c) for c in v], "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [], "x"), (902, [1.0, None, 2.0], "x"), (903, [1.0, float("nan"), 0.0], "x"),
           (904, [float("inf"), 0.0, 0.0], None)]
    return spark.createDataFrame(rows + odd, ROWS)


def whole(vectors):
    return np.array([[math.floor(1024 * float(np.float32(c))) + 100_000 for c in v] for v in vectors], object)


@pytest.mark.parametrize("scale,offset", [(1.0, 0.0), (0.01, 90.0), (3e6, -5.0)])
def test_whitened_vectors_match_exact_covariances(spark, scale, offset):
    rng = np.random.default_rng(3)
    mixed = rng.normal(size=(400, 3)) @ np.array([[3, 1, 0], [0, 1, .2], [0, 0, .1]]) * scale + offset
    mixed[7] = mixed[8]
    vectors = sound_vectors(table(spark, mixed))
    rows = whitened(vectors, fit(vectors)).collect()
    x = whole(mixed)
    n, sums = len(x), x.sum(axis=0)
    assert len(rows) == 3 * n and {r.n for r in rows} == {n}
    centred = [[Fraction(int(n * c - s), n) for c, s in zip(v, sums, strict=True)] for v in x]
    covariance = np.array([[float(sum(a[i] * a[j] for a in centred) / n) for j in range(3)] for i in range(3)])
    values, axes = np.linalg.eigh(covariance)
    plain = np.array(centred, float) @ axes[:, ::-1] / np.sqrt(values[::-1])
    got = np.zeros((n, 3))
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        deviation = int(sum((n * c - s) ** 2 for c, s in zip(x[r.vec_id], sums, strict=True)))
        assert r.deviation == (deviation if deviation < 2 ** 63 else None)
        assert math.isclose(r.explained, values[::-1][r.component - 1] / values.sum(), rel_tol=1e-9)
    assert np.allclose(got * np.sign((got * plain).sum(axis=0)), plain, atol=1e-6)
    measured = np.abs(got.T @ got / n - np.eye(3)).max()
    assert measured < 1e-6 and rows[0].identity_error < 1e-6


def test_directions_without_variance_are_left_out(spark):
    flat = sound_vectors(table(spark, [[1, 2, i % 5] for i in range(20)]))
    assert {r.component for r in whitened(flat, fit(flat)).collect()} == {1}
    one = sound_vectors(table(spark, [[1, 2, 3]]))
    assert whitened(one, fit(one)).count() == 0


def test_no_vectors_give_no_rows_and_mixed_lengths_an_error(spark):
    none = sound_vectors(table(spark, []))
    assert whitened(none, fit(none)).count() == 0
    with pytest.raises(ValueError, match="2 to 3 dimensions"):
        fit(sound_vectors(table(spark, [[1, 2], [1, 2, 3]])))
