"""Whitened embeddings against a dense computation. All vectors are made up for the tests."""

import numpy as np
import pytest

from paysight.llm import whitening

VECTORS = "vec_id bigint, embedding array<float>, label int, n string, component string"


@pytest.mark.parametrize("size", [1, 5, 40, 300])
def test_eigenvectors_of_close_and_equal_values(size):
    random_ = np.random.default_rng(size)
    turn = np.linalg.qr(random_.normal(size=(size, size)))[0]
    values = np.sort(np.round(random_.uniform(0, 3, size), 2))[::-1]  # some are equal
    matrix = turn * values @ turn.T
    found, vectors = whitening.leading_eigenvectors(lambda block: matrix @ block, size, 16)
    assert found == pytest.approx(values[:16], abs=1e-12)
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-11


def test_minimal_residuals_solve_indefinite_systems():
    random_ = np.random.default_rng(2)
    turn = np.linalg.qr(random_.normal(size=(8, 8)))[0]
    matrix = turn * np.array([-4, -2, -1, 1, 2, 3, 5, 9]) @ turn.T
    right = random_.normal(size=(8, 3))
    found = whitening.minimal_residuals(lambda block: matrix @ block, right, steps=8)
    assert np.abs(matrix @ found - right).max() < 1e-9


def test_whitening_matches_a_dense_computation(spark):
    random_ = np.random.default_rng(5)
    points = (random_.normal(size=(400, 20)) * np.linspace(3, 0.5, 20)).astype(np.float32)
    rows = [(i, [float(c) for c in p]) for i, p in enumerate(points)]
    rows += [(900, rows[0][1]), (0, rows[0][1]), (None, rows[1][1])]
    odd = [(901, None), (902, []), (903, [1.0] * 19 + [None]), (904, [float("nan")] * 20), (905, [float("inf")] * 20), (906, [1.0])]
    frame = spark.createDataFrame([(*r, 1, "clash", "clash") for r in rows + odd], VECTORS).repartition(3)
    found = whitening.whitened(frame).toPandas()

    x = np.floor(64 * points.astype(float)).astype(np.int64) + 1_000_000
    n = len(np.unique(x, axis=0))
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    assert len(found) == 16 * len(rows) and set(found["n"]) == {n}
    assert found["identity_error"].max() < 1e-9
    one = found[found["vec_id"] < 400].drop_duplicates(["vec_id", "component"]).sort_values(["vec_id", "component"])
    got = one["whitened"].to_numpy().reshape(400, 16)
    want = (x - x.mean(axis=0)) @ axes / np.sqrt(values)
    assert np.abs(np.abs(got) - np.abs(want)).max() < 1e-7
    assert one["explained"].to_numpy()[:16] == pytest.approx(values / np.trace(np.cov(x.T, bias=True)))
    deviation = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert (one["deviation"].to_numpy().reshape(400, 16) == deviation[:, None]).all()


def test_vectors_without_variance_have_no_components(spark):
    assert whitening.whitened(spark.createDataFrame([], VECTORS)).count() == 0
    equal = [(i, [1.0, 2.0], 1, "", "") for i in range(3)]
    assert whitening.whitened(spark.createDataFrame(equal, VECTORS)).count() == 0
    line = [(i, [float(i), 2.0 * i, 1e30], 1, "", "") for i in range(5)]
    assert {r.component for r in whitening.whitened(spark.createDataFrame(line, VECTORS)).collect()} == {1}
