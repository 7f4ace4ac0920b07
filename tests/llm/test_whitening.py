"""Whitened vectors against a plain computation, and eigenvectors against their definition."""

import math

import numpy as np
import pytest

from textmill.llm import eigen, whitening

KINDS = "vec_id long, embedding array<float>, label int, component int"


def matrices():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 24)) * np.linspace(5, 0.1, 24)
    yield x.T @ x
    turn = np.linalg.qr(rng.normal(size=(20, 20)))[0]
    yield turn @ np.diag([9.0] * 5 + [9 - 1e-9] * 3 + [4.0] * 6 + [1e-6] * 6) @ turn.T  # clusters of equal values
    yield np.diag(np.arange(10.0))
    yield np.eye(6)
    yield np.outer(np.arange(5.0), np.arange(5.0))
    yield np.array([[2.0]])
    yield np.array([[2.0, 1.0], [1.0, 2.0]]) * 1e-12
    yield np.zeros((4, 4))


@pytest.mark.parametrize("matrix", list(matrices()))
def test_leading_eigenvectors(matrix):
    count, size = min(16, len(matrix)), max(np.abs(matrix).max(), 1e-300)
    values, vectors = eigen.leading_eigenvectors(matrix, count)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:count], atol=1e-13 * size * len(matrix), rtol=1e-12)
    assert np.abs(vectors @ vectors.T - np.eye(count)).max() < 1e-12
    assert np.abs(matrix @ vectors.T - vectors.T * values).max() < 1e-12 * size * len(matrix)


def test_values_equal_those_of_a_plain_computation(spark):
    rng = np.random.default_rng(3)
    base = np.float32(rng.normal(size=(300, 20)) @ np.diag(np.linspace(2, 0.5, 20)))
    rows = [(i, v.tolist(), None, 5) for i, v in enumerate(base)]
    rows += rows[:50] + [(1000 + i, base[0].tolist(), 1, None) for i in range(200)] + [(None, base[1].tolist(), 1, None)]
    odd = [(900, None, 1, 0), (901, [], 1, 0), (902, [None] * 20, 1, 0), (903, [math.nan] * 20, 1, 0), (904, [-math.inf] * 20, 1, 0)]
    out = whitening.whiten(spark.createDataFrame(rows + odd, KINDS).repartition(5), 16, 64, 1_000_000).toPandas()
    assert len(out) == 16 * len(rows)

    every = [[math.floor(64 * c) + 1_000_000 for c in r[1]] for r in rows]
    different = np.array(sorted(set(map(tuple, every))))
    n, sums = len(different), different.sum(0)
    centred = different - different.mean(0)
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    assert (out["n"] == n).all()
    assert out["identity_error"].nunique() == 1
    assert out["identity_error"].max() < 1e-9
    out = out.sort_values(["vec_id", "component"], kind="stable")
    for k in range(1, 17):
        own = out[out["component"] == k]
        assert np.allclose(own["explained"], values[-k] / np.trace(covariance))
        by_id = {r[0]: (np.array(x) - different.mean(0)) @ vectors[:, -k] / math.sqrt(values[-k]) for r, x in zip(rows, every, strict=True) if r[0] is not None}
        known = own[own["vec_id"].notna()]
        wanted = np.array([by_id[i] for i in known["vec_id"]])
        assert min(np.abs(known["whitened"] - wanted).max(), np.abs(known["whitened"] + wanted).max()) < 1e-8
    deviations = {r[0]: sum((n * c - int(s)) ** 2 for c, s in zip(x, sums, strict=True)) for r, x in zip(rows, every, strict=True)}
    first = out[(out["component"] == 1) & out["vec_id"].notna()]
    assert [deviations[i] for i in first["vec_id"]] == first["deviation"].tolist()


def test_tables_with_few_different_vectors(spark):
    table = lambda vectors: spark.createDataFrame([(i, v, 0, 0) for i, v in enumerate(vectors)], KINDS)
    assert whitening.whiten(table([[1.0, 2.0]])).count() == 0
    assert whitening.whiten(table([[1.0, 2.0]]).limit(0)).count() == 0
    line = whitening.whiten(table([[1.0, 2.0], [2.0, 4.0], [3.0, 6.0]])).collect()
    assert [r["component"] for r in line] == [1, 1, 1]
    assert all(abs(r["explained"] - 1) < 1e-12 for r in line)


def test_deviations_that_do_not_fit_are_null():
    model = whitening.Whitening(10**9, np.array([10**9 * 5 + 1]), np.empty(0), np.empty((0, 1)), np.empty(0))
    assert model.deviations(np.array([[5], [6], [1000]])).to_pylist() == [1, (10**9 - 1) ** 2, None]
