"""Whitened embeddings against an eigenvalue decomposition of the covariance."""

import math

import numpy as np
import pytest

from feedloom.llm import whitening as P


def rows_of(spark, vectors: list) -> list:
    rows = [(i, v, i % 3, "x") for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int, component string")
    return P.whitened_components(table.repartition(3)).collect()


def check(rows: list, vectors: dict[int, list]) -> None:
    x = np.array([[math.floor(1024 * float(np.float32(c))) + 100_000 for c in v] for v in vectors.values()])
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    want = centred @ axes / np.sqrt(values)
    got = np.full(want.shape, np.nan)
    place = {vec_id: i for i, vec_id in enumerate(vectors)}
    for r in rows:
        i, k = place[r["vec_id"]], r["component"] - 1
        got[i, k] = r["whitened"]
        assert r["n"] == n and r["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums))
        assert r["explained"] == pytest.approx(values[k] / np.trace(centred.T @ centred / n), rel=1e-9)
        assert r["identity_error"] < 1e-9
    signs = np.sign((got * want).sum(axis=0))
    np.testing.assert_allclose(got * signs, want, atol=1e-6)


def test_components_are_those_of_the_covariance(spark):
    rng = np.random.default_rng(4)
    good = rng.normal(size=(400, 12)) * np.logspace(1.5, -1.5, 12) @ np.linalg.qr(rng.normal(size=(12, 12)))[0]
    odd = [None, [], [1.0] * 11 + [None], [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0, 2.0]]
    vectors = [list(map(float, v)) for v in good] + odd + [list(map(float, good[0]))]
    kept = {i: v for i, v in enumerate(vectors) if i < 400 or i == 406}
    rows = rows_of(spark, vectors)
    assert len(rows) == 8 * len(kept)
    check(rows, kept)


def test_columns_that_depend_on_each_other(spark):
    rng = np.random.default_rng(5)
    vectors = [[a, a, b, 3.0, a + b] for a, b in (rng.normal(size=(50, 2)) * 8).round(3).tolist()]
    rows = rows_of(spark, vectors)
    assert len(rows) == 250
    by_component = {k: [r["whitened"] for r in rows if r["component"] == k] for k in range(1, 6)}
    assert np.var(by_component[1]) == pytest.approx(1) and np.var(by_component[2]) == pytest.approx(1)
    assert set(by_component[5]) == {None}


def test_tables_with_few_vectors(spark):
    assert rows_of(spark, []) == [] and rows_of(spark, [None, [None]]) == []
    (row,) = rows_of(spark, [None, [2.5]])
    assert (row["component"], row["n"], row["deviation"], row["whitened"], row["explained"]) == (1, 1, 0, None, None)


def test_deviations_are_exact_or_null():
    x = np.array([[100_000, 3], [100_001, 4], [1 << 40, 5]])
    sums = np.array([200_001, 7])
    exact = [sum((10**6 * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]
    assert P._deviations(x, 10**6, sums) == [d if d < 2**63 else None for d in exact]
