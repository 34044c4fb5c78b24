"""Whitening against exact integer sums in plain Python."""

from __future__ import annotations

import numpy as np
import pytest

from starsift.llm.whitening import scatter, spectrum, whiten


@pytest.mark.parametrize("spread", [1, 100, 1 << 40, 1 << 62])
def test_bit_planes_give_exact_products(spread):
    rng = np.random.default_rng(5)
    x = rng.integers(-spread, spread, (777, 5))
    x[:, 3] = 1_000_000  # a dimension without spread has no planes
    sums, products = scatter(x)
    whole = x.astype(object)
    assert (sums == whole.sum(axis=0)).all()
    assert (products == whole.T @ whole).all()


def test_small_eigenvalues_keep_their_digits():
    turn = np.array([[3, 4, 0], [-4, 3, 0], [0, 0, 5]], object)  # rows of length 5
    exact = [10**22, 70 * 10**3, 3]
    matrix = sum(e * np.outer(row, row) for e, row in zip(exact, turn))
    values, vectors = spectrum(matrix, 25, 3)
    assert np.allclose(values, [float(e) for e in exact], rtol=1e-9)
    assert np.allclose(np.abs(vectors.T @ turn.astype(float).T / 5), np.eye(3), atol=1e-12)


def test_whitened_rows(spark):
    rng = np.random.default_rng(6)
    base = (rng.normal(size=(400, 20)) @ rng.normal(size=(20, 20)) * 9).astype(int) + 1_000_000
    base[:, 7] = base[:, 3]  # fewer directions than dimensions
    base[11, 5] = 6 * 10**10
    rows = [(i, v.tolist()) for i, v in enumerate(base)] + [(1000 + i, base[4].tolist()) for i in range(300)]
    rows += [(None, base[9].tolist()), (4, base[4].tolist())]
    odd = [(5000, []), (5001, [1, 2])]
    got = whiten(spark.createDataFrame(rows + odd, "vec_id long, x array<long>")).toPandas()
    assert len(got) == 16 * len(rows)

    x = base.astype(object)
    n, sums = len(x), x.sum(axis=0)
    scaled = n * (x.T @ x) - np.outer(sums, sums)
    covariance = np.array([[int(v) / n**2 for v in row] for row in scaled])
    of = {i: int(sum((n * np.array(v, object) - sums) ** 2)) for i, v in rows if i is not None}
    assert all(int(r.deviation) == of[r.vec_id] for r in got[got.vec_id.notna()].itertuples())
    assert (got.n == n).all() and got.identity_error.max() < 1e-4 and got.identity_error.nunique() == 1
    first = got[got.vec_id < 400].drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened")
    assert np.allclose(np.cov(first.to_numpy().T, bias=True), np.eye(16), atol=1e-4)
    shares = got.drop_duplicates("component").sort_values("component").explained.to_numpy()
    assert (np.diff(shares) <= 0).all()
    assert np.isclose(shares[0] * np.trace(covariance), np.linalg.eigvalsh(covariance)[-1], rtol=1e-9)


@pytest.mark.parametrize("rows", [[], [(1, [5, 6])], [(1, [5, 6]), (2, [5, 6])], [(1, [])]])
def test_no_variance_no_components(spark, rows):
    assert whiten(spark.createDataFrame(rows, "vec_id long, x array<long>")).count() == 0
