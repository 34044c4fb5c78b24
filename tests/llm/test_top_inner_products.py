"""Top-k search against a full scan."""

import numpy as np

from starsift.llm import top_inner_products as search


def test_equals_full_scan(spark, monkeypatch):
    monkeypatch.setattr(search, "PART_ROWS", 700)
    monkeypatch.setattr(search, "BLOCK_ROWS", 30)
    rng = np.random.default_rng(8)
    centres = rng.normal(0, 12, (20, 16))
    vectors = np.floor(centres[rng.integers(0, 20, 2000)] + rng.normal(0, 3, (2000, 16))).astype(int)
    vectors[500:900] = vectors[0]  # many copies, so many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, v array<int>")
    got = {}
    for r in search.top_inner_products(table, table.where("vec_id % 20 = 0")).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    for q in range(0, 2000, 20):
        scores = vectors @ vectors[q]
        best = sorted((i for i in range(2000) if i != q), key=lambda i: (-scores[i], i))[:20]
        assert got[q] == {n: (i, scores[i]) for n, i in enumerate(best, 1)}
    few = table.limit(5)
    assert search.top_inner_products(few, few).count() == 20
    assert search.top_inner_products(table.limit(0), table.limit(0)).count() == 0


def test_large_short_and_empty_vectors(spark):
    rows = [(i, [i, -i, 3]) for i in range(30)] + [(30, []), (31, [5]), (32, [64 * 10**9, 1, 1]), (33, [2**62, 2**62, 0]), (34, [2**62, 0, 7])]
    table = spark.createDataFrame(rows, "vec_id long, v array<long>")
    got = {}
    for r in search.top_inner_products(table, table, k=40).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    for i, own in rows:
        score = lambda v: min(max(sum(a * b for a, b in zip(own, v)), -(2**63)), 2**63 - 1)
        best = sorted(((-score(v), j) for j, v in rows if j != i))
        assert sorted(got[i]) == [(n, j, -s) for n, (s, j) in enumerate(best, 1)]


def test_searches_stop_early():
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 1, (6000, 48))
    vectors = np.floor(64 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.int64)
    index = search.ImpactIndex(np.arange(6000), vectors)
    shares = []
    for q in range(0, 6000, 200):
        left, share = index.possible(vectors[q], 20)
        shares.append(share)
        best = np.sort(vectors @ vectors[q])[-20]
        assert set(np.flatnonzero(vectors @ vectors[q] >= best)) <= set(left)
    assert np.mean(shares) < 0.7
