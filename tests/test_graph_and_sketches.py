"""Connected components against union-find, and approximate counts against exact ones."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starsift.operators.graph import connected_components
from starsift.operators.sketches import approx_distinct
from starsift.sources.tables import read_table


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comp.values() for n in members}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(60)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(45)]
    # a long path, the slowest shape for label propagation
    edges += [(f"p{i:02d}", f"p{i + 1:02d}") for i in range(20)]
    nodes += [f"p{i:02d}" for i in range(21)]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string"),
    )
    assert {r.node: r.component for r in got.collect()} == union_find(nodes, edges)


def test_long_descending_path_is_one_component(spark, monkeypatch):
    from starsift.operators import graph

    rounds = []
    step = graph._round
    monkeypatch.setattr(graph, "_round", lambda e: rounds.append(1) or step(e))
    # 0 - 999 - 998 - ... - 1: the smallest node sits at one end, next to the largest
    path = [0, *range(999, 0, -1)]
    got = connected_components(
        spark.range(1000).withColumnRenamed("id", "node"),
        spark.createDataFrame(list(zip(path, path[1:])), "src long, dst long"),
    )
    assert got.where("component = 0").count() == 1000
    assert len(rounds) <= 30


def test_stored_intermediates_can_be_removed(spark):
    import os

    from starsift.session import discard, materialize

    df = materialize(spark.range(3))
    path = df._stored_at
    assert os.path.isdir(path.removeprefix("file:")) and df.count() == 3
    discard(df)
    assert not os.path.exists(path.removeprefix("file:"))


def test_approx_counts_within_bounds(spark, sf001):
    archive = read_table(spark, sf001, "archive_events").where(F.col("actor_login").isNotNull())
    est = {r.day: r.est_actors for r in approx_distinct(archive, ["day"], "actor_login", "est_actors").collect()}
    exact = {
        r.day: r.n
        for r in archive.groupBy("day").agg(F.count_distinct("actor_login").alias("n")).collect()
    }
    assert set(est) == set(exact)
    for day, n in exact.items():
        if n < 100:
            assert est[day] == n
        assert abs(est[day] - n) <= 0.03 * n


def test_split_hot_join_equals_plain_join(spark):
    from collections import Counter

    from starsift.operators.skew import split_hot_join

    # one key holds most rows, the others few
    rows = [("hot", i) for i in range(500)] + [(f"k{i % 37}", i) for i in range(300)] + [("alone", 1)]
    big = spark.createDataFrame(rows, "key string, v int")
    weights = big.groupBy("key").count().withColumnRenamed("count", "w").where("key != 'alone'")
    plain = Counter(tuple(r) for r in big.join(weights, ["key"]).select("key", "v", "w").collect())
    split = Counter(tuple(r) for r in split_hot_join(big, weights, ["key"], "w", max_hot=10).select("key", "v", "w").collect())
    assert split == plain
    # the shuffled branch starts from the rows left after the hot keys are taken out
    plan = split_hot_join(big, weights, ["key"], "w", max_hot=10)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan.split("Union")[1]
    semi = Counter(tuple(r) for r in split_hot_join(big, weights, ["key"], "w", "left_semi", max_hot=10).collect())
    assert semi == Counter(tuple(r) for r in big.join(weights, ["key"], "left_semi").collect())


def test_salted_join_does_not_broadcast_the_copies_of_a_table(spark, capsys):
    from starsift.operators.skew import salted_join
    from starsift.session import discard, materialize

    # some 4 MB, which is below the limit for a broadcast; its 16 copies are not
    small = materialize(spark.range(500_000).select(F.xxhash64("id").alias("key"), "id"))
    big = materialize(spark.range(1000).select(F.xxhash64(F.col("id") % 10).alias("key"), F.col("id").alias("v")))
    joined = salted_join(big, small, ["key"], "v", "left")
    joined.select("v", "id").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert {(r.v, r.id) for r in joined.collect()} == {(v, v % 10) for v in range(1000)}
    discard(small, big)
