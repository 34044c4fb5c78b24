"""Actors that pairs of repos share, and counts for a great many repos."""

from __future__ import annotations

from pyspark.sql import functions as F

from starsift.operators.repos import pair_shared_actors
from starsift.operators.sketches import approx_distinct_of_many


def test_shared_actors_stand_once_for_each_pair(spark):
    repos = {"ann": "xyt", "bob": "xyt", "cat": "xt", "dan": "yt"}
    edges = spark.createDataFrame([("t", a, r) for a, rs in repos.items() for r in rs], "target_repo string, actor string, repo string")
    kept = [("t", "x", "y"), ("t", "y", "x"), ("t", "t", "x"), ("t", "x", "t")]
    found = pair_shared_actors(edges, spark.createDataFrame(kept, "target_repo string, repo string, repo2 string")).collect()
    assert sorted((r.repo, r.repo2, *r.actor_overlap) for r in found) == [("t", "x", "ann", "bob", "cat"), ("x", "y", "ann", "bob")]


def test_small_groups_are_counted_without_an_estimate(spark):
    small = spark.range(6000).select((F.col("id") % 2000).alias("g"), (F.col("id") % 4000).alias("v"))
    large = spark.range(40_000).select(F.lit(-1).cast("long").alias("g"), (F.col("id") % 20_000).alias("v"))
    repeated = spark.range(3000).select(F.lit(-2).cast("long").alias("g"), (F.col("id") % 7).alias("v"))
    rows = small.union(large).union(repeated)
    got = {r.g: r.n for r in approx_distinct_of_many(rows, ["g"], "v", "n").collect()}
    assert len(got) == 2002 and all(got[g] == 2 for g in range(2000)) and got[-2] == 7
    assert abs(got[-1] - 20_000) <= 600
