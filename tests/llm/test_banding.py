"""Similar pairs in bands that hold many dissimilar items."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starsift.llm import banding
from starsift.llm.banding import links_within_bands, pairs_by_rare_elements, shared_bands
from starsift.operators.graph import component_stars


def test_every_similar_pair_of_a_large_band_is_found(spark):
    rng = random.Random(3)
    sets = {}
    for i in range(0, 1200, 2):
        # all share 20 elements; only the two sets of a pair are similar
        own = [rng.getrandbits(62) for _ in range(40)]
        sets[i] = [*range(20), *own]
        sets[i + 1] = [*range(20), *own[:-3], *(rng.getrandbits(62) for _ in range(3))]
    stored = spark.createDataFrame(list(sets.items()), "id long, elements array<long>").persist()

    def similar(pairs):
        a = stored.select(F.col("id").alias("src"), F.col("elements").alias("a"))
        b = stored.select(F.col("id").alias("dst"), F.col("elements").alias("b"))
        share = F.size(F.array_intersect("a", "b")) / F.size(F.array_union("a", "b"))
        return pairs.join(a, "src").join(b, "dst").where(share >= 0.8).select("src", "dst")

    members = shared_bands(stored.select("id", F.lit(1).cast("long").alias("band")))
    links = links_within_bands(members, similar, lambda ids: stored.join(ids, "id", "left_semi"), 0.8)
    assert {(r.node, r.component) for r in component_stars(links).collect()} == {(i + 1, i) for i in range(0, 1200, 2)}


def test_exact_join_finds_every_pair_at_the_limit(spark):
    rng = random.Random(4)
    common, sets = list(range(1000, 1100)), {}
    for i in range(150):
        base = rng.sample(common, rng.choice([20, 80, 100])) + [rng.getrandbits(40) for _ in range(rng.choice([1, 5, 20, 30]))]
        sets[3 * i] = base
        sets[3 * i + 1] = base[: -(-4 * len(base) // 5)]  # a part of 0.8 or just over
        sets[3 * i + 2] = base + [rng.getrandbits(40) for _ in range(len(base) // 4)]
    rows = [(i, i % 7, s) for i, s in sets.items()]
    found = pairs_by_rare_elements(spark.createDataFrame(rows, "id long, label long, elements array<long>"), 0.8).collect()
    found = {(r.src, r.dst) for r in found}
    plain = {i: set(s) for i, s in sets.items()}
    want = {(a, b) for a in plain for b in plain if b < a and a % 7 != b % 7 and 5 * len(plain[a] & plain[b]) >= 4 * len(plain[a] | plain[b])}
    assert len(want) > 200 and want <= found


def test_tables_that_grow_with_the_input_are_not_broadcast(spark, monkeypatch):
    plans, store = [], banding.materialize

    def kept(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df)

    monkeypatch.setattr(banding, "materialize", kept)
    rng = random.Random(5)
    common = list(range(40))
    rows = [(i, [*common, *(rng.getrandbits(60) for _ in range(20))]) for i in range(60)]
    stored = store(spark.createDataFrame(rows, "id long, elements array<long>"))
    members = shared_bands(stored.select("id", F.lit(1).cast("long").alias("band")))
    links = links_within_bands(members, lambda pairs: pairs.limit(0), lambda ids: stored.join(ids.hint("merge"), "id", "left_semi"), 0.5)
    assert links.count() == 0
    assert len(plans) > 5 and "SortMergeJoin" in "".join(plans)
    # salted joins count all copies of a table and broadcast only small ones
    assert not [x for p in plans for x in p.splitlines() if "BroadcastHashJoin" in x and "_salt" not in x]
