"""Near duplicates: signatures against exact similarity, classes against brute force."""

from __future__ import annotations

import random

import numpy as np

from starsift.llm.hashing import mix, word_hashes
from starsift.llm.near_duplicates import dart_signature, keep_one_per_class, near_duplicate_classes, shingles, weighted_jaccard


def test_signatures_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(5)
    for overlap in (0.2, 0.5, 0.8, 0.95):
        agree = exact = 0.0
        for trial in range(30):
            names = np.unique(mix(np.arange(trial * 1000, trial * 1000 + 200, dtype=np.uint64)))
            a, b = rng.gamma(1.0, 3.0, 200), rng.gamma(1.0, 3.0, 200)
            b = np.where(rng.random(200) < overlap, a, b)
            agree += np.mean(dart_signature(names, a, 256) == dart_signature(names, b, 256)) / 30
            exact += weighted_jaccard((names, a), (names, b)) / 30
        assert abs(agree - exact) < 0.02


def words(rng, n):
    return [f"w{rng.randint(0, 5000)}" for _ in range(n)]


def test_classes_equal_brute_force(spark):
    rng = random.Random(1)
    texts = []
    for _ in range(12):
        base = words(rng, rng.choice([3, 40, 120, 400]))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "edit" + str(rng.randint(0, 99))
            texts.append(" ".join(copy))
    texts += [None, "", "...", None, "same words", "Same, words!", " ".join(words(rng, 50_000))]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x"), (None, texts[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class string")
    sets = [shingles(h) if len(h := word_hashes(t)) else None for t in texts]
    parent = list(range(len(texts)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and weighted_jaccard(sets[i], sets[j]) >= 0.8:
                a, b = find(i), find(j)
                parent[max(a, b)] = min(a, b)
    got = near_duplicate_classes(docs).collect()
    assert len(got) == len(rows)
    assert {r["id"]: r["class"] for r in got} == {i: find(i) for i in range(len(texts))} | {None: None}
    kept = keep_one_per_class(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted({find(i) for i in range(len(texts))})
    assert near_duplicate_classes(docs.limit(0)).count() == 0
