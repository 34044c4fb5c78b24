"""Language-model scores: exact figures by hand, the filter's counts, and held-out gain."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from starsift.llm.hashing import mix
from starsift.llm.language_model import HIGHEST, LOWEST, MASS, CountFilter, score_texts


def test_filter_keeps_counts_within_their_level():
    keys, counts = mix(np.arange(20_000, dtype=np.uint64)), np.random.default_rng(1).geometric(0.3, 20_000)
    bits = CountFilter(np.zeros((1, 90_000), np.uint8))
    bits.add(keys, counts)
    level = bits.levels(keys)
    assert (LOWEST[level] >= LOWEST[np.searchsorted(LOWEST, counts, "right") - 1]).all()
    assert ((LOWEST[level] <= counts) & (counts <= HIGHEST[level])).mean() > 0.9
    assert (bits.levels(mix(np.arange(20_000, 40_000, dtype=np.uint64))) > 0).mean() < 0.03


def test_scores_of_a_small_corpus(spark):
    rng = random.Random(2)
    follow = {w: [f"w{rng.randint(0, 300)}" for _ in range(3)] for w in [f"w{i}" for i in range(301)]}
    rows = []
    for i in range(600):
        words = ["w0"]
        while len(words) < 60:
            words.append(rng.choice(follow[words[-1]]))
        rows.append((i, " ".join(words)))
    rows += [(1000, None), (1001, ""), (1002, "W0\tw1\n" * 50_000), (None, "w0"), (7, rows[7][1])]
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in rows], "doc_id long, text string, score double")
    got = score_texts(docs, F.col("doc_id") % 7 != 2).collect()
    split = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None]
    counts = Counter(w for i, t in rows if i is not None and i % 7 != 2 for w in split(t))
    n, v = sum(counts.values()), len(counts)
    want = sorted((i or -1, len(s := split(t)), sum(counts[w] > 0 for w in s), round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in s), 3)) for i, t in rows)
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 3)) for r in got) == want
    assert {r.train_tokens for r in got} == {n}
    held = [r for r in got if r.held_out and r.n_tokens == 61]
    assert sum(r.score for r in held) > 0.7 * sum(r.base_score for r in held)
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_scores_follow_exact_counts_whether_or_not_the_filter_is_broadcast(spark):
    rng = random.Random(5)
    texts = [" ".join(f"w{int(rng.paretovariate(0.8)) % 5000}" for _ in range(rng.randint(0, 200))) for _ in range(900)]
    texts[3], texts[4], texts[11] = None, "", texts[10]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    training = F.col("doc_id") % 3 != 0
    shared = {r.doc_id: r.score for r in score_texts(docs, training).collect()}
    apart = {r.doc_id: r.score for r in score_texts(docs, training, max_bytes=0).collect()}
    assert shared.keys() == apart.keys() == set(range(900))
    assert all(math.isclose(shared[i], apart[i], rel_tol=1e-12) for i in shared)

    split = lambda t: [*(t or "").split(), None]
    single, double = Counter(), Counter()
    for i, text in enumerate(texts):
        if i % 3:
            words = split(text)
            single.update(words)
            double.update(zip([None, *words], words))
    level = lambda c: np.searchsorted(LOWEST, c, "right") - 1
    n, once, twice = single.total(), *(sum(c == k for c in single.values()) for k in (1, 2))
    discount = (once + 0.5) / (once + 2 * twice + 1)

    def exact(text):
        total = 0.0
        for before, word in zip([None, *split(text)], split(text)):
            alone = LOWEST[level(single[word])] - discount if single[word] else max(discount * len(single), 1)
            total += math.log10((LOWEST[level(double[before, word])] + MASS * alone / (n + 1)) / (HIGHEST[level(single[before])] + MASS))
        return total

    off = np.array([abs(shared[i] / exact(text) - 1) for i, text in enumerate(texts)])
    assert np.median(off) < 0.01 and off.max() < 0.25, (np.median(off), off.max())
