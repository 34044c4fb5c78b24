"""Line deduplication against brute force; shards against their own law."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from starsift.llm.line_dedup import band_keys, drop_repeated_lines, line_counts
from starsift.llm.sharding import shard_documents


def test_lines_equal_brute_force(spark):
    rng = random.Random(4)
    bases = [" ".join(f"w{rng.randint(0, 3000)}" for _ in range(rng.choice([5, 20, 60]))) for _ in range(15)]

    def vary(line):
        if rng.random() < 0.5:
            return line
        i = rng.randrange(len(line))
        return line[:i] + "é" + line[i + 1 :]

    texts = ["\n".join([vary(rng.choice(bases)), "}", "", "---", rng.choice(["ok", "é", "Read more", "漢字"]), f"own line number {i} of this document {rng.random()}"]) for i in range(40)]
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(100, None, 0), (101, "", 0), (102, texts[0].split("\n")[0], 0), (None, texts[0], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line_no long")

    def same(a, b):
        if a == b:
            return True
        a, b = ({x[i : i + 5] for i in range(len(x) - 4)} for x in (a, b))
        return bool(a and b) and len(a & b) >= 0.8 * len(a | b)

    lines = [(i, n, line) for i, t, _ in rows if t and i is not None for n, line in enumerate(t.split("\n")) if re.search("[0-9A-Za-z\x80-\U0010ffff]", line)]
    group = list(range(len(lines)))
    for a in range(len(lines)):
        for b in range(a):
            if same(lines[a][2], lines[b][2]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    gone = {lines[i][:2] for i, g in enumerate(group) if g != i}
    got = {(r.doc_id, n) for r in line_counts(docs).collect() for n in r.removed}
    assert got == gone
    left = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    for i, t, _ in rows:
        if t is None or i is None:
            assert left[i] == t
            continue
        want = "\n".join(line for n, line in enumerate(t.split("\n")) if (i, n) not in gone)
        assert left.get(i, "") == want
    assert line_counts(docs.limit(0)).count() == 0


def test_shards_are_even_and_gapless(spark):
    rng = random.Random(6)
    rows = [(i, "x" * rng.randint(0, 3000) + str(i % 700), i) for i in range(4000)]
    rows += [(5000 + i, "one text with many copies", 0) for i in range(2000)] + [(9000, None, 0), (None, "no id", 0), (1, rows[1][1], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size long")
    got = shard_documents(docs, 24).persist()
    assert got.count() == len(rows)
    by = got.groupBy("shard").agg(F.sum("size").alias("b"), F.count("*").alias("n"), F.count_distinct("slot").alias("d"), F.max("slot").alias("m")).collect()
    assert sorted(r.shard for r in by) == list(range(24))
    assert all(r.n == r.d == r.m + 1 for r in by)
    mean = sum(r.b for r in by) / 24
    assert max(abs(r.b - mean) for r in by) <= 0.05 * mean
    assert shard_documents(docs.limit(0), 24).count() == 0


def test_similar_lines_share_a_band_whatever_their_words(spark):
    rng = random.Random(7)
    for size, letters in [(30, 4), (60, 12), (300, 5), (450, 11)]:
        lines = []
        while len(lines) < 800:
            a = b = " ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(letters)) for _ in range(size // letters))
            while True:  # one letter more differs as long as the pair stays similar
                i = rng.randrange(len(b))
                c = b[:i] + rng.choice("xyz") + b[i + 1 :]
                x, y = ({t[i : i + 5] for i in range(len(t) - 4)} for t in (a, c))
                if len(x & y) < 0.8 * len(x | y):
                    break
                b = c
            lines += [a, b]
        keys = band_keys(lines)
        assert (keys[::2] == keys[1::2]).any(axis=1).mean() >= 0.98
