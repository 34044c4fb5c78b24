"""The filter audit against filters that are really applied one after the other."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from starsift.llm.filter_audit import audit_filters

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failed(doc_id, text, rows):
    text = text or ""
    words = WORD.findall(text)
    fails = set()
    if len(words) < 50:
        fails.add("A")
    if 100 * len(set(words)) < 65 * len(words):
        fails.add("B")
    if 100 * len(re.findall("[A-Z]", text)) > 5 * len(text):
        fails.add("C")
    if re.search(r"[#$%&*|]", text):
        fails.add("D")
    if doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, *_ in rows):
        fails.add("E")
    return fails


def test_steps_equal_filters_applied_in_turn(spark):
    rng = random.Random(3)

    def text():
        word = lambda: rng.choice(["é", "", "A", "b"]) + str(rng.randrange(rng.choice([20, 900]))) + rng.choice(["", "", "", "#"][: rng.choice([3, 3, 4])])
        return " ".join(word() for _ in range(rng.choice([3, 49, 50, 80])))

    pool = [text() for _ in range(60)] + [None, "", " "]
    rows = [(i, rng.choice(pool) if rng.random() < 0.6 else text(), rng.choice(["x", "y", "", None])) for i in range(300)]
    rows += [(None, pool[0], "x"), (None, pool[0], "x"), (7, rows[7][1], "y")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 300, 2)] + [(None, 1, 1), (999, 1, 1)]
    good, toxic = {i for i, q, _ in labels if q == 1 and i is not None}, {i for i, _, t in labels if t == 1 and i is not None}
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, mask int")
    got = audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()

    fails = [failed(i, t, rows) for i, t, _ in rows]
    want, shares = {}, Counter()
    for part in ["x", "y", ""]:
        own = [n for n, r in enumerate(rows) if (r[2] or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [n for n in left if name in fails[n]]
                redundant = sum(name in fails[n] for n in own if n not in set(left))
                left = [n for n in left if name not in fails[n]]
                shares[part, name] += len(gone)
                want[part, "".join(order), step] = (
                    len(left), len(gone), redundant, sum(fails[n] == {name} for n in own),
                    sum(rows[n][0] in good for n in gone), sum(rows[n][0] in toxic for n in gone),
                )
    assert len(got) == len(want) == 3 * 120 * 5
    for part, order, step, *counts, shapley in got:
        assert tuple(counts) == want[part, order, step]
        assert shapley == shares[part, order[step - 1]]


def test_no_documents_no_parts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
