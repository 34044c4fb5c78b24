"""Document measures against plain Python; host verdicts on built hosts."""

from __future__ import annotations

import random
import re
from collections import Counter

from starsift.llm.host_rules import MEASURES, judge_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    inside = {j for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(lines), len(inside))


def prose(rng, n, vocabulary=5000):
    return " ".join(f"w{rng.randrange(vocabulary)}é" for _ in range(n))


def test_measures_equal_plain_python(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "one", "a b c d e " * 3, "a b c d e f", "x\n\nx\n y\nx ", "\x00\x1c\x85 　 *|", "A a A a A a A a A a"]
    texts += ["".join(rng.choice("ab \n#é😀\r") for _ in range(rng.randrange(300))) for _ in range(200)]
    texts += [prose(rng, 30000, 40)]
    rows = [(i, t, f"h{i % 3}", i) for i, t in enumerate(texts)] + [(None, "no id", None, 0), (3, "one", "h0", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int")
    got = Counter(tuple(r) for r in judge_documents(docs).select("doc_id", *MEASURES, "base_failed").collect())
    want = Counter()
    for i, t, *_ in rows:
        m = plain_measures(t)
        want[(i, *m, m[0] < 10 or 100 * m[5] > 20 * m[0])] += 1
    assert got == want
    assert judge_documents(docs.limit(0)).count() == 0


def test_only_hosts_that_mostly_fail_are_rejected(spark):
    rng = random.Random(2)
    good, bad = (lambda: prose(rng, 40)), (lambda: "buy now")
    hosts = {f"fine{h}": [good() for _ in range(30)] + [bad()] for h in range(20)}
    hosts["spam"] = [bad() for _ in range(60)] + [good() for _ in range(6)]
    hosts["tiny"] = [bad()]  # one failure alone doesn't condemn a host
    hosts["large"] = [good() for _ in range(900)]
    hosts[""] = [bad() for _ in range(50)] + [good()]
    rows = [(t, h or None) for h, texts in hosts.items() for t in texts]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, source string")
    judged = judge_documents(docs).collect()
    assert len(judged) == len(rows)
    assert {r.host for r in judged if not r.host_kept} == {"spam"}
    assert all(r.kept == (not r.base_failed and r.host != "spam") for r in judged)
    assert sum(r.kept for r in judged) == 20 * 30 + 900 + 1
