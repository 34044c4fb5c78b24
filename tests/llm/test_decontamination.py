"""Benchmark decontamination against a comparison of every position with every window."""

from __future__ import annotations

import random

from starsift.llm.decontamination import ItemAutomaton, contamination, remove_contamination
from starsift.llm.hashing import word_hashes


def brute_force(text: str, items: dict[object, str], window: int = 10) -> tuple[int, int, list[str]]:
    """The same figures for one text by comparing every position with every window."""
    words, hit, found = word_hashes(text).tolist(), set(), set()
    for item, item_text in items.items():
        own = word_hashes(item_text).tolist()
        n = min(window, len(own))
        for i in range(len(own) - n + 1 if n else 0):
            for j in range(len(words) - n + 1):
                if words[j : j + n] == own[i : i + n]:
                    hit.update(range(j, j + n))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_automaton_equals_brute_force():
    rng = random.Random(3)
    for trial in range(150):
        letters = "abcdef"[: rng.randint(2, 6)]
        text = lambda n: " ".join(rng.choice(letters) for _ in range(n))
        items = {i: text(rng.choice([0, 1, 2, 3, 4, 5, 8, 12])) for i in range(rng.randint(1, 6))}
        window = rng.choice([3, 4, 10])
        known = ItemAutomaton(items.items(), window)
        for doc in [text(rng.randint(0, 60)) for _ in range(6)]:
            hit, found = known.matches(word_hashes(doc))
            assert (len(hit), int(hit.sum()), sorted(found)) == brute_force(doc, items, window), (items, doc, window)


def test_odd_documents_and_items(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve"
    docs = spark.createDataFrame(
        [
            (1, "intro text " + passage.upper() + ", and the end of it all with more words than that to keep", 5),
            (2, None, 5),
            (3, "", 5),
            (4, "nothing to see", None),
            (5, passage, 5),
            (5, passage, 5),
            (6, "filler " * 200_000 + passage, 5),
        ],
        "doc_id long, text string, n_hit int",
    )
    items = spark.createDataFrame([(7, passage), (7, passage), (8, None), (9, "!!")], "item_id long, text string")
    got = sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in contamination(docs, items).collect())
    assert got == [
        (1, 27, 12, ["7"]), (2, 0, 0, []), (3, 0, 0, []), (4, 3, 0, []), (5, 12, 12, ["7"]), (5, 12, 12, ["7"]),
        (6, 200_012, 12, ["7"]),
    ]
    clean = {r.doc_id: r.text for r in remove_contamination(docs, items).collect()}
    assert set(clean) == {1, 2, 3, 4, 6}
    assert clean[1] == "intro text , and the end of it all with more words than that to keep"
    assert clean[2] is None and clean[4] == "nothing to see"
    assert contamination(docs.limit(0), items).count() == 0
    assert contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0
