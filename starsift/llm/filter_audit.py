"""What each quality filter removes in every order of application.

Each document has a *mask*: one bit for each filter that it fails. Documents are
counted by part of the corpus and mask, which leaves at most 2**5 cells a part
whatever the corpus holds. Which documents survive depends only on the set of
filters applied, not on their order, so the 32 sets are visited along a Gray
code: every step switches one filter on or off, each cell keeps the number of
active filters that it fails, and only cells whose number leaves or reaches zero
change the running survivors. Any step of any order is then the difference of
two stored states.

Filters: ``A`` has under 50 words; ``B`` under 65 % of its words are distinct;
``C`` over 5 % of its characters are A-Z; ``D`` holds one of ``#$%&*|``; ``E``
repeats the text of a smaller id anywhere in the table. Null texts are empty. A
null id repeats no text and is none that others repeat; rows that share an id
don't repeat one another.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.hashing import utf8
from starsift.operators.skew import salted_join
from starsift.session import materialize

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
CAPITALS = bytes(range(65, 91))
MARKS = b"#$%&*|"
#: What is counted in each cell: documents, good ones and toxic ones.
COUNTS = ["docs", "good", "toxic"]


def text_mask(text: bytes | str | None) -> int:
    """The bits of the filters ``A`` to ``D`` that a text fails."""
    data = utf8(text)
    words = data.split()
    codes = np.frombuffer(data, np.uint8)
    characters = int(((codes & 0xC0) != 0x80).sum())
    fails = (
        len(words) < 50,
        100 * len(set(words)) < 65 * len(words),
        100 * (len(data) - len(data.translate(None, CAPITALS))) > 5 * characters,
        len(data.translate(None, MARKS)) < len(data),
    )
    return sum(1 << i for i, failed in enumerate(fails) if failed)


def failure_masks(docs: DataFrame, part: str = "source") -> DataFrame:
    """(doc_id, part, mask) of every row: one pass over the texts, then a match of their digests."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [utf8(t.as_py()) for t in batch.column(2)]
            digests = pa.array([hashlib.blake2b(t, digest_size=16).digest() for t in texts], pa.binary())
            masks = pa.array([text_mask(t) for t in texts], pa.int32())
            yield pa.record_batch([batch.column(0), batch.column(1), masks, digests], ["doc_id", "part", "mask", "digest"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.col("text").cast("binary"))
    rows = materialize(columns.mapInArrow(scan, f"doc_id {kind}, part string, mask int, digest binary"))
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("doc_id").alias("n")).where("n > 1").drop("n")
    copy = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    matched = salted_join(rows, first, ["digest"], "doc_id", "left")
    return matched.select("doc_id", "part", (F.col("mask") + F.when(copy, COPY).otherwise(0)).alias("mask"))


def mask_cells(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, docs, good, toxic): documents by part and mask.

    ``labels`` has doc_id, quality and toxic and may cover some documents only. One
    with several labels counts as good, or toxic, if any of them says so.
    """
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    joined = masks.join(marks, "doc_id", "left")
    return joined.groupBy("part", "mask").agg(
        F.count("*").alias("docs"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic")
    )


def survivors_by_set(cells: np.ndarray) -> np.ndarray:
    """For each set of filters, as bits, the sums over the cells that fail none of them.

    ``cells`` has one row for each mask. The sets are visited in Gray-code order.
    """
    states = np.zeros_like(cells)
    running = cells.sum(axis=0)
    failing = np.zeros(len(cells), np.int64)  # active filters that each mask fails
    masks = np.arange(len(cells))
    states[0], active = running, 0
    for step in range(1, len(cells)):
        switched = step & -step
        active ^= switched
        hit = masks & switched > 0
        if active & switched:
            running = running - cells[hit & (failing == 0)].sum(axis=0)
            failing[hit] += 1
        else:
            failing[hit] -= 1
            running = running + cells[hit & (failing == 0)].sum(axis=0)
        states[active] = running
    return states


def order_steps(cells: np.ndarray) -> list[tuple]:
    """(filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley) of every step."""
    states = survivors_by_set(cells)
    masks = np.arange(len(cells))
    steps, share = [], dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        applied = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            lost = states[applied] - states[applied | bit]
            applied |= bit
            fails = int(cells[masks & bit > 0, 0].sum())
            share[name] += int(lost[0])
            steps.append(("".join(order), step, int(states[applied][0]), int(lost[0]), fails - int(lost[0]), int(cells[bit, 0]), int(lost[1]), int(lost[2])))
    return [(*s, share[s[0][s[1] - 1]]) for s in steps]


STEP_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Every step of all 120 orders of the filters, for each value of ``part``.

    ``kept`` survive the step and ``removed`` go in it; ``redundant`` fail its filter
    but had gone before; ``unique_fails`` fail no other filter. ``shapley`` is what
    the filter removes, summed over all orders. Without rows there are no parts.
    """
    by_part = mask_cells(failure_masks(docs, part), labels).groupBy("part")
    cells = by_part.agg(F.collect_list(F.array(F.col("mask").cast("long"), *COUNTS)).alias("cells"))  # 32 at most

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts = np.zeros((1 << len(FILTERS), len(COUNTS)), np.int64)
                for mask, *sums in values:
                    counts[mask] = sums
                steps = list(zip(*order_steps(counts)))
                kinds = [pa.string(), pa.int32(), *[pa.int64()] * 7]
                names = [c.split()[0] for c in STEP_SCHEMA.split(", ")]
                yield pa.record_batch([pa.array([name] * len(steps[0])), *map(pa.array, steps, kinds)], names)

    return cells.mapInArrow(walk, STEP_SCHEMA)
