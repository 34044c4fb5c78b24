"""Near-duplicate documents by DartMinHash signatures, banding and exact verification.

A document is the weighted set of its shingles (runs of five words; a shorter
text is one shingle), weighted by how often each occurs. Two documents are near
duplicates if the weighted Jaccard similarity of their sets is at least 0.8.

DartMinHash (Christiani, 2020) samples a weighted set by throwing darts: every
element owns a plane of weight by rank in which darts fall as a Poisson process
of rate one, placed by hashes of the element alone. A set sees the darts below
its element's weight; each dart belongs to one of ``k`` coordinates, and the
earliest per coordinate is the signature. Two sets agree in a coordinate with
probability equal to their similarity, and only about ``k log k`` darts are
drawn whatever the size of the document.

Documents with equal words are one class from the start. Of the others, those
that share a band of the signature are compared exactly (see ``banding``).
Documents without words are classes of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from starsift.llm.banding import links_within_bands, shared_bands
from starsift.llm.hashing import mix, ngram_hashes, word_hashes
from starsift.operators.graph import component_stars
from starsift.operators.skew import salted_join, shuffled
from starsift.session import discard, materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 7


def shingles(words: np.ndarray, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``n`` words, in ascending order, and how often each occurs."""
    runs = ngram_hashes(words, n) if len(words) >= n else ngram_hashes(words, max(len(words), 1))
    return np.unique(runs, return_counts=True)


def _uniform(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers in (0, 1)."""
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def _darts(elements: np.ndarray, weights: np.ndarray, height: float) -> tuple[np.ndarray, np.ndarray]:
    """Rank and identity of every dart below each element's weight and ``height``.

    Weight is cut into the strips [0, 1), [1, 2), [2, 4), [4, 8) and so on. In a
    strip the darts' ranks are the arrivals of a Poisson process as fast as the
    strip is wide, so drawing stops at ``height``.
    """
    ranks, names, low, width = [], [], 0.0, 1.0
    while len(elements):
        key, own, drawn = mix(elements + np.uint64(int(low) * 0x632BE59BD9B4E019 % 2**64)), weights, 0
        rank = np.zeros(len(key))
        # as many arrivals at once as are expected; more for elements that are not past the height yet
        block = int(height * width) + 1
        while len(key):
            steps = np.arange(drawn + 1, drawn + block + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            dart = mix(key[:, None] + steps)
            at = rank[:, None] - np.cumsum(np.log(_uniform(dart)), axis=1) / width
            inside = at < height
            name, when = dart[inside], at[inside]
            seen = slice(None)
            if low + width > 1 or own.min() < 1:
                weight = np.broadcast_to(own[:, None], at.shape)[inside]
                seen = low + _uniform(mix(name ^ np.uint64(0xD6E8FEB86659FD93))) * width < weight
            ranks.append(when[seen])
            names.append(name[seen])
            rank, more, drawn = at[:, -1], inside[:, -1], drawn + block
            key, rank, own = key[more], rank[more], own[more]
        low, width = low + width, low + width
        more = weights > low
        elements, weights = elements[more], weights[more]
    return np.concatenate(ranks), np.concatenate(names)


def dart_signature(elements: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """The earliest dart in each of ``k`` coordinates of a non-empty weighted set."""
    total, throws = float(np.sum(weights)), k * (np.log(k) + 2)
    while True:
        rank, name = _darts(np.asarray(elements, np.uint64), np.asarray(weights, np.float64), throws / total)
        name = name[np.argsort(-rank)]
        slot = (mix(name) % np.uint64(k)).astype(np.int64)
        out, filled = np.zeros(k, np.uint64), np.zeros(k, bool)
        out[slot], filled[slot] = name, True  # the latest darts come first, so the earliest stay
        if filled.all():
            return out
        throws *= 2


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Shared weight over joint weight of two sets given as (ascending elements, weights)."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    return float(shared / (a[1].sum() + b[1].sum() - shared))


def _band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash for each band of ``ROWS`` coordinates."""
    out = np.arange(1, BANDS + 1, dtype=np.uint64) << np.uint64(32)
    for column in signature.reshape(BANDS, ROWS).T:
        out = mix(out + column)
    return out.view(np.int64)


def _sketches(docs: DataFrame) -> DataFrame:
    """(id, key, bands) of each document with words; equal keys mean equal words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys, bands = [], [], []
            for row, text in enumerate(batch.column(1)):
                words = word_hashes(text.as_py())
                if len(words):
                    rows.append(row)
                    keys.append(blake2b(words.tobytes(), digest_size=16).digest())
                    bands.append(_band_keys(dart_signature(*shingles(words), BANDS * ROWS)))
            ids = batch.column(0).take(pa.array(rows, pa.int32()))
            yield pa.record_batch([ids, pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], ["id", "key", "bands"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", F.col("text").cast("binary")).mapInArrow(sketch, f"id {kind}, key binary, bands array<long>")


def _packed_shingles(docs: DataFrame) -> DataFrame:
    """(id, packed): the shingles of each document and how often each occurs, as bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = (shingles(word_hashes(text.as_py())) for text in batch.column(1))
            packed = [runs.tobytes() + counts.astype(np.uint32).tobytes() for runs, counts in sets]
            yield pa.record_batch([batch.column(0), pa.array(packed, pa.binary())], ["id", "packed"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", F.col("text").cast("binary")).mapInArrow(pack, f"id {kind}, packed binary")


def _unpacked(x: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The shingles and weights of a packed set."""
    n = len(x) // 12
    return np.frombuffer(x, np.uint64, n), np.frombuffer(x, np.uint32, n, 8 * n).astype(np.int64)


def _elements(packed: DataFrame) -> DataFrame:
    """(id, elements): each shingle as many times as it occurs, each time under another name.

    The plain Jaccard similarity of these sets is the weighted one of the shingles.
    """

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = []
            for x in batch.column(1):
                runs, counts = _unpacked(x.as_py())
                nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                named.append(mix(np.repeat(runs, counts) + nth.astype(np.uint64)).view(np.int64))
            yield pa.record_batch([batch.column(0), pa.array(named, pa.list_(pa.int64()))], ["id", "elements"])

    kind = packed.schema["id"].dataType.simpleString()
    return packed.select("id", "packed").mapInArrow(name, f"id {kind}, elements array<long>")


@F.pandas_udf(BooleanType())
def _similar(a, b):
    """Whether two packed shingle sets reach the similarity."""
    return pd.Series([weighted_jaccard(_unpacked(x), _unpacked(y)) >= SIMILARITY for x, y in zip(a, b)], dtype=bool)


def _verified(pairs: DataFrame, packed: DataFrame) -> DataFrame:
    """Those of the (src, dst) pairs that are near duplicates."""
    a = packed.select(F.col("id").alias("src"), F.col("packed").alias("a"))
    b = packed.select(F.col("id").alias("dst"), F.col("packed").alias("b"))
    return pairs.join(shuffled(a), "src").join(shuffled(b), "dst").where(_similar("a", "b")).select("src", "dst")


def _links(sketches: DataFrame, docs: DataFrame) -> DataFrame:
    """(src, dst) edges whose components are the classes of near duplicates.

    ``sketches`` has one row (id, bands) for each distinct text of ``docs``.
    """
    members = shared_bands(sketches.select("id", F.explode("bands").alias("band")))
    # stored first: where these ids are few, no text has to be shuffled to find theirs
    banded = materialize(members.select("id").distinct())
    packed = materialize(_packed_shingles(docs.join(banded, "id", "left_semi")))
    discard(banded)
    elements = lambda ids: _elements(packed.join(shuffled(ids), "id", "left_semi"))
    return links_within_bands(members, lambda pairs: _verified(pairs, packed), elements, SIMILARITY)


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(id, class) for each row of ``docs``; the class is the smallest id among its near duplicates.

    Rows whose id is null are classes of their own, with a null class. Rows that
    repeat an id belong together.
    """
    texts = docs.select(F.col(id_col).alias("id"), "text").where("id is not null")
    sketches = materialize(_sketches(texts))
    distinct = sketches.groupBy("key").agg(F.min(F.struct("id", "bands")).alias("first"), F.count("*").alias("n"))
    distinct = materialize(distinct.select("key", "first.id", "first.bands", "n"))
    copies = distinct.where("n > 1").select("key", F.col("id").alias("dst"))
    equal = salted_join(sketches.select(F.col("id").alias("src"), "key"), copies, ["key"], "src").select("src", "dst")
    stars = component_stars(_links(distinct.select("id", "bands"), texts).union(equal))
    return (
        docs.select(F.col(id_col).alias("id"))
        .join(shuffled(stars.select(F.col("node").alias("id"), "component")), "id", "left")
        .select("id", F.coalesce("component", "id").alias("class"))
    )


def keep_one_per_class(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each class: one that holds the smallest id.

    Rows with a null id all stay.
    """
    classes = near_duplicate_classes(docs, id_col).where("id != class").select(F.col("id").alias(id_col)).distinct()
    first = docs.join(shuffled(classes), id_col, "left_anti")
    return first.where(F.col(id_col).isNotNull()).dropDuplicates([id_col]).unionByName(first.where(F.col(id_col).isNull()))
