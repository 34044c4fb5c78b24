"""Fuzzy line deduplication.

Lines that are equal, or whose sets of five-character shingles have a Jaccard
similarity of at least 0.8, form a component, and of each component the line
that comes first (by document id, then position) stays.

1. Equal lines are one from the start.
2. A line's signature is the MinHash of its character shingles, whatever its
   length. Each of ``PASSES`` hashes deals the shingles over ``SLOTS`` slots and
   keeps the lowest of each; an empty slot takes the value of another one.
   ``BANDS`` bands of ``ROWS`` slots find a pair at 0.8 with 99 % probability.
3. Lines that share a band are compared exactly (see ``banding``).
4. A distributed union-find joins the links to components.

Lines without a letter, a digit or a character beyond ASCII (blank lines, brackets,
rules) are never removed. Lines of fewer than five characters match only equal
ones. Null texts have no lines and stay null. Rows with a null id take no part and
stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from starsift.llm.banding import links_within_bands, shared_bands
from starsift.llm.hashing import mix
from starsift.operators.graph import component_stars
from starsift.operators.skew import salted_join, shuffled
from starsift.session import discard, materialize

SHINGLE_CHARS = 5
SIMILARITY = 0.8
BANDS, ROWS = 16, 6
PASSES, SLOTS = 6, 16
#: Characters signed at once; a longer text is signed on its own.
BLOCK_CHARS = 1 << 20

_CHARACTER_RUNS = f"(?s)(?=(.{{{SHINGLE_CHARS}}}))"
_CONTENT = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
_SEEDS = mix(np.arange(1, PASSES + 1, dtype=np.uint64)) | np.uint64(1)
#: The order in which each slot asks the others of its pass for a value, the same for every line.
_DONORS = np.argsort(mix(np.arange(PASSES * SLOTS * SLOTS, dtype=np.uint64)).reshape(PASSES, SLOTS, SLOTS), axis=2)
_EMPTY = np.uint64(2**64 - 1)


def _runs(line: str, pattern: str) -> Column:
    """Every match of the pattern's group in a line, overlapping ones included."""
    return F.regexp_extract_all(line, F.lit(pattern), F.lit(1))


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, line, key) of each line that takes part; equal keys mean equal lines."""
    each = docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return each.where(F.col("line").rlike(_CONTENT)).withColumn("key", F.xxhash64("line"))


def _shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of five characters, and the number of its line."""
    chars = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    runs = np.zeros(max(len(chars) - SHINGLE_CHARS + 1, 0), np.uint64)
    for i in range(SHINGLE_CHARS):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + chars[i : i + len(runs)]
    of = np.repeat(np.arange(len(lines)), sizes)
    whole = of[: len(runs)] == of[SHINGLE_CHARS - 1 :]  # begins and ends in one line
    return mix(runs[whole]), of[: len(runs)][whole]


def band_keys(lines: list[str]) -> np.ndarray:
    """One row of ``BANDS`` hashes for each line; lines of at least five characters that are similar share one."""
    hashes, of = _shingle_hashes(lines)
    signature = np.full((len(lines), PASSES, SLOTS), _EMPTY)
    for i, seed in enumerate(_SEEDS):
        drawn = hashes * seed
        slot = ((drawn >> np.uint64(32)) * np.uint64(SLOTS) >> np.uint64(32)).astype(np.int64)
        lowest = np.full(len(lines) * SLOTS, _EMPTY)
        np.minimum.at(lowest, of * SLOTS + slot, drawn)
        signature[:, i] = lowest.reshape(-1, SLOTS)
    filled = signature != _EMPTY
    donors, row = signature.copy(), np.arange(len(lines))
    for i in range(PASSES):
        for j in range(SLOTS):
            empty = row[~filled[:, i, j] & filled[:, i].any(axis=1)]
            for attempt, donor in enumerate(_DONORS[i, j]):
                if not len(empty):
                    break
                has = filled[empty, i, donor]
                signature[empty[has], i, j] = donors[empty[has], i, donor] + np.uint64(attempt + 1)
                empty = empty[~has]
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64) << np.uint64(32), (len(lines), 1))
    for i in range(ROWS):  # a band takes one slot of each pass
        keys = mix(keys + np.roll(signature[:, i], i * 5, axis=1)[:, :BANDS])
    return keys.view(np.int64)


def _bands(lines: DataFrame) -> DataFrame:
    """(band, id) for each band of every line of at least five characters; equal lines have equal rows."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # of equal lines that come together, one is signed
            batch = batch.take(pa.array(np.unique(batch.column(0).to_numpy(), return_index=True)[1]))
            sizes = np.cumsum(batch.column(2).to_numpy())
            start = 0
            while start < batch.num_rows:
                before = sizes[start - 1] if start else 0
                end = max(int(np.searchsorted(sizes, before + BLOCK_CHARS, "right")), start + 1)
                keys = band_keys(batch.column(1).slice(start, end - start).to_pylist())
                ids = np.repeat(batch.column(0).slice(start, end - start).to_numpy(), BANDS)
                yield pa.record_batch([pa.array(keys.reshape(-1)), pa.array(ids)], ["band", "id"])
                start = end

    long = lines.select("key", "line", F.length("line").alias("size")).where(F.col("size") >= SHINGLE_CHARS)
    return long.mapInArrow(sign, "band long, id long")


def _shingles(line: str) -> Column:
    """The distinct runs of five characters of a line."""
    return F.array_distinct(_runs(line, _CHARACTER_RUNS))


@F.pandas_udf(BooleanType())
def _alike(a, b):
    """Whether the shingle sets of two lines reach the similarity."""
    found = np.zeros(len(a), bool)
    for i, pair in enumerate(zip(a, b)):
        x, y = (np.unique(_shingle_hashes([line])[0]) for line in pair)
        if min(len(x), len(y)) >= SIMILARITY * max(len(x), len(y)):  # others need no comparison
            shared = len(np.intersect1d(x, y, assume_unique=True))
            found[i] = (1 + SIMILARITY) * shared >= SIMILARITY * (len(x) + len(y)) - 1e-9
    return pd.Series(found)


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the (src, dst) pairs of lines that are similar."""
    for end in ("src", "dst"):
        pairs = pairs.join(shuffled(texts.select(F.col("key").alias(end), F.col("line").alias(end + "_line"))), end)
    return pairs.where(_alike("src_line", "dst_line")).select("src", "dst")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no) of every line that an earlier one of its component makes redundant."""
    lines = _lines(docs)
    members = shared_bands(_bands(lines))
    wanted = materialize(members.select(F.col("id").alias("key")).distinct())
    texts = salted_join(lines.select("doc_id", "key", "line"), wanted, ["key"], "doc_id")
    texts = materialize(texts.groupBy("key").agg(F.min("line").alias("line")))
    hashes = F.transform(_shingles("line"), lambda run: F.xxhash64(run)).alias("elements")
    elements = lambda ids: texts.join(shuffled(ids.withColumnRenamed("id", "key")), "key", "left_semi").select(F.col("key").alias("id"), hashes)
    stars = component_stars(links_within_bands(members, lambda pairs: _similar(pairs, texts), elements, SIMILARITY))
    discard(wanted, texts)
    placed = salted_join(lines.select("doc_id", "line_no", "key"), stars.withColumnRenamed("node", "key"), ["key"], "doc_id", "left")
    placed = placed.select("doc_id", "line_no", F.coalesce("component", "key").alias("component"))
    place = F.struct("doc_id", "line_no")
    kept = placed.groupBy("component").agg(F.min(place).alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    return salted_join(placed, kept, ["component"], "doc_id").where(place != F.col("kept")).select("doc_id", "line_no").distinct()


def line_counts(docs: DataFrame) -> DataFrame:
    """Per document: ``n_lines`` and the positions of the lines removed, in order."""
    gone = repeated_lines(docs).groupBy("doc_id").agg(F.sort_array(F.collect_list("line_no")).alias("removed"))
    size = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n")))
    return (
        docs.select("doc_id", size.alias("n_lines"))
        .join(gone, "doc_id", "left")
        .select("doc_id", "n_lines", F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without redundant lines; a document that loses all its text goes."""
    gone = repeated_lines(docs).groupBy("doc_id").agg(F.collect_set("line_no").alias("_gone"))
    left = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_gone", i))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    joined = docs.join(gone, "doc_id", "left").withColumn("text", text)
    return joined.where(F.col("_gone").isNull() | (F.trim("text") != "")).select(*docs.columns)
