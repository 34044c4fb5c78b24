"""Text scores from a bigram language model held in a log-frequency Bloom filter.

The filter (Talbot and Osborne, 2007) stores counts without storing n-grams. A
count is quantised on a logarithmic scale, and an n-gram of level q is entered q
times, once for each level from 1 to q. To look a count up, levels are probed
upwards until one is missing. An n-gram in the filter is never missed; one that
is not there passes the first level with a probability below 2 % at full load.

A token's probability is interpolated from such probes:

    P(w | h) = (count(h w) + MASS * P(w)) / (count(h) + MASS)

where P(w) discounts the counts of single tokens and gives what it takes off to
the class of all unknown words. Counts above are rounded down and counts below
up, so the probabilities of all tokens after h sum to no more than one.

The filter has eight bits for each training token, whatever the corpus, so its
lookups stay equally certain. Up to ``max_bytes`` it is broadcast. A larger one
stays a table of segments: the distinct n-grams of many texts at a time are sent
to their segments, and the levels found there come back to the texts. Both ways
probe the same bits and give the same scores.

A token is a run of characters other than ASCII white space, with A-Z in lower
case; each text ends with one more token, which is also what comes before its
first word. Null and empty texts are that one token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.hashing import NON_SPACE, mix, word_hashes
from starsift.session import materialize

#: The token after the last word of a text.
END = np.uint64(0x5851F42D4C957F2D)
#: Ratio between the levels of the logarithmic scale.
SCALE = 1.4
#: Bits set for an n-gram's first level and for each later one.
FIRST_PROBES, LATER_PROBES = 5, 2
#: Weight of the single-token model, in tokens.
MASS = 60.0
#: Tokens counted together before their counts are sent on.
COUNTED_TOKENS = 3_000_000
#: Tokens scored together; one text is never divided.
SCORED_TOKENS = 200_000
#: Tokens whose distinct n-grams are sent to the filter's segments together.
ASKED_TOKENS = 1_000_000
#: A token this share of the corpus or more is known to every worker; there are at most 2**20.
FREQUENT = 2.0**-20

_steps = np.unique(np.ceil(SCALE ** np.arange(160)).astype(np.float64))
#: Smallest and largest count of each level; level 0 is none.
LOWEST = np.concatenate([[0.0], _steps[:-1]])
HIGHEST = np.concatenate([[0.0], _steps[1:] - 1])


def tokens(text: str | bytes | None) -> np.ndarray:
    """The hashes of a text's tokens."""
    return np.append(word_hashes(text, NON_SPACE), END)


def pairs(toks: np.ndarray) -> np.ndarray:
    """The hash of each token together with the one before it, for one or more whole texts in a row."""
    return mix(mix(np.concatenate([toks[-1:], toks[:-1]])) + toks)


@dataclass
class CountFilter:
    """Bits in segments; all bits of an n-gram lie in the segment its hash names."""

    bits: np.ndarray

    def _at(self, keys: np.ndarray, level: int, probe: int) -> tuple[np.ndarray, np.ndarray]:
        h = mix(keys + np.uint64((level * 16 + probe + 1) * 0x9E3779B97F4A7C15 % 2**64))
        bit = h % np.uint64(8 * self.bits.shape[1])
        return (bit >> np.uint64(3)).astype(np.int64), np.uint8(1) << (bit & np.uint64(7)).astype(np.uint8)

    @staticmethod
    def segment(keys: np.ndarray, segments: int) -> np.ndarray:
        return (keys >> np.uint64(32)).astype(np.int64) % segments

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Enter n-grams of one segment into a filter that is that segment."""
        levels = np.searchsorted(LOWEST, counts, "right") - 1
        for level in range(1, int(levels.max(initial=0)) + 1):
            keys, levels = keys[levels >= level], levels[levels >= level]
            for probe in range(FIRST_PROBES if level == 1 else LATER_PROBES):
                byte, bit = self._at(keys, level, probe)
                np.bitwise_or.at(self.bits[0], byte, bit)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each n-gram's count."""
        out, left, level = np.zeros(len(keys), np.int64), np.arange(len(keys)), 1
        row = self.segment(keys, len(self.bits))
        while len(left):
            for probe in range(FIRST_PROBES if level == 1 else LATER_PROBES):
                byte, bit = self._at(keys[left], level, probe)
                left = left[self.bits[row[left], byte] & bit > 0]
            out[left] = level
            level += 1
        return out


@dataclass
class LanguageModel:
    """Figures over all tokens of the training corpus; its counts are in a filter."""

    train_tokens: int
    vocabulary: int
    discount: float

    def log_probabilities(self, single: np.ndarray, double: np.ndarray) -> np.ndarray:
        """The log10 probability of each token of one or more whole texts in a row.

        ``single`` has the levels of the tokens, ``double`` those of each token
        together with the one before it.
        """
        total = max(self.train_tokens, 1)
        unknown = max(self.discount * self.vocabulary, 1.0) / (total + 1)
        alone = np.where(single > 0, (LOWEST[single] - self.discount) / (total + 1), unknown)
        before = HIGHEST[np.concatenate([single[-1:], single[:-1]])]
        return np.log10((LOWEST[double] + MASS * alone) / (before + MASS))


def _token_groups(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Rows in groups of about ``size`` tokens, each with the tokens of its texts."""
    for batch in batches:
        held, held_size, first = [], 0, 0
        for i, text in enumerate(batch.column(column), 1):
            held.append(tokens(text.as_py()))
            held_size += len(held[-1])
            if held_size >= size or i == batch.num_rows:
                yield batch.slice(first, i - first), held
                held, held_size, first = [], 0, i


def _text_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum over each text's tokens; no text is without tokens."""
    return np.add.reduceat(values, np.cumsum(lengths) - lengths)


def _counted(docs: DataFrame, grams, segments: int) -> DataFrame:
    """(segment, keys, counts) with the packed counts of n-grams from many texts at a time."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            segment = CountFilter.segment(keys, segments)
            order = np.argsort(segment, kind="stable")
            cuts = np.searchsorted(segment[order], np.arange(segments + 1))
            rows = [(s, order[a:b]) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            return pa.record_batch(
                [
                    pa.array([s for s, _ in rows], pa.int32()),
                    pa.array([keys[i].tobytes() for _, i in rows], pa.binary()),
                    pa.array([counts[i].astype(np.uint32).tobytes() for _, i in rows], pa.binary()),
                ],
                ["segment", "keys", "counts"],
            )

        for batch in batches:
            for text in batch.column(0):
                held.append(grams(tokens(text.as_py())))
                size += len(held[-1])
                if size >= COUNTED_TOKENS:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    return docs.select(F.col("text").cast("binary")).mapInArrow(count, "segment int, keys binary, counts binary")


def _summed(keys: list[bytes], counts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of packed counts, and their totals."""
    key, count = np.frombuffer(b"".join(keys), np.uint64), np.frombuffer(b"".join(counts), np.uint32)
    order = np.argsort(key)
    key, count = key[order], count[order].astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.empty(0, np.int64)
    return key[starts], np.add.reduceat(count, starts) if len(starts) else count


def token_counts(docs: DataFrame, segments: int) -> DataFrame:
    """(token, count) over all tokens of ``docs``."""

    def total(table: pa.Table) -> pa.Table:
        keys, counts = _summed(table.column("keys").to_pylist(), table.column("counts").to_pylist())
        return pa.table({"token": keys.view(np.int64), "count": counts})

    return _counted(docs, lambda toks: toks, segments).groupBy("segment").applyInArrow(total, "token long, count long")


def train(docs: DataFrame, vocabulary: DataFrame, segments: int) -> tuple[LanguageModel, DataFrame, int]:
    """Fit a model to the texts of ``docs``, whose ``token_counts`` are given.

    Returns the model, its filter as a stored table (segment, bits), and the
    bytes that all segments have together.
    """
    n, v, once, twice = vocabulary.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*"), F.count_if(F.col("count") == 1), F.count_if(F.col("count") == 2)
    ).first()
    width = max(1024, (n + (1 << 16)) // segments)

    def fill(table: pa.Table) -> pa.Table:
        own = CountFilter(np.zeros((1, width), np.uint8))
        for kind in ("one", "two"):
            part = table.filter(pa.compute.equal(table.column("kind"), kind))
            own.add(*_summed(part.column("keys").to_pylist(), part.column("counts").to_pylist()))
        return pa.table({"segment": table.column("segment")[:1], "bits": pa.array([own.bits.tobytes()], pa.binary())})

    grams = _counted(docs, lambda toks: toks, segments).withColumn("kind", F.lit("one")).union(
        _counted(docs, pairs, segments).withColumn("kind", F.lit("two"))
    )
    stored = materialize(grams.groupBy("segment").applyInArrow(fill, "segment int, bits binary"))
    return LanguageModel(n, v, (once + 0.5) / (once + 2 * twice + 1)), stored, segments * width


def _whole_filter(stored: DataFrame, segments: int, size: int) -> CountFilter:
    """The stored filter in memory; segments without n-grams are empty."""
    bits = np.zeros((segments, size // segments), np.uint8)
    for row in stored.toLocalIterator():
        bits[row.segment] = np.frombuffer(row.bits, np.uint8)
    return CountFilter(bits)


def _scores_by_segment(rows: DataFrame, model: LanguageModel, stored: DataFrame, segments: int) -> DataFrame:
    """(row, score) of texts (row, text), with the filter left in its table.

    Each group of texts sends its distinct n-grams to their segments and keeps
    one line of its own, in segment -1: which n-gram stands at which token.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, texts in _token_groups(batches, "text", ASKED_TOKENS):
            toks = np.concatenate(texts)
            grams, which = np.unique(np.concatenate([toks, pairs(toks)]), return_inverse=True)
            segment = CountFilter.segment(grams, segments)
            order = np.argsort(segment, kind="stable")
            place = np.empty(len(order), np.int32)
            place[order] = np.arange(len(order), dtype=np.int32)
            cuts = np.flatnonzero(np.diff(segment[order], prepend=-1, append=segments))
            keys = [grams[order[a:b]].tobytes() for a, b in zip(cuts, cuts[1:])]
            ids, lengths = group.column("row").to_numpy(), np.array([len(t) for t in texts], np.int64)
            yield pa.record_batch(
                [
                    pa.array([int(ids[0])] * (len(keys) + 1), pa.int64()),
                    pa.array([-1, *segment[order[cuts[:-1]]].tolist()], pa.int32()),
                    pa.array([place[which].tobytes(), *keys], pa.binary()),
                    pa.array([np.concatenate([ids, lengths]).tobytes(), *[None] * len(keys)], pa.binary()),
                ],
                ["texts", "segment", "data", "lengths"],
            )

    def answer(asked: pa.Table, own: pa.Table) -> pa.Table:
        bits = np.frombuffer(own.column("bits")[0].as_py(), np.uint8) if own.num_rows else np.zeros(1024, np.uint8)
        found = CountFilter(bits.reshape(1, -1))
        levels = [found.levels(np.frombuffer(keys.as_py(), np.uint64)).astype(np.uint8).tobytes() for keys in asked.column("data")]
        return asked.select(["texts", "segment"]).append_column("data", pa.array(levels, pa.binary())).append_column(
            "lengths", pa.nulls(len(levels), pa.binary())
        )

    def score(group: pa.Table) -> pa.Table:
        group = group.sort_by("segment")
        own, *levels = group.column("data").to_pylist()
        level = np.frombuffer(b"".join(levels), np.uint8)[np.frombuffer(own, np.int32)].astype(np.int64)
        ids, lengths = np.frombuffer(group.column("lengths")[0].as_py(), np.int64).reshape(2, -1)
        single, double = level.reshape(2, -1)
        return pa.table({"row": ids, "score": _text_sums(model.log_probabilities(single, double), lengths)})

    kinds = "texts long, segment int, data binary, lengths binary"
    asked = materialize(rows.select("row", "text").mapInArrow(ask, kinds))
    answers = asked.where("segment >= 0").groupBy("segment").cogroup(stored.groupBy("segment")).applyInArrow(answer, kinds)
    return asked.where("segment < 0").union(answers).groupBy("texts").applyInArrow(score, "row long, score double")


def score_texts(docs: DataFrame, is_training: Column, max_bytes: int = 192 << 20) -> DataFrame:
    """Score every text with a model of those rows of ``docs`` for which ``is_training`` holds.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that
    occur in training), ``train_tokens``, ``base_score`` (add-one estimate of
    single tokens) and ``score`` (the model's log10 probability). A filter of up
    to ``max_bytes`` is broadcast, a larger one is probed segment by segment.
    """
    spark = docs.sparkSession
    training = docs.where(F.coalesce(is_training, F.lit(False)))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    segments = max(16, math.ceil(size / (8 << 20)))
    vocabulary = materialize(token_counts(training, segments))
    model, stored, filter_bytes = train(training, vocabulary, segments)
    counts = _whole_filter(stored, segments, filter_bytes) if filter_bytes <= max_bytes else None
    n, v = model.train_tokens, model.vocabulary
    often = vocabulary.where(F.col("count") >= max(n * FREQUENT, 1)).toArrow()
    frequent = np.argsort(often.column("token").to_numpy().view(np.uint64))
    known = spark.sparkContext.broadcast(
        (counts, often.column("token").to_numpy().view(np.uint64)[frequent], often.column("count").to_numpy()[frequent])
    )

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, texts in _token_groups(batches, "text", SCORED_TOKENS):
            yield described(group, texts)

    def described(batch: pa.RecordBatch, texts: list[np.ndarray]) -> pa.RecordBatch:
        found, keys, counts = known.value
        scores = [None] * len(texts)
        if found is not None:
            toks = np.concatenate(texts)
            single, double = (
                found.levels(distinct)[which] for distinct, which in (np.unique(g, return_inverse=True) for g in (toks, pairs(toks)))
            )
            scores = _text_sums(model.log_probabilities(single, double), np.array([len(t) for t in texts])).tolist()
        out: list[list] = [[], [], [], [], [], []]
        for toks, own in zip(texts, scores):
            distinct, times = np.unique(toks, return_counts=True)
            at = np.minimum(np.searchsorted(keys, distinct), max(len(keys) - 1, 0))
            hit = keys[at] == distinct if len(keys) else np.zeros(len(distinct), bool)
            often = times[hit]
            row = (len(toks), int(often.sum()), float((often * np.log10(counts[at[hit]] + 1.0)).sum()), own)
            for column, value in zip(out, (*row, distinct[~hit].view(np.int64), times[~hit].astype(np.int32))):
                column.append(value)
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.int32())]
        names = ["row", "doc_id", "held_out", "n_tokens", "n_often", "log_often", "score", "rare", "times"]
        return pa.record_batch([*batch.columns[:3], *(pa.array(c, k) for c, k in zip(out, kinds))], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", (~F.coalesce(is_training, F.lit(False))).alias("held_out"), F.col("text").cast("binary")
    )
    if counts is None:
        rows = materialize(rows)  # its row numbers are used twice
    scored = materialize(rows.mapInArrow(
        describe,
        f"row long, doc_id {kind}, held_out boolean, n_tokens long, n_often long, log_often double, score double, rare array<long>, times array<int>",
    ))
    if counts is None:
        scored = scored.drop("score").join(_scores_by_segment(rows, model, stored, segments), "row")
    # the other tokens are looked up in the vocabulary itself; none of them has many rows
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("t")).select("row", F.col("t.rare").alias("token"), "t.times")
    found = rare.join(vocabulary.where(F.col("count") < max(n * FREQUENT, 1)), "token").groupBy("row").agg(
        F.sum("times").alias("n_rare"), F.sum(F.col("times") * F.log10(F.col("count") + 1)).alias("log_rare")
    )
    none = lambda c: F.coalesce(c, F.lit(0))
    return scored.drop("rare", "times").join(found, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_often") + none("n_rare")).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("log_often") + none("log_rare") - F.col("n_tokens") * math.log10(n + v + 1)).alias("base_score"),
        "score",
    )
