"""Text quality by supervised subword embeddings (the fastText model), trained with numpy.

A text is the average of learned vectors: one for each word, for each pair of
neighbouring words and for each run of three or four bytes in a word, all
hashed into one table. A softmax layer turns the average into a probability.
Each word that has just been used is also marked as repeated, so that learned
repetition carries over to words never seen in training.

Training is stochastic gradient descent on the driver over a sample of labelled
texts, bounded by ``max_texts`` and ``max_features``. As averaging and the last
layer are both linear, the trained model folds into one number per hash bucket,
which is all that scoring needs: the log-odds of a text are the mean over its
features. Null and empty texts have no features and get the share of good texts
among the examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.hashing import NON_SPACE, located_words, mix, utf8

BUCKETS = 1 << 18
#: Bytes hashed at once in scoring; features do not cross the cuts between words.
PIECE_BYTES = 1 << 18


def _features(data: bytes) -> np.ndarray:
    """The hash bucket of every feature of a text."""
    words, starts, ends = located_words(data, NON_SPACE)
    if not len(words):
        return np.empty(0, np.int64)
    repeated = np.zeros(len(words), np.uint64)
    for back in (1, 2):
        repeated[back:] |= (words[back:] == words[:-back]).astype(np.uint64)
    kinds = [words, mix(words[:-1] + mix(words[1:])), repeated + np.uint64(77)]
    # runs of characters are taken over bytes, with the edges of words as white space
    text = np.frombuffer(b" " + data + b" ", np.uint8).astype(np.uint64)
    space = ~NON_SPACE[text.astype(np.uint8)]
    text[space] = 32
    inner = np.concatenate([[0], np.cumsum(space, dtype=np.int32)])
    for n in (3, 4):
        run = text[: len(text) - n + 1].copy()
        for i in range(1, n):
            run = (run << np.uint64(8)) | text[i : len(text) - n + 1 + i]
        # white space may stand at either end, not inside
        whole = inner[n - 1 : len(run) + n - 1] == inner[1 : len(run) + 1]
        kinds.append(run[whole] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(16))
    return (np.concatenate(kinds) & np.uint64(BUCKETS - 1)).astype(np.int64)


def _pieces(data: bytes) -> Iterator[bytes]:
    """``data`` in pieces of bounded size, cut at white space where there is any."""
    while len(data) > PIECE_BYTES:
        cut = max(data.rfind(b" ", 1, PIECE_BYTES), data.rfind(b"\n", 1, PIECE_BYTES))
        cut = cut if cut > 0 else PIECE_BYTES
        yield data[:cut]
        data = data[cut:]
    yield data


def text_features(text: str | bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of a text and the share of each."""
    counts: dict[int, int] | np.ndarray = np.zeros(BUCKETS, np.int64)
    for piece in _pieces(utf8(text)):
        counts += np.bincount(_features(piece), minlength=BUCKETS)
    used = np.flatnonzero(counts)
    return used, (counts[used] / max(counts.sum(), 1)).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """A trained model: the log-odds each feature adds, and those of a text without features."""

    weights: np.ndarray
    bias: float
    prior: float

    def score(self, text: str | bytes | None) -> float:
        """The probability that a text is good."""
        total, n = 0.0, 0
        for piece in _pieces(utf8(text)):
            found = _features(piece)
            total, n = total + float(self.weights[found].sum(dtype=np.float64)), n + len(found)
        return 1 / (1 + np.exp(-np.clip(total / n + self.bias, -50, 50))) if n else self.prior


def fit(
    texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, dim: int = 8, epochs: int = 5, rate: float = 0.5, seed: int = 7
) -> QualityModel:
    """Train on (features, shares) of each text and its label, 0 or 1."""
    rng = np.random.default_rng(seed)
    table = rng.uniform(-1 / dim, 1 / dim, (BUCKETS, dim)).astype(np.float32)
    out, bias = np.zeros((2, dim), np.float32), np.zeros(2, np.float32)
    prior = float((np.sum(labels) + 1) / (len(labels) + 2))
    usable = [i for i, (used, _) in enumerate(texts) if len(used)]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(usable):
            used, share = texts[i]
            mean = share @ table[used]
            z = out @ mean + bias
            p = np.exp(z - z.max())
            error = p / p.sum()
            error[labels[i]] -= 1
            # a share is small, so the table's step is scaled up by the number of features
            back = error @ out
            out -= step * np.outer(error, mean)
            bias -= step * error
            table[used] -= (step * min(len(used), 200)) * np.outer(share, back)
    return QualityModel(table @ (out[1] - out[0]), float(bias[1] - bias[0]), prior)


def train_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None, max_texts: int = 3000, max_features: int = 20_000_000) -> QualityModel:
    """Fit a model to ``labels.quality`` of the documents that ``usable`` allows.

    The sample is the ``max_texts`` labelled texts that come first by a hash of
    their id, less those beyond ``max_features`` distinct features in all; every
    text in it is read whole, and they are trained on in that order, so the model
    does not depend on how the rows are partitioned. Documents with a null or contradictory label are
    left out. Without an example the model gives every text 0.5.
    """
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("low"), F.max("quality").alias("good"))
    marks = marks.where("low = good and good in (0, 1)").select("doc_id", "good")
    marks = marks.where(usable) if usable is not None else marks
    # orders every id alike; documents may lack some of the labelled ones, so the bound is applied twice
    chosen = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("good", "text", F.xxhash64("doc_id").alias("place"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_features(text.as_py()) for text in batch.column(1)]
            used = pa.array([u.astype(np.int32).tobytes() for u, _ in found], pa.binary())
            shares = pa.array([s.tobytes() for _, s in found], pa.binary())
            yield pa.record_batch([batch.column(0), used, shares, batch.column(2)], ["good", "used", "share", "place"])

    examples = sample.select(F.col("good").cast("int"), F.col("text").cast("binary"), "place").mapInArrow(
        extract, "good int, used binary, share binary, place long"
    )
    texts, good, total = [], [], 0
    for row in examples.orderBy("place", "used", "share").limit(max_texts).toLocalIterator():
        total += len(row.used) // 4
        if total > max_features:
            break
        texts.append((np.frombuffer(row.used, np.int32), np.frombuffer(row.share, np.float32)))
        good.append(row.good)
    return fit(texts, np.array(good, np.int64))


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) of every document, from its text alone."""
    known = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [known.value.score(text.as_py()) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(score, f"doc_id {kind}, score double")


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores ``threshold`` or more, with all their columns."""
    known, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([known.value.score(t.as_py()) >= threshold for t in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
