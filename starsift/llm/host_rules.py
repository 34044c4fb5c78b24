"""Quality rules judged by host: documents of hosts that mostly fail a rule go.

One document that fails a rule says little about where it came from; many do.
Every text is measured once. The failures of each rule are counted by host, and
a host's rate is shrunk towards the rate of all documents by a beta prior that
is fitted to how much hosts really differ: a host with few documents stays near
the common rate, a large one keeps its own. A host is rejected if a shrunk rate
lies more than half-way from the common rate to 1; its verdict is joined back to
its documents. A rule that most documents fail thus rejects no ordinary host.

A document without a host (null or empty) is judged by its own text alone. A null
text has no words. Ids may be null or repeat; every row gets its own result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.hashing import ngram_hashes, utf8
from starsift.operators.skew import split_hot_join
from starsift.session import materialize

WINDOW = 5
SYMBOLS = b"#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words"]


@dataclass(frozen=True)
class HostLimits:
    """When a host is rejected.

    ``excess``: how far from the common rate (0) to 1 (1) a host's shrunk rate may lie.
    ``least_weight``: documents that the prior counts for at least, so that a host
    with one or two documents is never condemned for them.
    ``weight``: the same where hosts can't show how much they differ, such as a
    table with one host.
    """

    excess: float = 0.5
    least_weight: float = 5.0
    weight: float = 20.0


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside any run of ``window`` words that occurs twice or more, its first place included."""
    if len(words) <= window:
        return 0
    code: dict[bytes, int] = {}
    codes = np.fromiter((code.setdefault(w, len(code)) for w in words), np.uint64, len(words))
    _, which, times = np.unique(ngram_hashes(codes, window), return_inverse=True, return_counts=True)
    edge = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(times[which] > 1)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + window, -1)
    return int((np.cumsum(edge) > 0).sum())


def measure(text: bytes | str | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text. White space is ASCII's; ``\\n`` ends a line."""
    data = utf8(text)
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    letters = np.frombuffer(b"".join(words), np.uint8)
    return (
        len(words),
        int(((letters & 0xC0) != 0x80).sum()),  # bytes that begin a character
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        len(lines),
        repeated_words(words),
    )


def measure_texts(docs: DataFrame, host: str = "source") -> DataFrame:
    """``doc_id``, ``host`` and the measures of every row of ``docs``, in one pass over the texts."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([measure(t.as_py()) for t in batch.column(2)], np.int64).reshape(-1, len(MEASURES))
            yield pa.record_batch([batch.column(0), batch.column(1), *map(pa.array, found.T.copy())], ["doc_id", "host", *MEASURES])

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = docs.select("doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.col("text").cast("binary"))
    return columns.mapInArrow(scan, f"doc_id {kind}, host string, " + ", ".join(f"{m} long" for m in MEASURES))


def failures() -> dict[str, Column]:
    """Each rule's failure, over the columns of ``MEASURES``."""
    words = F.col("n_words")
    return {
        "short": words < 10,
        "repetitive": 100 * F.col("n_repeat_words") > 20 * words,
        "symbols": 10 * F.col("n_symbols") > words,
        "same_lines": 100 * F.col("n_dup_lines") > 30 * F.col("n_lines"),
        "odd_words": (F.col("word_chars") < 3 * words) | (F.col("word_chars") > 12 * words),
    }


def shrunk_rates(counts: DataFrame, limits: HostLimits = HostLimits()) -> DataFrame:
    """``counts`` (host, n and one count for each rule) with ``<rule>_rate`` and ``host_kept``.

    The beta prior's mean is the rate over all documents. Its weight comes from the
    spread of hosts' rates beyond what chance gives (method of moments), out of
    sums over hosts; no list of hosts leaves the executors.
    """
    rules = list(failures())
    n = F.col("n").cast("double")
    sums = [F.count("*").alias("hosts"), F.sum(n).alias("docs"), F.sum(n * n).alias("squares")]
    sums += [F.sum(r).alias(r) for r in rules] + [F.sum(F.col(r) * F.col(r) / n).alias(f"{r}_spread") for r in rules]
    total = counts.where("host != ''").agg(*sums).first()
    rates, fine = [], F.lit(True)
    for r in rules:
        mean = (total[r] or 0) / total["docs"] if total["docs"] else 0.0
        chance, free, weight = mean * (1 - mean), total["hosts"] - 1, limits.weight
        if chance > 0 and free > 0:
            spread = total[f"{r}_spread"] - mean * mean * total["docs"]
            room = (total["docs"] - total["squares"] / total["docs"] - free) * chance
            alike = (spread - free * chance) / room if room > 0 else 0.0
            alike = min(max(alike, 1e-6), 1.0)  # near 0: hosts are alike; 1: each has one kind of document
            weight = max((1 - alike) / alike, limits.least_weight)
        rate = (F.col(r) + weight * mean) / (n + weight)
        rates.append(rate.alias(f"{r}_rate"))
        fine &= rate <= mean + limits.excess * (1 - mean)
    return counts.select("host", "n", *rates, ((F.col("host") == "") | fine).alias("host_kept"))


def judge_hosts(measured: DataFrame, limits: HostLimits = HostLimits()) -> DataFrame:
    """One row for each host: ``n`` documents, the shrunk rate of each rule and ``host_kept``."""
    counts = measured.groupBy("host").agg(F.count("*").alias("n"), *[F.count_if(c).alias(r) for r, c in failures().items()])
    return shrunk_rates(materialize(counts), limits)


def judge_documents(docs: DataFrame, host: str = "source", limits: HostLimits = HostLimits()) -> DataFrame:
    """Every row's measures, ``base_failed`` by its own text, ``host_kept`` and ``kept``.

    ``base_failed``: too few words, or too many of them in repeated runs. A host may
    hold any share of the rows: large ones are matched without a shuffle.
    """
    measured = materialize(measure_texts(docs, host))
    hosts = judge_hosts(measured, limits)
    failed = failures()
    judged = split_hot_join(measured, hosts.select("host", "n", "host_kept"), ["host"], "n")
    judged = judged.withColumn("base_failed", failed["short"] | failed["repetitive"])
    return judged.select("doc_id", "host", *MEASURES, "base_failed", "host_kept", (~F.col("base_failed") & F.col("host_kept")).alias("kept"))
