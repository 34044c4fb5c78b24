"""Benchmark decontamination with a generalised suffix automaton of the test items.

The automaton recognises every run of words that occurs in any item. Documents
are streamed through it: at each word it knows the longest run of item words
that ends there. A *window* is a run of ``window`` item words, or a whole item
that is shorter; every document word inside an occurrence of a window is hit.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
lower-cased. Null and empty texts have no words and no hits; an item without
words matches nothing; repeated items and documents are treated like any other.

Most document words are settled without the automaton: a match of two or more
words needs each neighbouring pair to occur in an item, so only runs of such
pairs that are at least as long as the shortest window are streamed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.hashing import located_words, word_hashes

#: The automaton is held by the driver and every worker, so its input is bounded.
MAX_ITEM_WORDS = 2_000_000


class ItemAutomaton:
    """Generalised suffix automaton over the words of ``items``, (id, text) pairs."""

    def __init__(self, items: Iterable[tuple[object, str | None]], window: int = 10):
        hashed = [(str(i), word_hashes(text)) for i, text in items]
        hashed = [(i, w) for i, w in hashed if len(w)]
        if sum(len(w) for _, w in hashed) > MAX_ITEM_WORDS:
            raise ValueError(f"the test items hold over {MAX_ITEM_WORDS} words; decontaminate by parts of them")
        self.window = window
        self.vocabulary = np.unique(np.concatenate([w for _, w in hashed])) if hashed else np.empty(0, np.uint64)
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(i, np.searchsorted(self.vocabulary, w)) for i, w in hashed]
        pairs = [np.empty(0, np.int64)]
        for _, words in coded:
            last = 0
            for w in words.tolist():
                last = self._extend(last, w)
            pairs.append(words[:-1] * len(self.vocabulary) + words[1:])
        self.pairs = np.unique(np.concatenate(pairs))
        self.shortest = min((min(len(w), window) for _, w in coded if len(w) > 1), default=window)
        #: Items by the state of a full window, and by the state and length of a shorter whole item.
        self.of_window: dict[int, set[str]] = {}
        self.of_short: dict[int, set[str]] = {}
        for item, words in coded:
            if len(words) < window:
                state, _ = self._run(words.tolist())[-1]
                self.of_short.setdefault(state, set()).add(item)
                continue
            for state, n in self._run(words.tolist()):
                if n >= window:
                    self.of_window.setdefault(self._suffix(state, window), set()).add(item)

    def _extend(self, last: int, w: int) -> int:
        """Add word ``w`` after state ``last``; the state of the item so far."""
        if w in self.next[last]:
            q = self.next[last][w]
            return q if self.length[q] == self.length[last] + 1 else self._split(last, w, q)
        new, p = self._state(self.length[last] + 1, {}), last
        while p >= 0 and w not in self.next[p]:
            self.next[p][w] = new
            p = self.link[p]
        if p < 0:
            self.link[new] = 0
        else:
            q = self.next[p][w]
            self.link[new] = q if self.length[q] == self.length[p] + 1 else self._split(p, w, q)
        return new

    def _state(self, length: int, follows: dict[int, int]) -> int:
        self.length.append(length)
        self.next.append(follows)
        self.link.append(0)
        return len(self.length) - 1

    def _split(self, p: int, w: int, q: int) -> int:
        """Divide state ``q``: runs of up to ``length[p] + 1`` words get a state of their own."""
        short = self._state(self.length[p] + 1, dict(self.next[q]))
        self.link[short], self.link[q] = self.link[q], short
        while p >= 0 and self.next[p].get(w) == q:
            self.next[p][w] = short
            p = self.link[p]
        return short

    def _run(self, words: list[int]) -> list[tuple[int, int]]:
        """After each word: the state and length of the longest item run that ends there."""
        state, n, out = 0, 0, []
        for w in words:
            while state and w not in self.next[state]:
                state = self.link[state]
                n = self.length[state]
            if w in self.next[state]:
                state, n = self.next[state][w], n + 1
            out.append((state, n))
        return out

    def _suffix(self, state: int, n: int) -> int:
        """The state of the last ``n`` words of the run at ``state``."""
        while self.length[self.link[state]] >= n:
            state = self.link[state]
        return state

    def matches(self, words: np.ndarray) -> tuple[np.ndarray, set[str]]:
        """For a document's word hashes: which words are hit, and the items whose windows occur."""
        hit, found = np.zeros(len(words), bool), set()
        if not len(self.vocabulary) or not len(words):
            return hit, found
        code = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = self.vocabulary[code] == words
        for state, items in self.of_short.items():
            if self.length[state] == 1:  # an item of one word needs no neighbour
                word = next(w for w, s in self.next[0].items() if s == state)
                if (same := known & (code == word)).any():
                    hit |= same
                    found |= items
        joined = known[:-1] & known[1:]
        at = np.flatnonzero(joined)
        pair = code[at] * len(self.vocabulary) + code[at + 1]
        near = np.minimum(np.searchsorted(self.pairs, pair), max(len(self.pairs) - 1, 0))
        joined[at] = self.pairs[near] == pair if len(self.pairs) else False
        edge = np.diff(np.concatenate([[0], joined.astype(np.int8), [0]]))
        for start, end in zip(np.flatnonzero(edge == 1).tolist(), (np.flatnonzero(edge == -1) + 1).tolist()):
            if end - start >= self.shortest:
                self._stream(code[start:end].tolist(), start, hit, found)
        return hit, found

    def _stream(self, words: list[int], start: int, hit: np.ndarray, found: set[str]) -> None:
        for i, (state, n) in enumerate(self._run(words), start + 1):
            if n >= self.window:
                state = self._suffix(state, self.window)
                if state in self.of_window:
                    hit[i - self.window : i] = True
                    found |= self.of_window[state]
                    n = self.window - 1
            # a shorter whole item ends here if its state is on the way to the root
            while state:
                if state in self.of_short and self.length[state] <= n:
                    hit[i - self.length[state] : i] = True
                    found |= self.of_short[state]
                state = self.link[state]


def automaton_of(benchmark: DataFrame, window: int = 10) -> ItemAutomaton:
    """The automaton of a table of test items (``item_id``, ``text``), whose size is checked."""
    return ItemAutomaton(((r[0], r[1]) for r in benchmark.select("item_id", "text").toLocalIterator()), window)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit`` and the sorted ``items`` it holds windows of."""
    known = docs.sparkSession.sparkContext.broadcast(automaton_of(benchmark, window))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_hit, items = [], [], []
            for text in batch.column(1):
                words = word_hashes(text.as_py())
                hit, found = known.value.matches(words)
                n_words.append(len(words))
                n_hit.append(int(hit.sum()))
                items.append(sorted(found))
            yield pa.record_batch(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(items, pa.list_(pa.string()))],
                ["doc_id", "n_words", "n_hit", "items"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        scan, f"doc_id {kind}, n_words long, n_hit long, items array<string>"
    )


def remove_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """``docs`` without the hit spans; documents of which more than ``max_coverage`` is hit go.

    All columns are kept; only ``text`` changes, and only where a window occurs.
    """
    known = docs.sparkSession.sparkContext.broadcast(automaton_of(benchmark, window))
    at = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keep = [], []
            for text in batch.column(at):
                data = text.as_py()
                words, starts, ends = located_words(data)
                hit, _ = known.value.matches(words)
                keep.append(hit.sum() <= max_coverage * len(words))
                texts.append(_without(data, hit, starts, ends) if hit.any() and keep[-1] else data)
            out = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
            yield out.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)


def _without(text: str, hit: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> str:
    """``text`` without each run of hit words, from its first letter to its last."""
    data, edge = text.encode("utf-8"), np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
    kept, at = [], 0
    for first, after in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)):
        kept.append(data[at : starts[first]])
        at = ends[after - 1]
    return b"".join([*kept, data[at:]]).decode("utf-8")


def items_digest(items: str = "items"):
    """SHA-256 in hex of an array column of item ids, comma-joined."""
    return F.sha2(F.array_join(items, ","), 256)
