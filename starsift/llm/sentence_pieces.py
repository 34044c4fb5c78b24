"""SentencePiece encoding and decoding with a suffix array over the batch's text.

The distinct words of a batch are joined to one text and indexed by a suffix
array. A binary search for every piece of the vocabulary gives the range of
suffixes that start with it, which are all its occurrences. Sorted by position,
these occurrences are the edges of a graph over the text, and one pass relaxes
them: it keeps, for every position, the edge that ends the encoding up to there.

For a byte-pair model an edge can extend an encoding only if the model leaves
the two pieces apart, that is if no merge of lower rank crosses their border.
Exactly one edge into each position passes, so the pass gives the model's own
segmentation. Characters that no piece covers become byte pieces.

White space is a word mark, as the model has it, and a word starts at each mark
that follows another character; no piece of the vocabulary reaches past one.
Null texts give null ids, empty texts none. Decoding returns the text exactly
if it holds no word mark character itself.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

MARK = "▁"
#: Stands between the words of an indexed text; no valid text holds it.
BORDER = "\ud800"
#: Characters indexed at once; more new words are taken in parts.
INDEX_CHARS = 1 << 17
#: Encoded words, and judged pairs of pieces, that a worker keeps between batches.
KEPT = 500_000
#: Stands for a character that no piece covers; it never joins its neighbours.
UNCOVERED = -1
#: Marks a position that no encoding has reached.
UNREACHED = -2


def _order(key: np.ndarray, bits: int) -> np.ndarray:
    """The positions of ``key``, whose values have ``bits`` bits, in ascending order of value."""
    width = len(key).bit_length()
    if bits + width > 64:
        return np.argsort(key, kind="stable")
    # sorting values that carry their position is several times faster than an indirect sort
    packed = np.sort(key << np.uint64(width) | np.arange(len(key), dtype=np.uint64))
    return (packed & np.uint64((1 << width) - 1)).astype(np.int64)


def _suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes of ``codes`` (16-bit values) in order of their first ``depth`` codes, by prefix doubling."""
    rank, known, bits = codes, 1, 16
    while True:
        later = np.zeros(len(codes), np.uint64)
        later[: len(codes) - known] = rank[known:]
        key = rank << np.uint64(bits) | later
        order, known = _order(key, 2 * bits), 2 * known
        if known >= depth:
            return order
        step = np.diff(key[order], prepend=key[order[:1]]) != 0
        rank = np.empty(len(codes), np.uint64)
        rank[order] = np.cumsum(step) + 1
        bits = (len(codes) + 1).bit_length()


class PieceModel:
    """The pieces of a byte-pair SentencePiece model and the encoder built on them."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        self.byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        self.pieces = {i: model.id_to_piece(i) for i in ids if i not in special and not model.is_byte(i)}
        if any(MARK in p.lstrip(MARK) for p in self.pieces.values()):
            raise ValueError("a piece of this model reaches over the start of a word")
        self.ids = {p: i for i, p in self.pieces.items()}
        if any("\n" in p for p in self.ids):
            raise ValueError("a piece of this model reaches over the end of a line")
        self.words_of = re.compile(f"\n|{MARK}+[^{MARK}\n]*|[^{MARK}\n]+").findall
        self.rank = {p: -model.get_score(i) for p, i in self.ids.items()}
        self.bytes_of = [b""] * len(ids)
        for i, p in self.pieces.items():
            self.bytes_of[i] = p.replace(MARK, " ").encode()
        for b, i in self.byte_ids.items():
            self.bytes_of[i] = bytes([b])
        self.longest = max(map(len, self.ids))
        self.code = {c: n for n, c in enumerate(sorted({c for p in self.ids for c in p}), 1)}
        self.names = sorted(self.ids)
        self.name_ids = np.array([self.ids[p] for p in self.names], np.int32)
        keys = [b"".join(self.code[c].to_bytes(2, "big") for c in p) for p in self.names]
        width = 2 * self.longest
        self.first = np.array(keys, f"S{width}")
        self.after = np.array([k.ljust(width, b"\xff") for k in keys], f"S{width}")
        self.lengths = np.array([len(p) for p in self.names])
        self.words: dict[str, bytes] = {}
        self.spines: dict[tuple[int, int], list[str]] = {}
        #: Pairs of pieces judged so far, in ascending order, and whether they stay apart.
        self.pairs, self.stay = np.empty(0, np.int64), np.empty(0, bool)

    def _spine(self, piece: str, end: int) -> list[str]:
        """The parts at one end of ``piece`` (0: left, -1: right) while it is merged, from a character up."""
        parts, out = list(piece), [piece[end]]
        while len(parts) > 1:
            joins = [(self.rank.get(a + b, float("inf")), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            _, i = min(joins)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            if parts[end] != out[-1]:
                out.append(parts[end])
        return out

    def apart(self, left: int, right: int) -> bool:
        """Whether the model leaves two neighbouring pieces unmerged."""
        for key in ((left, -1), (right, 0)):
            if key not in self.spines:
                self.spines[key] = self._spine(self.pieces[key[0]], key[1])
        a, b = self.spines[left, -1], self.spines[right, 0]
        never, i, j = float("inf"), 0, 0
        while True:
            up_a = self.rank[a[i + 1]] if i + 1 < len(a) else never
            up_b = self.rank[b[j + 1]] if j + 1 < len(b) else never
            over = self.rank.get(a[i] + b[j], never)
            # of equal merges the leftmost comes first
            if over < up_a and over <= up_b and over < never:
                return False
            if up_a == up_b == never:
                return True
            i, j = (i + 1, j) if up_a <= up_b else (i, j + 1)

    def _all_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``apart`` for arrays of pieces; each pair is judged once."""
        pair = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, pair)
        new = np.ones(len(pair), bool)
        inside = at < len(self.pairs)
        new[inside] = self.pairs[at[inside]] != pair[inside]
        if new.any():
            fresh = np.unique(pair[new])
            stay = [self.apart(p >> 32, p & 0xFFFFFFFF) for p in fresh.tolist()]
            where = np.searchsorted(self.pairs, fresh)
            self.pairs, self.stay = np.insert(self.pairs, where, fresh), np.insert(self.stay, where, stay)
            at = np.searchsorted(self.pairs, pair)
        return self.stay[at]

    def _edges(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and piece of every occurrence of a piece in ``text``."""
        chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        distinct, which = np.unique(chars, return_inverse=True)
        codes = np.array([0 if chr(c) == BORDER else self.code.get(chr(c), 0xFFFE) for c in distinct], np.uint64)[which]
        suffixes = _suffix_array(codes, self.longest)
        padded = np.concatenate([codes, np.zeros(self.longest, np.uint64)]).astype(">u2")
        heads = np.lib.stride_tricks.sliding_window_view(padded, self.longest)[suffixes].view(f"S{2 * self.longest}").ravel()
        low, high = np.searchsorted(heads, self.first), np.searchsorted(heads, self.after, "right")
        n = high - low
        piece = np.repeat(np.arange(len(n)), n)
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
        start = suffixes[at]
        bare = np.flatnonzero(codes == 0xFFFE)
        start = np.concatenate([start, bare])
        end = np.concatenate([suffixes[at] + self.lengths[piece], bare + 1])
        ids = np.concatenate([self.name_ids[piece], np.full(len(bare), UNCOVERED)])
        return start, end, ids

    def _encode_words(self, words: list[str]) -> None:
        """Encode new words and keep the results."""
        text = BORDER.join(words)
        after = np.cumsum([len(w) + 1 for w in words]) - 1
        first = after - [len(w) for w in words]
        start, end, piece = self._edges(text)
        # words are relaxed side by side: first all edges that end one character into a word, then two, and so on
        depth = end - first[np.searchsorted(first, end - 1, "right") - 1]
        order = np.argsort(depth, kind="stable")
        start, end, piece, depth = start[order], end[order], piece[order], depth[order]
        last, begin = np.full(len(text) + 1, UNREACHED), np.zeros(len(text) + 1, np.int64)
        last[first] = UNCOVERED
        for a, b in itertools.pairwise([0, *(np.flatnonzero(np.diff(depth)) + 1).tolist(), len(depth)]):
            left, right = last[start[a:b]], piece[a:b]
            fits = left != UNREACHED
            judge = np.flatnonzero((left >= 0) & (right >= 0))
            fits[judge] = self._all_apart(left[judge], right[judge])
            to = end[a:b][fits]
            last[to], begin[to] = right[fits], start[a:b][fits]
        used, is_first, at = np.zeros(len(text) + 1, bool), np.zeros(len(text) + 1, bool), after
        is_first[first] = True
        while len(at):
            used[at] = True
            at = begin[at]
            at = at[~is_first[at]]
        path = np.flatnonzero(used)
        ids, bounds = last[path].astype(np.int32), np.searchsorted(path, np.append(first, len(text) + 1), "right")
        packed, bare = ids.tobytes(), ids == UNCOVERED
        has_bare = np.add.reduceat(bare, bounds[:-1]) > 0
        for w, a, b, odd in zip(words, bounds[:-1].tolist(), bounds[1:].tolist(), has_bare.tolist()):
            if odd:
                parts = zip(ids[a:b].tolist(), path[a:b].tolist())
                spelled = ([i] if i != UNCOVERED else [self.byte_ids[c] for c in text[end - 1].encode()] for i, end in parts)
                self.words[w] = np.array(list(itertools.chain.from_iterable(spelled)), np.int32).tobytes()
            else:
                self.words[w] = packed[4 * a : 4 * b]

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """The piece ids of each text of a batch."""
        split = [self.words_of(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        if len(self.words) > KEPT:
            self.words.clear()
        if len(self.pairs) > 4 * KEPT:
            self.pairs, self.stay = self.pairs[:0], self.stay[:0]
        part, size = [], 0
        for w in {w for words in split for w in words}.difference(self.words):
            part.append(w)
            size += len(w) + 1
            if size > INDEX_CHARS:
                self._encode_words(part)
                part, size = [], 0
        if part:
            self._encode_words(part)
        find = self.words.__getitem__
        return [None if t is None else np.frombuffer(b"".join(map(find, words)), np.int32) for t, words in zip(texts, split)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of piece ids."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _model(path: str) -> PieceModel:
    return PieceModel(path)


#: Texts encoded at once.
GROUP = 500


def _ids_array(ids: list[np.ndarray | None]) -> pa.Array:
    ends = np.cumsum([0] + [0 if x is None else len(x) for x in ids])
    flat = np.concatenate([x for x in ids if x is not None] or [np.empty(0, np.int32)])
    null = pa.array([x is None for x in ids], pa.bool_())
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()), mask=null)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with an array column ``pieces``, which replaces any column of that name.

    ``model_file`` is read by every worker, so it must lie at that path on each.
    """
    docs = docs.drop("pieces")
    at = docs.columns.index("text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(model_file)
        for whole in batches:
            for k in range(0, whole.num_rows, GROUP):
                batch = whole.slice(k, GROUP)
                ids = _ids_array(model.encode(batch.column(at).to_pylist()))
                yield pa.record_batch([*batch.columns, ids], [*batch.schema.names, "pieces"])

    return docs.mapInArrow(encode, StructType([*docs.schema, StructField("pieces", ArrayType(IntegerType()))]))


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text that its column ``pieces`` stands for, in place of ``pieces``."""
    rest = encoded.drop("decoded", "pieces")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(model_file)
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            ids, ends = column.values.to_numpy(), column.offsets.to_numpy()
            texts = [model.decode(ids[a:b]) if valid else None for a, b, valid in zip(ends, ends[1:], column.is_valid().to_pylist())]
            yield pa.record_batch([*batch.columns[:-1], pa.array(texts, pa.string())], [*batch.schema.names[:-1], "decoded"])

    return encoded.select(*rest.columns, "pieces").mapInArrow(decode, StructType([*rest.schema, StructField("decoded", StringType())]))
