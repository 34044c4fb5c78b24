"""64-bit hashes of the words of a text, computed with numpy over its UTF-8 bytes.

A word's hash is a polynomial in its bytes modulo 2**64, read off prefix sums,
so a whole text is hashed without a Python object per word. Two different words
share a hash with probability near 2**-60.
"""

from __future__ import annotations

import numpy as np

#: Bytes hashed at once; a longer text is cut between words.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Splitmix64's finaliser: spreads every input bit over the whole word."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_class(pattern_bytes: bytes) -> np.ndarray:
    """A 256-entry table that is False for the given bytes and True for all others."""
    table = np.ones(256, bool)
    table[list(pattern_bytes)] = False
    return table


#: Everything but ASCII white space belongs to a word.
NON_SPACE = byte_class(b" \t\n\v\f\r")
#: ASCII letters and digits and every character beyond ASCII belong to a word.
ALPHANUMERIC = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))
#: Maps A-Z to a-z and leaves all other bytes as they are.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_LETTERS = mix(np.arange(1, 257, dtype=np.uint64))
_powers = np.ones(1, np.uint64)
_inverse = np.ones(1, np.uint64)


def _grow_powers(n: int) -> None:
    global _powers, _inverse
    if len(_powers) < n:
        size = max(n, 2 * len(_powers))
        for name, base in (("_powers", _BASE), ("_inverse", pow(_BASE, -1, 1 << 64))):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            globals()[name] = np.multiply.accumulate(p)


def word_bounds(data: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the maximal runs of word bytes in ``data``."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = is_word[data]
    edge = np.diff(inside)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def _chunks(data: np.ndarray, is_word: np.ndarray):
    start = 0
    while len(data) - start > CHUNK_BYTES:
        gaps = np.flatnonzero(~is_word[data[start : start + CHUNK_BYTES]])
        end = start + CHUNK_BYTES
        if len(gaps):
            end = start + int(gaps[-1]) + 1
        else:  # one word fills the chunk: go on to its end
            while end < len(data) and is_word[data[end]]:
                end += 1
        yield data[start:end]
        start = end
    yield data[start:]


def utf8(text: str | bytes | None) -> bytes:
    """The text's UTF-8 bytes; none for null."""
    return text if isinstance(text, bytes) else (text or "").encode("utf-8")


def located_words(text: str | bytes | None, is_word: np.ndarray = ALPHANUMERIC) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of each word of ``text`` in order, A-Z lower-cased."""
    data = LOWER[np.frombuffer(utf8(text), np.uint8)]
    parts, at = [], 0
    for chunk in _chunks(data, is_word):
        starts, ends = word_bounds(chunk, is_word)
        _grow_powers(len(chunk) + 1)
        sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(_LETTERS[chunk] * _powers[: len(chunk)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * _inverse[starts] + (ends - starts).astype(np.uint64))
        parts.append((hashes, starts + at, ends + at))
        at += len(chunk)
    return parts[0] if len(parts) == 1 else tuple(np.concatenate(x) for x in zip(*parts))


def word_hashes(text: str | bytes | None, is_word: np.ndarray = ALPHANUMERIC) -> np.ndarray:
    """The hash of each word of ``text`` in order, A-Z lower-cased; none for null."""
    return located_words(text, is_word)[0]


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of ``n`` consecutive words."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    out = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        out = mix(out + words[i : len(words) - n + 1 + i]) if i else mix(words[: len(out)])
    return out
