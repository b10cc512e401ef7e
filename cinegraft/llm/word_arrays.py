"""Words and word shingles of many texts as NumPy arrays.

A word is a run of bytes outside space and 0x09-0x0D.  The texts of a batch are laid end to end
in one buffer, so that no Python loop runs over words; 64-bit hashes stand for words and shingles.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_WINDOW = 1 << 19
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """The words of a batch: byte offsets, 64-bit hashes and the first word of each text."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # texts + 1 entries
    begin: np.ndarray  # byte offset of each text, and of the end

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """How many bytes of each text ``marks`` selects."""
        return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[self.begin])

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """Index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def in_chunks(texts: Sequence[str | None], limit: int = 500_000) -> Iterator[slice]:
    """Slices of ``texts`` of about ``limit`` characters, so that arrays stay small; each text is whole."""
    begin = size = 0
    for i, text in enumerate(texts):
        size += len(text) if text is not None else 0
        if size >= limit:
            yield slice(begin, i + 1)
            begin, size = i + 1, 0
    if begin < len(texts):
        yield slice(begin, len(texts))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(_WINDOW, n)
    if size not in _POWERS:
        made = []
        for base in (_BASE, _INVERSE):
            powers = np.full(size, base, dtype=np.uint64)
            powers[0] = 1
            made.append(np.cumprod(powers, dtype=np.uint64))
        if size > _WINDOW:  # a single word of this length; not worth keeping
            return made[0], made[1]
        _POWERS[size] = (made[0], made[1])
    return _POWERS[size]


def _hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hash of each word, window by window; no window splits a word."""
    out = np.empty(len(start), dtype=np.uint64)
    i = 0
    while i < len(start):
        low = start[i]
        j = max(i + 1, int(np.searchsorted(end, low + _WINDOW, side="right")))
        powers, inverse = _powers(int(end[j - 1] - low))
        part = data[low : end[j - 1]].astype(np.uint64)
        part += np.uint64(1)
        part *= powers[: len(part)]
        total = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part, out=total[1:])
        a, b = start[i:j] - low, end[i:j] - low
        out[i:j] = (total[b] - total[a]) * inverse[a]
        i = j
    return mix(out)


def words_of(texts: Sequence[str | None], lower: bool = False) -> Words:
    """The words of each text; a null text has none.  ``lower`` folds A-Z only."""
    encoded = [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join([b"", *encoded, b""]), dtype=np.uint8)
    if lower:
        data = _LOWER[data]
    space = IS_SPACE[data]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    start, end = edge[::2], edge[1::2]
    begins = np.cumsum([1, *(len(e) + 1 for e in encoded)])
    return Words(data, start, end, _hash_words(data, start, end), np.searchsorted(start, begins), begins)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(hash, first word)`` of every run of ``size`` words that lies inside one text."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    text = words.text
    at = np.flatnonzero(text[:n] == text[size - 1 :])
    total = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        total *= np.uint64(_BASE)
        total += words.hash[k : k + n]
    return mix(total[at]), at


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text: sorted hashes, and where each text's begin.

    A text of fewer than ``size`` words has its whole sequence as its one shingle; a text without
    words has none.
    """
    hashes, at = windows(words, size)
    text = words.text[at]
    counts = words.counts
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = counts[short].astype(np.uint64)
        for k in range(size - 1):
            has = counts[short] > k
            word = words.hash[np.where(has, words.first[short] + k, 0)]
            whole = np.where(has, whole * np.uint64(_BASE) + word, whole)
        hashes, text = np.concatenate([hashes, mix(whole)]), np.concatenate([text, short])
    bounds = np.searchsorted(text, np.arange(len(counts) + 1)) if not len(short) else None
    if bounds is None:
        order = np.argsort(text, kind="stable")
        hashes, text = hashes[order], text[order]
        bounds = np.searchsorted(text, np.arange(len(counts) + 1))
    sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    return (np.concatenate(sets) if sets else hashes), np.cumsum([0, *map(len, sets)])
