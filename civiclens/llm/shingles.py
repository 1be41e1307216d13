"""Hashed words and word shingles of texts, as arrays for one document at a time."""

from __future__ import annotations

import numpy as np

WORDS_PER_SHINGLE = 5
_RNG = np.random.default_rng(5)
_ODD = _RNG.integers(1, 2**63, WORDS_PER_SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_BASE = 0x9E3779B97F4A7C15
#: Texts are hashed in pieces of about this many bytes, which bounds the memory that a long one takes.
_PIECE = 1 << 18


class WordHasher:
    """Hashes all words of a text at once: the hash of a word is the
    difference of two prefix sums over the bytes, shifted to the same place."""

    def __init__(self):
        self._grow(1 << 12)

    def _grow(self, n: int) -> None:
        self.power = np.multiply.accumulate(np.full(n, _BASE, np.uint64))
        self.inverse = np.multiply.accumulate(np.full(n, pow(_BASE, -1, 2**64), np.uint64))

    def __call__(self, text: str | None) -> np.ndarray:
        """Hashes of the lower-cased words of ``text``, in order."""
        data = np.frombuffer((text or "").lower().encode("utf-8", "surrogatepass"), np.uint8)
        pieces = []
        while len(data) > _PIECE:
            blanks = np.flatnonzero(_BLANK[data[_PIECE:]])
            cut = _PIECE + int(blanks[0]) if len(blanks) else len(data)
            pieces.append(self._hash(data[:cut]))
            data = data[cut:]
        return np.concatenate([*pieces, self._hash(data)]) if pieces else self._hash(data)

    def _hash(self, data: np.ndarray) -> np.ndarray:
        if len(data) > len(self.power):
            self._grow(2 * len(data))
        edges = np.flatnonzero(np.diff(_BLANK[data], prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * self.power[:len(data)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self.inverse[starts])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def ordered_shingles(words: np.ndarray) -> np.ndarray:
    """The shingle that begins at each of the hashed words. A text of fewer
    words than a shingle is one shingle; one without words has none."""
    size = min(WORDS_PER_SHINGLE, len(words))
    if not size:
        return words
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total += words[k:len(words) - size + 1 + k] * _ODD[k]
    return mixed(total)


def shingle_counts(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of hashed words, sorted, and how often each occurs."""
    total = np.sort(ordered_shingles(words))
    if not len(total):
        return total, np.zeros(0, np.int64)
    first = np.flatnonzero(np.concatenate([[True], total[1:] != total[:-1]]))
    return total[first], np.diff(first, append=len(total))


def band_keys(samples: np.ndarray, rows: int, bands: int | None = None) -> list[int]:
    """One signed 64-bit key for every ``rows`` samples, different for each
    band. ``bands`` tells how many belong to an item where there are several."""
    samples = samples.reshape(-1, rows)
    keys = np.arange(len(samples), dtype=np.uint64) % np.uint64(bands or max(1, len(samples))) + np.uint64(1)
    for column in samples.T:
        keys = mixed(keys * np.uint64(_BASE) + column)
    return keys.view(np.int64).tolist()


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Similarity of two sorted sets of shingles; 0 if both are empty."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / max(1, len(a) + len(b) - shared)
