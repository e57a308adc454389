"""Word shingles of texts as 64-bit hashes, computed for many documents at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BLANK = b" \t\n\v\f\r"
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """A random number for each byte (A-Z as a-z, white space as 0), and which bytes are white space."""
    codes = np.random.default_rng(20).integers(1, 2 ** 63, 256, dtype=np.uint64)
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    blank = np.isin(np.arange(256), list(BLANK))
    codes[blank] = 0
    return codes, blank


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and their inverses."""
    up = np.full(n, _BASE, np.uint64)
    down = np.full(n, pow(_BASE, -1, 2 ** 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of ``h`` over the whole number."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


def shingle_sets(raw: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """For each document in ``raw``, the sorted distinct hashes of its shingles of ``size`` words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A document with fewer
    words has all of them as its only shingle; one without words has none.
    """
    if not len(raw):
        return [np.zeros(0, np.uint64)] * (len(offsets) - 1)
    codes, blank = _tables()
    up, down = _powers(1 << max(20, int(len(raw)).bit_length()))
    inside = ~blank[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(raw))]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes[raw] * up[:len(raw)])])
    # White space adds 0, so a word's sum may run up to the start of the next word.
    stops = np.append(starts[1:], len(raw))
    words = mixed((sums[stops] - sums[starts]) * down[starts]) if len(starts) else np.zeros(0, np.uint64)
    runs = _joined([words[k:len(words) - size + 1 + k] for k in range(size)]) if len(words) >= size else words[:0]
    first = np.searchsorted(starts, offsets)
    return [np.unique(runs[a:b - size + 1]) if b - a >= size else _joined([words[k:k + 1] for k in range(a, b)])
            for a, b in zip(first, first[1:])]


def _joined(words: list[np.ndarray]) -> np.ndarray:
    """One hash for words that follow one another."""
    total = np.zeros(len(words[0]) if words else 0, np.uint64)
    for word in words:
        total = mixed(total * np.uint64(3) + word)
    return total
