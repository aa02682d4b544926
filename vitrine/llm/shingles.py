"""The set of word shingles of a text, as 64-bit hashes."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count`` - 1 at least, modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, 1 << 16), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.multiply.accumulate(known)
    return known[:count]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of the input over the whole number."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per run of characters between ASCII white space, A-Z read as a-z."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    if not len(data):
        return np.empty(0, np.uint64)
    white = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], white, [True]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    lower = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    # Differences of running sums give every word's polynomial at once.
    sums = np.concatenate([[np.uint64(0)], np.cumsum((lower + np.uint64(1)) * _power(BASE, len(data)), dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * _power(INVERSE, len(data) + 1)[starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: str | None, size: int = 3) -> np.ndarray:
    """Sorted distinct shingles of ``size`` words; a shorter text is one shingle, an empty one none."""
    words = word_hashes(text)
    width = min(size, len(words))
    if not width:
        return words
    h = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        h = mix(h + words[k : len(words) - width + 1 + k])
    return np.unique(h)
