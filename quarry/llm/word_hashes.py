"""Hashes of the words of a text and of runs of words, computed for a whole text at once.

Words are the runs of characters other than ASCII white space. Equal words, and equal runs
of words, have equal 64-bit hashes in every process. All sums are taken modulo 2**64.
"""

from __future__ import annotations

import numpy as np

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTES = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15
_INVERSE = pow(_STEP, -1, 2**64)
# bytes hashed at a time; longer texts are cut between words
_SLICE = 1 << 20

_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 4096), base, np.uint64)
        known[0] = 1
        known = np.cumprod(known, dtype=np.uint64)
        if n <= _SLICE:
            _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values over each other; different values stay different."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _next_space(data: np.ndarray, begin: int) -> int:
    for at in range(begin, len(data), _SLICE):
        white = _WHITE[data[at:at + _SLICE]]
        if white.any():
            return at + int(white.argmax())
    return len(data)


def _hash_slice(data: np.ndarray, leading: int | None) -> np.ndarray:
    solid = ~_WHITE[data]
    edges = np.flatnonzero(np.diff(solid, prepend=False, append=False))
    sizes = edges[1::2] - edges[::2]
    if not len(sizes):
        return np.zeros(0, np.uint64)
    starts = np.cumsum(sizes) - sizes
    place = np.arange(int(sizes.sum())) - np.repeat(starts, sizes)
    values = _BYTES[data[solid]] * _power(_STEP, int(sizes.max()))[place]
    if leading:
        values[place >= leading] = 0
    return np.add.reduceat(values, starts)


def word_hashes(text: str, lower: bool = False, leading: int | None = None) -> np.ndarray:
    """The hash of each word of ``text``; with ``lower``, A-Z count as a-z.

    With ``leading``, words that start with the same so many bytes have the same hash.
    """
    data = np.frombuffer(text.encode(), np.uint8)
    if lower:
        data = _LOWER[data]
    parts, begin = [np.zeros(0, np.uint64)], 0
    while begin < len(data):
        end = _next_space(data, begin + _SLICE)
        parts.append(_hash_slice(data[begin:end], leading))
        begin = end
    return mix(np.concatenate(parts))


class RunHashes:
    """Hashes of any runs of words of one text, each in constant time."""

    def __init__(self, words: np.ndarray):
        sums = np.cumsum(words * _power(_STEP, len(words)), dtype=np.uint64)
        self.sums = np.concatenate([np.zeros(1, np.uint64), sums])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of the words from each start up to, not including, its end."""
        shift = _power(_INVERSE, len(self.sums))[starts]
        return mix((self.sums[ends] - self.sums[starts]) * shift + (ends - starts).astype(np.uint64))

    def all(self, n: int) -> np.ndarray:
        """The hash of every run of ``n`` words, in order."""
        starts = np.arange(max(0, len(self.sums) - n))
        return self.of(starts, starts + n)
