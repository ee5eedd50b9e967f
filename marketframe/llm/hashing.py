"""Vectorized 64-bit hashes of words and of byte strings in large buffers."""

from __future__ import annotations

import functools

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


LETTERS = mix64(np.arange(1, 257, dtype=np.uint64))


INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    tables = []
    for base in (BASE, INVERSE):
        powers = np.full(size, base, dtype=np.uint64)
        powers[0] = 1
        tables.append(np.multiply.accumulate(powers))
    return tables[0], tables[1]


class RollingHash:
    """Hashes of any slices of one buffer: equal slices have equal hashes in every buffer."""

    def __init__(self, data: np.ndarray):
        """``data`` holds bytes, or code points as 32-bit numbers."""
        powers, self._back = _powers(1 << max(20, int(len(data)).bit_length()))
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        letters = LETTERS[data] if data.dtype == np.uint8 else mix64(data.astype(np.uint64) + np.uint64(1))
        np.cumsum(letters * powers[: len(data)], out=self._sums[1:])

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        content = (self._sums[ends] - self._sums[starts]) * self._back[starts]
        return mix64(content + (ends - starts).astype(np.uint64))

    def grams(self, size: int) -> np.ndarray:
        """Hashes of the slices of ``size`` bytes at every position."""
        content = (self._sums[size:] - self._sums[:-size]) * self._back[: len(self._sums) - size]
        return mix64(content + np.uint64(size))


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word of a text, A to Z lower-cased; words are split at ASCII white space."""
    data = LOWER[np.frombuffer(text, dtype=np.uint8)]
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    return RollingHash(data).slices(edges[0::2], edges[1::2])
