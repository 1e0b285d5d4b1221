"""Vectorised hashes of words and of fixed-length windows over bytes or words.

A window's hash is a polynomial over its values, read off one running sum, so its
cost does not depend on the window's length. Equal windows have equal hashes; unequal
ones collide with a chance near 2**-64.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.int64).astype(np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_up_to(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, 1 << 16), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (a one-to-one map)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class RollingHash:
    """Hashes of slices of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        power, self._inverse = _powers_up_to(len(values) + 1)
        self._sum = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * power[:len(values)], out=self._sum[1:])

    def slices(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sum[end] - self._sum[start]) * self._inverse[start])

    def windows(self, size: int) -> np.ndarray:
        """One hash for every window of ``size`` values, in order."""
        n = len(self._sum) - size
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sum[size:] - self._sum[:n]) * self._inverse[:n])


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTES[data]


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of bytes other than space and 0x09-0x0D: starts, ends, and words before each document.

    Words never cross documents; the third array has one entry more than documents.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    solid = ~_SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    before = np.zeros(len(data), bool)
    before[1:] = solid[:-1]
    starts = np.flatnonzero(solid & (~before | first[:-1]))
    after = np.zeros(len(data), bool)
    after[:-1] = solid[1:]
    ends = np.flatnonzero(solid & (~after | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def within(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows of ``size`` that lie inside one document, and their document."""
    count = np.maximum(np.diff(offsets) - size + 1, 0)
    doc = np.repeat(np.arange(len(count)), count)
    first = np.cumsum(count) - count
    return np.arange(len(doc)) - first[doc] + offsets[:-1][doc], doc


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every window of ``size`` values."""
    reach = 1
    while reach * 2 <= size:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return values if reach == size else np.minimum(values[:reach - size], values[size - reach:])
