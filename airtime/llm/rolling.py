"""Hashes of any stretch of a long sequence, from one pass over it."""

from __future__ import annotations

import numpy as np

# An odd multiplier and its inverse modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, count: int) -> np.ndarray:
    if len(_powers.get(base, ())) < count:
        table = np.full(max(count, 1 << 21), base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (reversibly, so distinct values stay distinct)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class StretchHashes:
    """Polynomial hashes modulo 2 ** 64 of stretches ``codes[begin:end]``.

    ``codes`` are random-looking 64-bit values, one for each distinct token, so
    equal stretches have equal hashes wherever they stand.
    """

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _powers_of(BASE, len(codes)), out=self.sums[1:])
        self.back = _powers_of(INVERSE, len(codes) + 1)

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[begin]) * self.back[begin])

    def all_of(self, width: int) -> np.ndarray:
        """Hashes of every stretch of ``width`` tokens."""
        return mix((self.sums[width:] - self.sums[:-width]) * self.back[:len(self.sums) - width])
