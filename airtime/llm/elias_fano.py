"""Elias-Fano coding of non-decreasing integers, with select."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# One stored bit position for so many values: select scans at most this many set bits.
SAMPLE = 256


@dataclass(frozen=True)
class EliasFano:
    """``count`` non-decreasing integers in about ``2 + log2(largest / count)`` bits each.

    The ``low_bits`` lowest bits of each value stand packed in ``low``.  The
    rest is written in unary in ``high``: value ``i`` sets bit ``(value >>
    low_bits) + i``.  ``samples`` holds the place of every 256th set bit, so
    ``select`` jumps near its bit and scans a few bytes.
    """

    count: int
    low_bits: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n = len(values)
        if not n:
            return cls(0, 0, b"", b"", b"")
        bits = max(0, (int(values[-1]) // n).bit_length() - 1)
        low = (values[:, None] >> np.arange(bits, dtype=np.uint64)) & np.uint64(1)
        places = (values >> np.uint64(bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1, np.uint8)
        high[places] = 1
        return cls(n, bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes(), places[::SAMPLE].astype("<u4").tobytes())

    def select(self, i: int) -> int:
        """The value number ``i``."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        place = int(np.frombuffer(self.samples, "<u4", 1, i // SAMPLE * 4)[0])
        left = i % SAMPLE
        at = place // 8
        seen = bin(self.high[at] & ((1 << place % 8) - 1)).count("1")
        left += seen
        while (ones := self.high[at].bit_count()) <= left:
            left -= ones
            at += 1
        byte = self.high[at]
        for _ in range(left):
            byte &= byte - 1
        high = at * 8 + (byte & -byte).bit_length() - 1 - i
        first = i * self.low_bits
        window = int.from_bytes(self.low[first // 8:(first + self.low_bits + 7) // 8], "little")
        return high << self.low_bits | (window >> first % 8) & ((1 << self.low_bits) - 1)

    def decode(self) -> np.ndarray:
        """All values."""
        if not self.count:
            return np.zeros(0, np.int64)
        places = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        high = (places - np.arange(self.count)) << self.low_bits
        if not self.low_bits:
            return high
        low = np.unpackbits(np.frombuffer(self.low, np.uint8), count=self.count * self.low_bits, bitorder="little")
        return high | low.reshape(self.count, -1).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
