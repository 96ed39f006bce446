"""Wavelet matrix: a sequence of numbers as bit planes, with access, counting and lookup.

Plane by plane, from the highest bit, the numbers are split stably: those with bit 0 first, then
those with bit 1. The planes with the number of ones before each block are all that is kept; every
number can be read, counted and found again from them.
"""

from __future__ import annotations

import struct

import numpy as np

MAGIC = b"WAVM"
HEADER = struct.Struct("<4sIQ")  # magic, planes, length
BLOCK = 512  # bits between two stored counts of ones


class WaveletMatrix:
    def __init__(self, length: int, planes: np.ndarray, ones: np.ndarray):
        """``planes``: packed bits, a row for each plane; ``ones``: ones before each block of a plane."""
        self.length, self.planes, self.ones = length, planes, ones
        self.zeros = length - ones[:, -1].astype(np.int64)

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        depth = max(1, int(values.max()).bit_length()) if len(values) else 1
        blocks = -(-len(values) // BLOCK)
        planes = np.zeros((depth, blocks * BLOCK // 8), np.uint8)
        if depth <= 16:
            values = values.astype(np.uint16)
        for k in range(depth):
            bits = (values >> (depth - 1 - k)) & 1 != 0
            packed = np.packbits(bits, bitorder="little")
            planes[k, : len(packed)] = packed
            values = np.concatenate([values.take(np.flatnonzero(~bits)), values.take(np.flatnonzero(bits))])
        counts = np.bitwise_count(planes.view(np.uint64)).reshape(depth, blocks, -1).sum(axis=2, dtype=np.uint32)
        return cls(len(values), planes, np.concatenate([np.zeros((depth, 1), np.uint32), counts.cumsum(axis=1, dtype=np.uint32)], axis=1))

    def to_bytes(self) -> bytes:
        return HEADER.pack(MAGIC, len(self.planes), self.length) + self.ones.astype("<u4").tobytes() + self.planes.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        magic, depth, length = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a wavelet matrix")
        blocks = -(-length // BLOCK)
        ones = np.frombuffer(data, "<u4", depth * (blocks + 1), HEADER.size).reshape(depth, blocks + 1)
        planes = np.frombuffer(data, np.uint8, depth * blocks * BLOCK // 8, HEADER.size + ones.nbytes)
        return cls(length, planes.reshape(depth, blocks * BLOCK // 8), ones)

    def values(self) -> np.ndarray:
        """The whole sequence, undoing the splits from the lowest plane up."""
        out = np.zeros(self.length, np.uint32)
        for k in range(len(self.planes) - 1, -1, -1):
            bits = np.unpackbits(self.planes[k], count=self.length, bitorder="little").view(bool)
            joined = np.empty_like(out)
            joined[np.flatnonzero(~bits)] = out[: self.zeros[k]]
            joined[np.flatnonzero(bits)] = out[self.zeros[k] :] | np.uint32(1 << (len(self.planes) - 1 - k))
            out = joined
        return out

    def _bit(self, plane: int, at: int) -> int:
        return int(self.planes[plane, at >> 3]) >> (at & 7) & 1

    def _ones_before(self, plane: int, at: int) -> int:
        block, start = at // BLOCK, at // BLOCK * BLOCK // 8
        rest = int.from_bytes(self.planes[plane, start : (at + 7) // 8].tobytes(), "little")
        return int(self.ones[plane, block]) + (rest & ((1 << (at % BLOCK)) - 1)).bit_count()

    def access(self, at: int) -> int:
        """The value at a position."""
        value = 0
        for k in range(len(self.planes)):
            bit, ones = self._bit(k, at), self._ones_before(k, at)
            at = int(self.zeros[k]) + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _narrow(self, value: int, first: int, last: int) -> tuple[int, int]:
        """Where the positions from ``first`` to before ``last`` that hold ``value`` end up below the last plane."""
        if value >> len(self.planes):
            return 0, 0
        for k in range(len(self.planes)):
            a, b = self._ones_before(k, first), self._ones_before(k, last)
            if value >> (len(self.planes) - 1 - k) & 1:
                first, last = int(self.zeros[k]) + a, int(self.zeros[k]) + b
            else:
                first, last = first - a, last - b
        return first, last

    def count(self, value: int, first: int = 0, last: int | None = None) -> int:
        """How often ``value`` occurs from ``first`` to before ``last``."""
        a, b = self._narrow(value, first, self.length if last is None else last)
        return b - a

    def find(self, value: int, nth: int = 0) -> int:
        """The position of an occurrence of ``value``, the first by default; -1 if there are fewer."""
        a, b = self._narrow(value, 0, self.length)
        if nth >= b - a:
            return -1
        at = a + nth
        for k in range(len(self.planes) - 1, -1, -1):
            one = value >> (len(self.planes) - 1 - k) & 1
            at = self._select(k, one, at - int(self.zeros[k]) if one else at)
        return at

    def _select(self, plane: int, bit: int, nth: int) -> int:
        """The position of the ``nth`` bit of this kind in a plane."""
        before = self.ones[plane].astype(np.int64)
        before = before if bit else np.arange(len(before)) * BLOCK - before
        block = int(np.searchsorted(before[:-1], nth, side="right")) - 1
        bits = np.unpackbits(self.planes[plane, block * BLOCK // 8 : (block + 1) * BLOCK // 8], bitorder="little")
        return block * BLOCK + int(np.flatnonzero(bits == bit)[nth - before[block]])
