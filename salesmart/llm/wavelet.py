"""A wavelet matrix: a sequence of small integers as bit-planes that answer queries in place.

Plane ``k`` holds bit ``k`` (most significant first) of every value, in the order that stable sorting
by the planes before it gives. Counts of ones at every 512th bit make ``rank`` a look-up plus a few
bytes, and that suffices to read single values, to count a value in any range, and to list its places.
"""

from __future__ import annotations

import struct

import numpy as np

_STEP = 512
_ONES = np.array([bin(i).count("1") for i in range(256)], dtype=np.uint8)


class WaveletMatrix:
    def __init__(self, length: int, planes: list[np.ndarray], zeros: list[int]):
        self.length, self.planes, self.zeros = length, planes, zeros
        self._ranks = [self._counts(plane) for plane in planes]

    @staticmethod
    def _counts(plane: np.ndarray) -> np.ndarray:
        padded = np.zeros(-(-len(plane) // 64) * 64, dtype=np.uint8)
        padded[: len(plane)] = _ONES[plane]
        return np.concatenate([[0], np.cumsum(padded.reshape(-1, 64).sum(axis=1, dtype=np.int64))])

    @classmethod
    def build(cls, values: np.ndarray, bits: int) -> WaveletMatrix:
        planes, zeros = [], []
        for bit in range(bits - 1, -1, -1):
            ones = (values >> bit) & 1 == 1
            planes.append(np.packbits(ones, bitorder="little"))
            zeros.append(len(values) - int(np.count_nonzero(ones)))
            values = np.concatenate([values[~ones], values[ones]])
        return cls(len(values), planes, zeros)

    def _rank(self, plane: int, place: int) -> int:
        """Ones before ``place`` in a plane."""
        block = place // _STEP
        count = int(self._ranks[plane][block])
        rest = self.planes[plane][block * 64 : place // 8]
        count += int(_ONES[rest].sum())
        if place % 8:
            count += int(_ONES[self.planes[plane][place // 8] & ((1 << place % 8) - 1)])
        return count

    def access(self, place: int) -> int:
        """The value at one place."""
        if not 0 <= place < self.length:
            raise IndexError(place)
        value = 0
        for k, plane in enumerate(self.planes):
            bit = int(plane[place // 8]) >> place % 8 & 1
            ones = self._rank(k, place)
            place = self.zeros[k] + ones if bit else place - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, start: int, stop: int) -> tuple[int, int]:
        for k in range(len(self.planes)):
            low, high = self._rank(k, start), self._rank(k, stop)
            if value >> (len(self.planes) - 1 - k) & 1:
                start, stop = self.zeros[k] + low, self.zeros[k] + high
            else:
                start, stop = start - low, stop - high
        return start, stop

    def count(self, value: int, start: int = 0, stop: int | None = None) -> int:
        """How often a value stands in a range."""
        if value >> len(self.planes):
            return 0
        low, high = self._range(value, start, self.length if stop is None else stop)
        return high - low

    def places(self, value: int) -> np.ndarray:
        """All places of a value, ascending: its run in the last order, followed back plane by plane."""
        if value >> len(self.planes):
            return np.zeros(0, dtype=np.int64)
        low, high = self._range(value, 0, self.length)
        found = np.arange(low, high)
        for k in range(len(self.planes) - 1, -1, -1):
            bits = np.unpackbits(self.planes[k], count=self.length, bitorder="little").view(bool)
            if value >> (len(self.planes) - 1 - k) & 1:
                found = np.flatnonzero(bits)[found - self.zeros[k]]
            else:
                found = np.flatnonzero(~bits)[found]
        return found

    def values(self) -> np.ndarray:
        """The whole sequence."""
        out = np.zeros(self.length, dtype=np.uint32)
        for k in range(len(self.planes) - 1, -1, -1):
            bits = np.unpackbits(self.planes[k], count=self.length, bitorder="little").view(bool)
            before = np.empty_like(out)
            before[~bits] = out[: self.zeros[k]]
            before[bits] = out[self.zeros[k] :] | np.uint32(1 << (len(self.planes) - 1 - k))
            out = before
        return out

    def to_bytes(self) -> bytes:
        head = struct.pack("<QB", self.length, len(self.planes)) + struct.pack(f"<{len(self.zeros)}Q", *self.zeros)
        return head + b"".join(plane.tobytes() for plane in self.planes)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        length, bits = struct.unpack_from("<QB", data)
        zeros = list(struct.unpack_from(f"<{bits}Q", data, 9))
        size, at = -(-length // 8), 9 + 8 * bits
        planes = [np.frombuffer(data, np.uint8, size, at + k * size) for k in range(bits)]
        return cls(length, planes, zeros)
