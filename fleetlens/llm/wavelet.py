"""Wavelet matrix: a sequence of token ids as bit planes that answer rank and select.

Plane k holds the k-th highest bit of every id, in the order that the planes above have sorted the
ids into: those with a 0 first, then those with a 1, each in their previous order.  A step down one
plane is one rank query, so reading one id, counting a token and finding its n-th place touch one
spot per plane, and nothing else is decoded.
"""

from __future__ import annotations

import numpy as np

BLOCK_BYTES = 64  # one rank is kept for so many bytes of a plane


class WaveletMatrix:
    """Bit planes with the ones before each block, and the zeros of each plane."""

    def __init__(self, size: int, planes: list[bytes], ranks: list[bytes]):
        self.size = size
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ranks = [np.frombuffer(r, "<u4") for r in ranks]
        self.zeros = [size - self._ones(k, size) for k in range(len(planes))]

    @classmethod
    def build(cls, ids: np.ndarray, width: int) -> "WaveletMatrix":
        """Planes for ids below 2 to the power of ``width``."""
        if len(ids) and int(ids.max()) >> width:
            raise ValueError(f"an id needs more than {width} bits")
        kind = np.uint16 if width <= 16 else np.uint32
        ids = ids.astype(kind)
        planes, ranks = [], []
        for shift in range(width - 1, -1, -1):
            bits = (ids & kind(1 << shift)).astype(bool)
            plane = np.packbits(bits)
            ones = np.add.reduceat(np.bitwise_count(plane), np.arange(0, len(plane), BLOCK_BYTES), dtype=np.uint32) if len(plane) else np.empty(0, np.uint32)
            planes.append(plane.tobytes())
            ranks.append(np.concatenate(([0], np.cumsum(ones))).astype("<u4").tobytes())
            ids = np.concatenate((ids.compress(~bits), ids.compress(bits)))
        return cls(int(len(ids)), planes, ranks)

    def _ones(self, plane: int, place: int) -> int:
        """Ones of a plane before ``place``."""
        block, byte = place // 8 // BLOCK_BYTES, place // 8
        data = self.planes[plane]
        ones = int(self.ranks[plane][block]) + int(np.bitwise_count(data[block * BLOCK_BYTES : byte]).sum())
        return ones + (int(data[byte]) >> (8 - place % 8)).bit_count() if place % 8 else ones

    def _nth(self, plane: int, bit: int, n: int) -> int:
        """Place of the n-th (from 0) one or zero of a plane."""
        low, high = 0, self.size
        while low < high:
            middle = (low + high) // 2
            ones = self._ones(plane, middle + 1)
            low, high = (low, middle) if (ones if bit else middle + 1 - ones) > n else (middle + 1, high)
        return low

    def token(self, place: int) -> int:
        """The id at ``place``."""
        value = 0
        for k in range(len(self.planes)):
            bit = int(self.planes[k][place // 8]) >> (7 - place % 8) & 1
            ones = self._ones(k, place)
            place = self.zeros[k] + ones if bit else place - ones
            value = value << 1 | bit
        return value

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the last plane's order has the occurrences of ``token`` among places start to end."""
        for k in range(len(self.planes)):
            a, b = self._ones(k, start), self._ones(k, end)
            one = token >> (len(self.planes) - 1 - k) & 1
            start, end = (self.zeros[k] + a, self.zeros[k] + b) if one else (start - a, end - b)
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of ``token`` from ``start`` up to ``end``."""
        first, last = self._range(token, start, self.size if end is None else end)
        return last - first

    def place_of(self, token: int, n: int) -> int:
        """Place of the n-th (from 0) occurrence of ``token``."""
        first, last = self._range(token, 0, self.size)
        if not 0 <= n < last - first:
            raise IndexError(n)
        place = first + n
        for k in range(len(self.planes) - 1, -1, -1):
            bit = token >> (len(self.planes) - 1 - k) & 1
            place = self._nth(k, bit, place - self.zeros[k] if bit else place)
        return place

    def tokens(self) -> np.ndarray:
        """All ids, in their original order: the planes' sorting undone from the last one up."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        ids = np.zeros(self.size, kind)
        for k in range(len(self.planes) - 1, -1, -1):
            bits = np.unpackbits(self.planes[k], count=self.size).view(bool)
            above = np.empty_like(ids)
            above[np.flatnonzero(~bits)] = ids[: self.zeros[k]]
            above[np.flatnonzero(bits)] = ids[self.zeros[k] :] | kind(1 << (len(self.planes) - 1 - k))
            ids = above
        return ids
