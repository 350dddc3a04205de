"""Words of whole Arrow text columns as 64-bit hashes, computed with numpy over the raw bytes.

Texts are UTF-8. A word is a maximal run of word bytes within one text; which bytes count is a
table of 256 flags. Only ASCII letters are lower-cased, so a byte-wise rule equals the rule on
characters. Nulls are texts without words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
MAX_TEXTS = 1 << 16

_MULTIPLIER = 0xD1342543DE82EF95
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_U = np.uint64

#: Bytes other than the space and the control characters from tab to carriage return.
NOT_SPACE = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])
#: ASCII digits and letters, and every byte of a character beyond ASCII.
ALPHANUMERIC = np.array(
    [0x30 <= b <= 0x39 or 0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A or b >= 0x80 for b in range(256)]
)
_LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _U(0x9E3779B97F4A7C15))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_MULTIPLIER, _INVERSE):
        p = np.full(size, base, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


@dataclass
class Words:
    """Words of consecutive texts. Word ``i`` spans bytes ``starts[i]:ends[i]`` of ``data`` and
    belongs to text ``first[t] <= i < first[t + 1]``."""

    row: int
    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def texts(self) -> int:
        return len(self.first) - 1

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every ``size`` consecutive words within a text, and where each text's begin.

        A text with fewer words, but not none, has one shingle: all of its words."""
        counts = np.diff(self.first)
        n = len(self.hashes)
        out = self.hashes.copy()
        left = np.repeat(self.first[1:], counts) - np.arange(n)
        for k in range(1, size):
            inside = left > k
            out[inside] = mix(out[inside] * _U(0x9FB21C651E98DF25) + self.hashes[np.flatnonzero(inside) + k])
        per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
        place = np.arange(n) - np.repeat(self.first[:-1], counts)
        return out[place < np.repeat(per_text, counts)], np.concatenate([[0], np.cumsum(per_text)])

    def shingle_sets(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The distinct shingles of each text, as sorted 48-bit hashes, and where each text's begin."""
        hashes, first = self.shingles(size)
        text = np.repeat(np.arange(self.texts(), dtype=np.uint64), np.diff(first))
        packed = np.sort((text << _U(48)) | (hashes >> _U(16)))
        if len(packed):
            packed = packed[np.concatenate([[True], packed[1:] != packed[:-1]])]
        bounds = np.searchsorted(packed, np.arange(self.texts() + 1, dtype=np.uint64) << _U(48)) \
            if self.texts() < MAX_TEXTS else np.append(
                np.searchsorted(packed, np.arange(self.texts(), dtype=np.uint64) << _U(48)), len(packed))
        return packed & _U((1 << 48) - 1), bounds


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``limit`` bytes: first row, their bytes, and the texts' bounds.

    A text longer than the limit comes alone and whole."""
    if not pa.types.is_string(column.type) and not pa.types.is_large_string(column.type):
        column = column.cast(pa.string())
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, row + MAX_TEXTS, len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def words(column: pa.Array, word_bytes: np.ndarray, limit: int = CHUNK_BYTES,
          lower: bool = True) -> Iterator[Words]:
    """The words of a text column, in runs of consecutive texts; ``lower`` ignores ASCII case."""
    for row, data, bounds in text_chunks(column, limit):
        n = len(data)
        inside = word_bytes[data]
        begins = np.zeros(n + 1, dtype=bool)
        begins[bounds] = True
        starts = inside.copy()
        starts[1:] &= ~inside[:-1] | begins[1:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | begins[1:-1]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        size = 1 << max(21, int(n).bit_length())
        powers, inverses = _powers(size)
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[_LOWER[data] if lower else data] * powers[:n], out=total[1:])
        hashes = mix((total[ends] - total[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))
        yield Words(row, data, bounds, starts, ends, hashes, np.searchsorted(starts, bounds))
