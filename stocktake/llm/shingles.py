"""Hashed word shingles of whole texts, computed on Arrow buffers.

A word is a run of anything but space and the control characters tab to
carriage return; the letters A to Z count as lower case. Hashing works on the
UTF-8 bytes of many texts at once: a running sum of byte codes times powers of
an odd base gives every word's hash as one subtraction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
    codes[65:91] = codes[97:123]
    return codes


class WordHasher:
    """Hashes the words of slices of an Arrow string column."""

    BASE = 0xD1342543DE82EF95 ^ 6  # 3 modulo 8, so neighbouring places differ

    def __init__(self):
        self.codes = _byte_codes()
        self.blank = np.zeros(256, dtype=bool)
        self.blank[[9, 10, 11, 12, 13, 32]] = True
        self._grow(SLICE_BYTES)

    def _grow(self, size: int) -> None:
        steps = np.full((2, size + 1), self.BASE, dtype=np.uint64)
        steps[1] = pow(self.BASE, -1, 1 << 64)
        steps[:, 0] = 1
        self.powers, self.inverse = np.multiply.accumulate(steps, axis=1)

    def words(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes of the texts ``data[bounds[i]:bounds[i + 1]]`` one after
        another, and the place of each text's first word among them."""
        size = len(data)
        if size >= len(self.powers):
            self._grow(size)
        ink = ~self.blank[data]
        opens = ink.copy()
        opens[1:] &= ~ink[:-1]
        closes = ink.copy()
        closes[:-1] &= ~ink[1:]
        inner = bounds[(bounds > 0) & (bounds < size)]
        opens[inner] = ink[inner]
        closes[inner - 1] = ink[inner - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        total = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(self.codes[data] * self.powers[:size], out=total[1:])
        hashes = mix((total[ends] - total[starts]) * self.inverse[starts])
        return hashes, np.searchsorted(starts, bounds)


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of texts of about ``SLICE_BYTES``: the
    first row's number, the bytes, and the texts' bounds. Null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        end = min(len(column), max(end, row + 1))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def shingle_sets(column: pa.Array, width: int, hasher: WordHasher) -> Iterator[np.ndarray]:
    """For each text its sorted distinct shingle hashes of ``width`` words.

    A text of fewer words gives the whole sequence as one shingle, a text
    without words none.
    """
    for _, data, bounds in text_slices(column):
        words, first = hasher.words(data, bounds)
        rolled = np.zeros(len(words), dtype=np.uint64)
        for k in range(width):
            tail = max(0, len(words) - k)
            rolled[:tail] = mix(rolled[:tail] * _MULTIPLIER + words[k:])
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= width:
                yield np.unique(rolled[a:b - width + 1])
            elif b > a:
                whole = np.zeros(1, dtype=np.uint64)
                for word in words[a:b]:
                    whole = mix(whole * _MULTIPLIER + word)
                yield whole ^ np.uint64(b - a)
            else:
                yield rolled[:0]
