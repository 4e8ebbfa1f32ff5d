"""Words of many texts at once, as numpy arrays.

A word's hash is a polynomial of its bytes, mixed; a sequence's hash is a
polynomial of its words' hashes. Both are the same in every process.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE, STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)

#: Bytes of words hashed at once; a longer word is hashed alone.
HASHED_BYTES = 1 << 18

#: Bytes that separate words: white space; and for loose matching also ASCII signs.
BLANK = np.isin(np.arange(256), [*range(9, 14), 32])
SIGNS = BLANK | np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits."""
    x = (x ^ (x >> np.uint64(32))) * STEP
    x = (x ^ (x >> np.uint64(29))) * BASE
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=4)
def powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, BASE, np.uint64))


LETTERS = mixed(np.arange(1, 257, dtype=np.uint64))


@dataclass
class Words:
    """Of row r: words first[r] to first[r + 1], each with its hash, and its bytes from start to end."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    row: np.ndarray
    first: np.ndarray

    def sequences(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of n consecutive words of one row, and the index of the first word of each."""
        if len(self.hash) < n:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        m = len(self.hash) - n + 1
        total = np.zeros(m, np.uint64)
        for k in range(n):
            total = total * BASE + self.hash[k : m + k]
        at = np.flatnonzero(self.row[:m] == self.row[n - 1 :])
        return mixed(total[at]), at


def raw_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows, and where each row begins; nulls are empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]] if len(column) else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def words_of(column: pa.Array, separators: np.ndarray = BLANK) -> Words:
    data, offsets = raw_bytes(column)
    inside = np.concatenate([[False], ~separators[data], [False]])
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]  # a row's end also ends its last word
    begins[cuts] |= inside[1:-1][cuts]
    ends[cuts - 1] |= inside[1:-1][cuts - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    if not len(start):
        return Words(data, start, end, np.zeros(0, np.uint64), row, first)
    return Words(data, start, end, hashes_of(data, start, end), row, first)


def hashes_of(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each word, some words at a time: the numbers for each letter take many times a text's memory."""
    found = np.empty(len(start), np.uint64)
    total = np.cumsum(end - start)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(total, (total[i - 1] if i else 0) + HASHED_BYTES, "right")))
        length = end[i:j] - start[i:j]
        at = np.cumsum(length) - length
        letters = ranges(start[i:j], length)
        value = LETTERS[data[letters]]
        letters -= np.repeat(start[i:j], length)
        value *= powers(1 << int(length.max()).bit_length())[letters]
        found[i:j] = mixed(np.add.reduceat(value, at))
        i = j
    return found


def lower_ascii(column: pa.Array) -> pa.Array:
    """A to Z in lower case, all else unchanged."""
    return pc.ascii_lower(column)


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The integers of all ranges, one range after the other."""
    ends = np.cumsum(length)
    return np.repeat(start - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)
