"""Words of many texts at once, hashed in NumPy straight from the bytes of an Arrow string column.

A word's hash is a polynomial over its bytes modulo 2**64, taken as a difference of running sums, so
no Python object is made for a word. Hashes of word sequences are built from word hashes likewise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone.
CHUNK = 2 << 20

BLANK = bytes([32, *range(9, 14)])

_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


def byte_table(separators: bytes, lower: bool = False) -> np.ndarray:
    """For each byte value the number that stands for it in a word, 0 for separators."""
    values = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if lower:
        values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


@lru_cache(8)
def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(size, base, np.uint64)])


def _power_pair(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse, at least ``size`` of each."""
    room = max(CHUNK, 1 << max(0, size - 1).bit_length())
    return _powers(base, room), _powers(pow(base, -1, 1 << 64), room)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair, equal for equal runs wherever they stand."""
    power, inverse = _power_pair(base, len(values))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


@dataclass
class Words:
    """Words of a run of texts: byte range, text number, position in the text, and hash."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    position: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # index of each text's first word, and one past the last word

    def windows(self, n: int, base: int = _WORD_BASE) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``n`` words that lies in one text."""
        last = len(self.hashes) - n + 1
        if last <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.text[:last] == self.text[n - 1 :])
        return at, range_hashes(self.hashes, at, at + n, base)


def hash_words(texts: pa.Array, table: np.ndarray) -> Words:
    """The words of each text; nulls have none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        offsets, data = np.zeros(1, np.int64), np.zeros(0, np.uint8)
    else:
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        whole = texts.buffers()[2]
        data = np.frombuffer(whole, np.uint8)[offsets[0] : offsets[-1]] if whole else np.zeros(0, np.uint8)
        offsets = offsets - offsets[0]
    values = table[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = values != 0
    before, after = inside[:-2].copy(), inside[2:].copy()
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside[1:-1] & ~before)
    ends = np.flatnonzero(inside[1:-1] & ~after) + 1
    text = np.searchsorted(offsets[1:], starts, side="right")
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    return Words(starts, ends, text, np.arange(len(starts)) - first[text], range_hashes(values, starts, ends, _BYTE_BASE), first)


def chunks(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with at most ``CHUNK`` bytes of text in ``column``, or a single row."""
    texts = batch.column(column)
    if not len(texts):
        return
    sizes = np.cumsum(np.array([len(t.as_buffer()) if t.is_valid else 0 for t in texts], np.int64))
    low = 0
    while low < len(texts):
        done = sizes[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(sizes, done + CHUNK, side="right")))
        yield batch.slice(low, high - low)
        low = high
