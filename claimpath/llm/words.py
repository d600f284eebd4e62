"""Words and word windows of Arrow text columns as 64-bit hashes, computed with numpy.

A word is a maximal run of bytes other than space and 0x09-0x0D.  Texts are
hashed straight from the Arrow buffers, a few hundred kilobytes at a time, so
no Python string is built and memory does not depend on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 6364136223846793005          # odd, so it has an inverse modulo 2**64
MIX = np.uint64(0x9E3779B97F4A7C15)
SLICE_BYTES = 1 << 18

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(BASE, -1, 1 << 64)
    return tuple(np.concatenate([np.ones(1, np.uint64),
                                 np.cumprod(np.full(size, b, dtype=np.uint64))])
                 for b in (BASE, inverse))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets of its rows; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:
                                                                texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of consecutive rows: ``rows[i]:rows[i + 1]`` are the words of row ``first + i``."""

    first: int
    rows: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray      # byte positions in the whole buffer
    ends: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of ``size`` consecutive words of one row, and the rows' offsets in them."""
        counts = np.diff(self.rows)
        kept = np.maximum(counts - size + 1, 0)
        offsets = np.concatenate([[0], np.cumsum(kept)])
        if not offsets[-1]:
            return np.zeros(0, np.uint64), offsets
        n = len(self.hashes) - size + 1
        x = np.full(n, size, dtype=np.uint64)
        for i in range(size):
            x = (x ^ (x >> np.uint64(29))) * MIX + self.hashes[i:n + i]
        left = np.arange(offsets[-1]) - np.repeat(offsets[:-1], kept) + np.repeat(self.rows[:-1], kept)
        return mixed(x[left]), offsets


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of whole rows holding about ``limit`` bytes, or one row if it is longer."""
    low = 0
    while low < len(offsets) - 1:
        high = int(np.searchsorted(offsets, offsets[low] + limit, side="right")) - 1
        high = max(high, low + 1)
        yield low, high
        low = high


def words(texts: pa.Array, fold_case: bool = False) -> Iterator[Words]:
    """The words of a text column, slice by slice; ``fold_case`` lower-cases A-Z only."""
    data, offsets = text_buffer(texts)
    for low, high in slices(offsets):
        yield _slice_words(data, offsets, low, high, fold_case)


def _slice_words(data, offsets, low, high, fold_case) -> Words:
    begin, end = int(offsets[low]), int(offsets[high])
    part = data[begin:end]
    if not len(part):
        none = np.zeros(0, np.int64)
        return Words(low, np.zeros(high - low + 1, np.int64), np.zeros(0, np.uint64), none, none)
    word = ~_SPACE[part]
    edge = np.zeros(len(part) + 1, dtype=bool)
    edge[offsets[low:high + 1] - begin] = True
    starts = word.copy()
    starts[1:] &= ~word[:-1] | edge[1:-1]
    ends = word.copy()
    ends[:-1] &= ~word[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    size = max(SLICE_BYTES, 1 << int(len(part)).bit_length())
    power, inverse = powers(size)
    terms = np.zeros(len(part) + 1, np.uint64)
    np.cumsum((_LOWER[part] if fold_case else part).astype(np.uint64) * power[:len(part)],
              out=terms[1:])
    hashes = mixed((terms[ends] - terms[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    rows = np.searchsorted(starts, offsets[low:high + 1] - begin)
    return Words(low, rows, hashes, starts + begin, ends + begin)
