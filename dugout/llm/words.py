"""Words of whole batches of texts at once, as arrays.

Operators that look at every word of a corpus run inside Spark tasks on Arrow
batches.  This module splits and hashes all words of a batch with a few numpy
operations per byte instead of a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table over all byte values, true for those in the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: What separates words: anything in ASCII but letters and digits, or white space.
NOT_ALPHANUMERIC = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
WHITE_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


class Texts(NamedTuple):
    """UTF-8 bytes of consecutive texts; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """All words in order; those of text i are first[i] up to first[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array, lower: bool = False) -> Texts:
    """The bytes of a string column, A-Z lower-cased if asked for; nulls read as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return Texts(_LOWER[data] if lower else data, offsets - offsets[0])


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece hold about ``size`` bytes (one text at least)."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, start = np.cumsum(lengths, dtype=np.int64), 0
        while start < batch.num_rows:
            done = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, done + size, "right")))
            yield batch.slice(start, end - start)
            start = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@cache
def _first_powers(base: np.uint64) -> np.ndarray:
    """The powers of ``base`` that a block of usual size needs, kept for the next one."""
    return np.cumprod(np.append(np.uint64(1), np.full(BLOCK_BYTES - 1, base)), dtype=np.uint64)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, modulo 2**64; those beyond a usual block are not kept."""
    first = _first_powers(base)
    if n <= len(first):
        return first[:n]
    steps = np.cumprod(np.append(np.uint64(1), np.full(n // len(first), first[-1] * base)), dtype=np.uint64)
    return (steps[:, None] * first).reshape(-1)[:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, from one running sum over all bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(data) + 1)[starts] + (ends - starts).astype(np.uint64))


def split_words(texts: Texts, separators: np.ndarray) -> Words:
    """Words are runs of bytes that are no separators; none reaches over two texts."""
    data, offsets = texts
    inside = ~separators[data]
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    return Words(starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, offsets))


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words, also of runs over two texts."""
    n = max(0, len(hashes) - size + 1)
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total = total * _BASE + hashes[i:i + n]
    return mix(total)
