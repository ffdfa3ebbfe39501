"""Whole-batch text handling: words, hashes and shingles of many documents at once.

An Arrow string column already holds its texts end to end in one buffer.  The
functions here work on that buffer with numpy, so the cost per byte is a few
vector operations and no Python object exists per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(20260101).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def fold_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z."""
    return _LOWER[data]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(n: int, base: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64; the longest table so far is kept."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, SLICE_BYTES + 1)
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        have = _powers[base] = np.multiply.accumulate(factors)
    return have[:n]


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and where each row starts; null is empty.

    Called once a batch, it also gives back what Arrow still holds of the batches before.
    """
    pa.default_memory_pool().release_unused()
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(at):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most`` bytes each, so that temporary arrays stay small."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1
        end = min(rows, max(end, row + 1))
        yield row, end
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of non-space bytes, and the first word of each row.

    Words are ``[^\\x20\\x09-\\x0D]+`` and never cross rows.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    solid = ~_SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    start = solid.copy()
    start[1:] &= ~solid[:-1] | edge[1:n]
    end = solid.copy()
    end[:-1] &= ~solid[1:] | edge[1:n]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of disjoint ascending byte spans."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    value = _BYTE_VALUES[data] * powers(len(data), _BASE)
    total = np.empty(len(data) + 1, np.uint64)
    total[0] = 0
    np.cumsum(value, out=total[1:])
    inverse = powers(len(data), pow(_BASE, -1, 2**64))
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word with A-Z lower-cased, and the first word of each row."""
    starts, ends, first = word_bounds(data, offsets)
    return span_hashes(fold_case(data), starts, ends), first


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the first shingle of each row.

    A row with fewer words, but at least one, has its whole sequence as its
    only shingle.
    """
    count = np.diff(first)
    step = np.uint64(0xD1342543DE82EF95)
    joined = np.zeros(len(words), np.uint64)
    for j in range(min(size, len(words))):
        joined[:len(words) - j] = joined[:len(words) - j] * step + words[j:]
    joined = mix(joined)
    keep = np.zeros(len(words) + 1, np.int32)
    whole = np.where(count >= size, count - size + 1, 0)
    np.add.at(keep, first[:-1][whole > 0], 1)
    np.add.at(keep, (first[:-1] + whole)[whole > 0], -1)
    keep = np.cumsum(keep[:-1]) > 0
    short = np.flatnonzero((count > 0) & (count < size))
    for row in short:
        value = np.uint64(count[row])
        with np.errstate(over="ignore"):
            for w in words[first[row]:first[row + 1]]:
                value = value * step + w
        joined[first[row]] = mix(np.array([value], np.uint64))[0]
        keep[first[row]] = True
    shingles = np.where(count >= size, whole, (count > 0).astype(np.int64))
    return joined[keep], np.concatenate([[0], np.cumsum(shingles)])


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row in ascending order, and where each row's set starts."""
    words, first = word_hashes(data, offsets)
    shingles, first = shingle_hashes(words, first, size)
    rows = len(offsets) - 1
    sets = [np.unique(shingles[first[i]:first[i + 1]]) for i in range(rows)]
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64),
            np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64))


def binary_column(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose row i holds ``data[bounds[i]:bounds[i + 1]]``."""
    offsets = (bounds * data.itemsize).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
                                 ).cast(pa.binary())


def deal(keys: np.ndarray, buckets: int, *values: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """Pack rows by ``keys % buckets``: the buckets that have rows, and one binary column for each array."""
    bucket = (keys % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    cut = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])) if len(bucket) else np.zeros(0, int)
    bounds = np.concatenate([cut, [len(bucket)]])
    return bucket[cut], [binary_column(v[order], bounds) for v in (keys, *values)]


def unpack(column: pa.ChunkedArray | pa.Array, dtype: type) -> np.ndarray:
    """The values packed in all rows of a binary column, end to end."""
    parts = [np.frombuffer(x.as_buffer(), dtype) for x in column if x.is_valid]
    return np.concatenate(parts) if parts else np.zeros(0, dtype)


def kgram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position on."""
    if len(data) < size:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(len(data), _BASE), out=total[1:])
    return mix((total[size:] - total[:-size]) * powers(len(data) - size + 1, pow(_BASE, -1, 2**64)))
