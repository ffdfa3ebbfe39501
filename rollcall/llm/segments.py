"""Encoding of texts by their distinct segments.

Most words of a corpus occur again and again.  Where an encoder's output for a
segment does not depend on its neighbours, each distinct segment is encoded
once by a worker and looked up afterwards.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from rollcall.llm.arrays import span_hashes

MOST_SEGMENTS = 600_000


def spread(flat: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``flat[start[i]:start[i] + size[i]]`` of all i, end to end."""
    ends = np.cumsum(size)
    return flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - size), size)]


class SegmentMemory:
    """Encoded segments by ascending hash.  When full, it forgets those met in one call only; no result depends on it."""

    def __init__(self, encode: Callable[[list[bytes]], list[np.ndarray]], dtype: type) -> None:
        self.encode, self.dtype = encode, dtype
        self.clear()

    def clear(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.row = np.zeros(0, np.int32)
        self.flat = np.zeros(1 << 16, self.dtype)
        self.ends = np.zeros(1 << 16, np.int64)
        self.often = np.zeros(1 << 16, bool)

    def _forget(self) -> None:
        """Keep segments met repeatedly, or nothing if these alone fill half of the memory."""
        often = self.often[self.row]
        keys, kept = self.known[often], self.row[often]
        flat, ends = self.flat, self.ends
        self.clear()
        if 0 < len(kept) <= MOST_SEGMENTS // 2:
            size = ends[kept + 1] - ends[kept]
            self._store(keys, spread(flat, ends[kept], size), size)

    def _add(self, hashes: np.ndarray, segments: list[bytes]) -> None:
        parts = self.encode(segments)
        self._store(hashes, np.concatenate(parts), np.array([len(p) for p in parts]))

    def _store(self, hashes: np.ndarray, codes: np.ndarray, size: np.ndarray) -> None:
        have, used = len(self.known), int(self.ends[len(self.known)])
        ends = used + np.cumsum(size)
        while len(self.ends) <= have + len(size):
            self.ends, self.often = (np.concatenate([x, np.zeros_like(x)]) for x in (self.ends, self.often))
        while len(self.flat) < ends[-1]:
            self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
        self.ends[have + 1:have + 1 + len(size)] = ends
        self.flat[used:ends[-1]] = codes
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.row = np.insert(self.row, at, np.arange(have, have + len(size), dtype=np.int32))

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all segments end to end, and how many each has."""
        hashes, at, code = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > MOST_SEGMENTS:
            self._forget()
        have, row = len(self.known), np.full(len(hashes), -1, np.int64)
        if have:
            near = np.minimum(np.searchsorted(self.known, hashes), have - 1)
            row = np.where(self.known[near] == hashes, self.row[near], row)
        new = np.flatnonzero(row < 0)
        self.often[row[row >= 0]] = True
        if len(new):
            text = data.tobytes()
            self._add(hashes[new], [text[a:b] for a, b in zip(starts[at[new]].tolist(), ends[at[new]].tolist())])
            row[new] = np.arange(have, have + len(new))
        row = row[code]
        size = self.ends[row + 1] - self.ends[row]
        return spread(self.flat, self.ends[row], size), size
