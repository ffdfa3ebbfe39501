"""SentencePiece encoding with a unigram model, and decoding.

The best segmentation of a text is the one with the highest sum of log scores.
It is found with the Viterbi algorithm over a double-array trie of all pieces.
Characters that no piece covers are written as bytes.
"""

from __future__ import annotations

from functools import lru_cache
from math import log

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.arrays import slices, string_buffers
from rollcall.llm.segments import SegmentMemory, spread

MARK = "▁".encode()
BYTE_PENALTY = 10.0
SHORT_BYTES = 64
SIDE_BY_SIDE = 8192


class DoubleArrayTrie:
    """Byte strings in two arrays: state ``s`` goes over byte ``b`` to ``base[s] + b`` if ``check`` there is ``s``."""

    def __init__(self, keys: dict[bytes, int]) -> None:
        self.base, self.check, self.value = [0], [0], [-1]
        children: dict[bytes, list[int]] = {}
        for key in keys:
            for i in range(len(key)):
                children.setdefault(key[:i], []).append(key[i])
        state, free = {b"": 0}, 257
        for prefix in sorted(children, key=lambda p: (len(p), p)):
            after = sorted(set(children[prefix]))
            # A single branch fills the first gap; several go to the end, where they fit at once.
            base = max(1, (free if len(after) == 1 else len(self.check)) - after[0])
            while any(base + b < len(self.check) and self.check[base + b] >= 0 for b in after):
                base += 1
            grow = base + after[-1] + 1 - len(self.check)
            if grow > 0:
                self.base += [0] * grow
                self.check += [-1] * grow
                self.value += [-1] * grow
            own = state[prefix]
            self.base[own] = base
            for b in after:
                self.check[base + b] = own
                state[prefix + bytes([b])] = base + b
                self.value[base + b] = keys.get(prefix + bytes([b]), -1)
            while free < len(self.check) and self.check[free] >= 0:
                free += 1


class UnigramPieces:
    """Pieces and log scores from a SentencePiece model file.

    A file trained by merges scores pieces by rank.  The log score is then that
    of a frequency that falls with the rank, by Zipf's law.  Pieces with a
    whitespace marker behind another character are not used, so a text can be
    encoded word by word.  The trie holds markers as spaces; a marker character
    in a text itself thus becomes bytes and is read back as it was.
    """

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.bytes_at = next(i for i in range(size) if model.is_byte(i))
        pieces = {i: model.id_to_piece(i).encode() for i in range(size)
                  if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        pieces = {i: p for i, p in pieces.items() if MARK not in p.lstrip(MARK)}
        total = log(sum(1 / (r + 1) for r in range(len(pieces))))
        ranked = sorted(pieces, key=lambda i: (-model.get_score(i), i))
        self.score = {i: -log(r + 1) - total for r, i in enumerate(ranked)}
        self.least = min(self.score.values()) - BYTE_PENALTY
        pieces = {i: p.replace(MARK, b" ") for i, p in pieces.items()}
        self.trie = DoubleArrayTrie({p: i for i, p in pieces.items()})
        spare = np.full(256, -1)  # a step over any byte stays inside
        self.arrays = (np.append(self.trie.base, spare), np.append(self.trie.check, spare),
                       np.append(self.trie.value, spare), np.array([self.score.get(i, -np.inf) for i in range(size)]))
        text = [pieces.get(i, b"") for i in range(size)]
        for b in range(256):
            text[self.bytes_at + b] = bytes([b])
        self.text = np.frombuffer(b"".join(text), np.uint8)
        self.ends = np.concatenate([[0], np.cumsum([len(t) for t in text])])
        self.memory = SegmentMemory(self.best_of_all, np.int32)

    def best(self, segment: bytes) -> list[int]:
        """Best pieces of one segment, found position by position."""
        base, check, value, score = self.trie.base, self.trie.check, self.trie.value, self.score
        n, most = len(segment), len(check)
        reached, back = [0.0] + [-1e300] * n, [(0, 0)] * (n + 1)
        for i in range(n):
            state, here = 0, reached[i]
            if here + self.least > reached[i + 1]:
                reached[i + 1], back[i + 1] = here + self.least, (i, self.bytes_at + segment[i])
            for j in range(i, n):
                after = base[state] + segment[j]
                if after >= most or check[after] != state:
                    break
                state = after
                piece = value[state]
                if piece >= 0 and here + score[piece] > reached[j + 1]:
                    reached[j + 1], back[j + 1] = here + score[piece], (i, piece)
        out = []
        while n:
            n, piece = back[n]
            out.append(piece)
        return out[::-1]

    def best_of_all(self, segments: list[bytes]) -> list[np.ndarray]:
        """Best pieces of many segments; the short ones go through the trie side by side, in groups of similar length."""
        size = np.array([len(s) for s in segments])
        short = np.flatnonzero(size <= SHORT_BYTES)
        out = [np.zeros(0, np.int32) if n <= SHORT_BYTES else np.array(self.best(s), np.int32)
               for n, s in zip(size, segments)]
        short = short[np.argsort(-size[short], kind="stable")]
        for start in range(0, len(short), SIDE_BY_SIDE):
            group = short[start:start + SIDE_BY_SIDE]
            for i, ids in zip(group, self._side_by_side(segments, group, size[group])):
                out[i] = ids[ids >= 0]
        return out

    def _side_by_side(self, segments: list[bytes], short: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Best pieces of the segments ``short``, longest first; one row each, with -1 in unused places."""
        longest = int(size[0])
        text = np.frombuffer(b"".join(segments[i].ljust(longest, b"\0") for i in short), np.uint8)
        text = text.reshape(len(short), longest).astype(np.int64)
        base, check, value, score = self.arrays
        reached = np.full((longest + 1, len(short)), -1e300)
        back, used = (np.zeros((longest + 1, len(short)), np.int32) for _ in range(2))
        reached[0] = 0
        for i in range(longest):
            row = np.arange(np.searchsorted(-size, -i, "left"))  # segments longer than i
            here = reached[i]
            worse = row[here[row] + self.least > reached[i + 1][row]]
            reached[i + 1][worse], back[i + 1][worse] = here[worse] + self.least, i
            used[i + 1][worse] = self.bytes_at + text[worse, i]
            state = np.zeros(len(row), np.int64)
            for j in range(i, longest):
                after = base[state] + text[row, j]
                go = (check[after] == state) & (size[row] > j)
                row, state = row[go], after[go]
                if not len(row):
                    break
                piece = value[state]
                total = np.where(piece >= 0, here[row] + score[piece], -np.inf)
                better = total > reached[j + 1][row]
                at = row[better]
                reached[j + 1][at], back[j + 1][at], used[j + 1][at] = total[better], i, piece[better]
        at, found = size.copy(), []
        lanes = np.arange(len(short))
        while at.any():
            found.append(np.where(at > 0, used[at, lanes], -1))
            at = np.where(at > 0, back[at, lanes], 0)
        return np.array(found[::-1], np.int32).reshape(-1, len(short)).T

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts and where each text's start; every text gets one space in front."""
        spaced = np.insert(data, offsets[:-1], 32)
        bounds = offsets + np.arange(len(offsets))
        cut = spaced == 32
        cut[1:] &= spaced[:-1] != 32
        cut[bounds[:-1]] = True
        starts = np.flatnonzero(cut)
        ids, size = self.memory(spaced, starts, np.append(starts[1:], len(spaced)))
        total = np.concatenate([[0], np.cumsum(size)])
        return ids, total[np.searchsorted(starts, bounds)]

    def decode(self, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Texts of encoded rows as bytes and their bounds, without the space put in front."""
        size = self.ends[ids + 1] - self.ends[ids]
        total = np.concatenate([[0], np.cumsum(size)])[first]
        return np.delete(spread(self.text, self.ends[ids], size), total[:-1]), total - np.arange(len(total))


@lru_cache(1)
def _pieces(name: str) -> UnigramPieces:
    return UnigramPieces(SparkFiles.get(name))


def encoded(documents: DataFrame, model_path: str) -> DataFrame:
    """``documents`` with ``pieces`` (ids of each whole text) and ``decoded`` (the text read back from them).

    Null texts have null in both.  An empty text is one marker piece and decodes
    to an empty text.  Equal scores are settled by the piece that starts first.
    """
    documents.sparkSession.sparkContext.addFile(model_path)
    name = model_path.rsplit("/", 1)[-1]

    @F.arrow_udf("struct<pieces: array<int>, decoded: string>")
    def encode(text: pa.Array) -> pa.Array:
        model = _pieces(name)
        data, offsets = string_buffers(text)
        ids, first, back, bounds = [], [0], [], [0]
        for a, b in slices(offsets):
            part, at = model.encode(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            raw, ends = model.decode(part, at)
            first += (at[1:] + first[-1]).tolist()
            bounds += (ends[1:] + bounds[-1]).tolist()
            ids.append(part)
            back.append(raw)
        ids, back = (np.concatenate([*x, np.zeros(0, t)]) for x, t in ((ids, np.int32), (back, np.uint8)))
        pieces = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids.astype(np.int32, copy=False)))
        read = pa.Array.from_buffers(pa.string(), len(text), [
            None, pa.py_buffer(np.array(bounds, np.int32)), pa.py_buffer(back.astype(np.uint8, copy=False))])
        return pa.StructArray.from_arrays([pieces, read], ["pieces", "decoded"])

    row = documents.select(F.struct("*").alias("row"), F.when(F.col("text").isNotNull(), encode("text")).alias("e"))
    kept = [F.col("row").getField(c).alias(c) for c in documents.columns if c not in ("pieces", "decoded")]
    return row.select(*kept, F.col("e.pieces").alias("pieces"), F.col("e.decoded").alias("decoded"))
