"""Exact search for the vectors with the largest inner products, by statistics of segments.

Vectors are cut into segments, few long ones and then more short ones.  Means
and deviations of two vectors' segments give a lower bound of their distance,
thus with both norms an upper bound of their inner product.  What a bound rules
out is never looked at closer; the rest is computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.tables import saved

SEGMENTS = (4, 16)
BLOCK_BYTES = 16 << 20  # queries that every task gets at a time
ROWS = 1024             # queries and vectors compared at a time
DENSE = 0.02            # share of pairs left above which a matrix product is the faster way
LARGEST_EXACT = 2.0 ** 53


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Weighted means and deviations of each row's segments.

    The squared distance of two rows of the result is at most that of the
    vectors, and their norms are the vectors'.
    """
    starts = np.unique(np.arange(segments) * vectors.shape[1] // segments)
    length = np.diff(np.append(starts, vectors.shape[1]))
    mean = np.add.reduceat(vectors, starts, axis=1) / length
    spread = np.add.reduceat((vectors - np.repeat(mean, length, axis=1)) ** 2, starts, axis=1)
    return np.hstack([mean * np.sqrt(length), np.sqrt(spread)])


class Best:
    """The ``k`` largest inner products found so far for each of some queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.ids, self.vectors, self.k = ids, vectors, k
        self.statistics = [segment_statistics(vectors, s) for s in SEGMENTS]
        self.norm = np.sqrt((vectors ** 2).sum(1))
        self.found = np.zeros((3, 0), np.int64)  # query row, vector id, score
        self.least = np.full(len(ids), np.iinfo(np.int64).min)  # what a further vector must reach

    def _left(self, vectors: np.ndarray) -> np.ndarray:
        """Pairs of query and vector that no bound rules out, as a matrix."""
        norm = np.sqrt((vectors ** 2).sum(1))
        left, slack = np.ones((len(self.ids), len(vectors)), bool), 1e-9 * self.norm[:, None] * norm + 1e-6
        for mine, segments in zip(self.statistics, SEGMENTS):
            theirs = segment_statistics(vectors, segments)
            if left.mean() > DENSE:
                left &= mine @ theirs.T + slack >= self.least[:, None]
            else:
                q, x = np.nonzero(left)
                left[q, x] = (mine[q] * theirs[x]).sum(1) + slack[q, x] >= self.least[q]
        return left

    def add(self, ids: np.ndarray, whole: np.ndarray) -> None:
        """Take in vectors of whole numbers."""
        vectors = whole.astype(float)
        left = self._left(vectors) & (self.ids[:, None] != ids)
        q, x = np.nonzero(left)
        small = np.abs(self.vectors).max(initial=0) * np.abs(vectors).max(initial=0) * vectors.shape[1] < LARGEST_EXACT
        if small and left.mean() > DENSE:
            score = (self.vectors @ vectors.T)[q, x].astype(np.int64)
        else:
            score = np.concatenate([np.zeros(0, np.int64), *(
                (self.vectors[q[i:i + ROWS]].astype(np.int64) * whole[x[i:i + ROWS]]).sum(1) for i in range(0, len(q), ROWS))])
        good = score >= self.least[q]
        found = np.hstack([self.found, np.stack([q[good], ids[x[good]], score[good]])])
        found = found[:, np.lexsort((found[1], -found[2], found[0]))]
        place = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        self.found = found[:, place < self.k]
        full = place == self.k - 1
        self.least[found[0, full]] = found[2, full]


def _matrix(column: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _search(ids: np.ndarray, vectors: np.ndarray, k: int):
    """Compare all rows of a task with the queries, keeping the best of each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = [Best(ids[i:i + ROWS], vectors[i:i + ROWS].astype(float), k) for i in range(0, len(ids), ROWS)]
        for batch in batches:
            names, rows = batch.column(0).to_numpy(zero_copy_only=False), _matrix(batch.column(1), vectors.shape[1])
            # A few vectors first: what they reach already rules out most others.
            for a, b in zip(edges := [0, 8 * k, *range(ROWS, len(rows) + ROWS, ROWS)], edges[1:]):
                for block in blocks if a < len(rows) else ():
                    block.add(names[a:b], rows[a:b])
        for block in blocks:
            q, near, score = block.found
            yield pa.RecordBatch.from_arrays([pa.array(block.ids[q]), pa.array(near), pa.array(score)],
                                             ["query_id", "vec_id", "score"])
    return run


def largest_products(table: DataFrame, every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row of ``table (vec_id, embedding)`` in ``every``.

    Components are multiplied by ``scale`` and rounded down, so scores are whole
    numbers; they are exact as long as they fit in 64 bits.  Returns ``query_id,
    rank, vec_id, score``, ties by smaller id, for ids divisible by ``every``.
    Vectors that are null or have null or non-finite components take no part,
    nor do rows without id or with a length other than the most frequent one.
    A query is not compared with rows of its own id.  Of repeated rows each counts, but an
    id asks once, with its smallest vector.  An empty table gives no rows.

    Queries are sent out in blocks of ``BLOCK_BYTES``; for each, all rows are
    read once and only the best of every task are shuffled.
    """
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.where(F.col("vec_id").isNotNull() & good).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    usual = rows.groupBy(F.size("vector").alias("n")).count().where("n > 0").orderBy(F.desc("count"), "n").first()
    length = usual["n"] if usual else 1
    rows = rows.where(F.size("vector") == length)
    queries = saved(rows.where(F.col("vec_id") % every == 0).groupBy("vec_id").agg(F.min("vector").alias("vector")), "queries")
    blocks = max(1, -(-queries.count() * length * 8 // BLOCK_BYTES))
    found = []
    for block in range(blocks):
        asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        search = _search(np.asarray(asked["vec_id"]), _matrix(asked["vector"], length), k)
        found.append(saved(rows.mapInArrow(search, "query_id long, vec_id long, score long"), "products"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return reduce(DataFrame.union, found).withColumn("rank", place).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
