"""Quality selection by importance resampling with hashed n-gram models.

A model of target text and a model of all raw text give each document an
importance weight: how much likelier the target model makes it.  Documents are
then drawn without replacement in proportion to their weights by taking the
largest values of log weight plus Gumbel noise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.arrays import mix, slices, string_buffers, word_hashes
from rollcall.llm.tables import saved

SLOTS = 1 << 16
PRIOR = 30
TARGET_ROWS = 500_000
LEAST_LOG_WEIGHT = -8.0
EXACT_ROWS = 10_000


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed slots of all words and word pairs, and the row of each; a word said twice is one shared pair."""
    words, first = word_hashes(data, offsets)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    inside = row[1:] == row[:-1]
    pairs = np.where(words[1:] == words[:-1], np.uint64(0), mix(words[:-1] * np.uint64(3) + words[1:]))
    slots = np.concatenate([words, pairs[inside]]) % np.uint64(SLOTS)
    return slots.astype(np.int64), np.concatenate([row, row[1:][inside]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, SLOTS), np.int64)
    for batch in batches:
        data, offsets = string_buffers(batch.column(0))
        target = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        for a, b in slices(offsets):
            slots, row = _features(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            counts[0] += np.bincount(slots, minlength=SLOTS)
            counts[1] += np.bincount(slots[target[a:b][row]], minlength=SLOTS)
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, counts[0][used], counts[1][used])],
                                     ["slot", "raw", "target"])


def log_ratios(documents: DataFrame, targets: DataFrame) -> np.ndarray:
    """Log ratio of the target to the raw model for each slot.

    Raw counts cover all of ``documents``.  The target model is fitted on the
    documents named in ``targets (doc_id)``, at most ``TARGET_ROWS`` of them,
    chosen by hash.  Both have ``PRIOR`` occurrences added to each slot in the
    raw model's proportions, so that slots seen rarely say little.
    """
    chosen = (targets.where("doc_id IS NOT NULL").select("doc_id").distinct()
              .orderBy(F.xxhash64("doc_id")).limit(TARGET_ROWS).withColumn("target", F.lit(True)))
    marked = documents.select("doc_id", "text").join(F.broadcast(saved(chosen, "targets")), "doc_id", "left")
    rows = (marked.select("text", F.coalesce("target", F.lit(False)).alias("target"))
            .mapInArrow(_count, "slot long, raw long, target long")
            .groupBy("slot").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas())
    counts = np.zeros((2, SLOTS))
    for array, name in zip(counts, ("target", "raw")):
        array[rows["slot"].to_numpy(np.int64)] += rows[name].to_numpy(float)
    expected = counts[1] * counts[0].sum() / max(counts[1].sum(), 1)
    return np.log((counts[0] + PRIOR) / (expected + PRIOR))


def weighted(documents: DataFrame, ratios: np.ndarray, seed: int = 0) -> DataFrame:
    """``documents`` with ``log_weight`` of each whole ``text`` (0 if it has no words) and its noisy ``draw``.

    The noise depends on ``doc_id`` and ``seed`` alone, so a rerun draws alike.
    """
    @F.arrow_udf("double")
    def log_weight(text: pa.Array) -> pa.Array:
        data, offsets = string_buffers(text)
        out = np.zeros(len(text))
        for a, b in slices(offsets):
            slots, row = _features(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            out[a:b] = np.bincount(row, ratios[slots], b - a)
        return pa.array(out)

    share = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / 2.0**53
    return (documents.withColumn("log_weight", log_weight("text"))
            .withColumn("draw", F.col("log_weight") - F.log(-F.log(share))))


def draw_limit(draws: DataFrame, size: int) -> float:
    """The ``size``-th largest value of column ``draw``, found by counting in ever finer steps.

    Only counts of at most 1,000 steps, and at last ``EXACT_ROWS`` values, reach the driver.
    """
    low, high = draws.agg(F.min("draw"), F.max("draw")).first()
    if size <= 0 or low is None:
        return float("inf")
    while True:
        inside = draws.where(F.col("draw").between(low, high))
        step = (high - low) / 1000
        if step <= 0 or low + step == low or inside.count() <= EXACT_ROWS:
            values = [r[0] for r in inside.select("draw").orderBy(F.desc("draw")).limit(EXACT_ROWS).collect()]
            return values[min(size, len(values)) - 1]
        at = F.least(F.floor((F.col("draw") - low) / step), F.lit(999)).cast("int")
        counts = inside.groupBy(at.alias("at")).agg(F.count("*").alias("n"), F.min("draw").alias("low"),
                                                    F.max("draw").alias("high")).orderBy(F.desc("at")).collect()
        for r in counts:
            if size <= r["n"]:
                low, high = r["low"], r["high"]
                break
            size -= r["n"]
        else:
            return low


def importance_sample(documents: DataFrame, targets: DataFrame, size: int | None = None,
                      seed: int = 0) -> tuple[DataFrame, float]:
    """Weights of all documents ``(doc_id, log_weight, draw)``, and the limit that ``size`` draws reach.

    Without ``size``, as many are drawn as documents have a log weight of at
    least ``LEAST_LOG_WEIGHT``: the share of the input that the target model
    can account for.
    """
    weights = saved(weighted(documents.select("doc_id", "text"), log_ratios(documents, targets), seed).drop("text"),
                    "weights")
    if size is None:
        size = weights.where(F.col("log_weight") >= LEAST_LOG_WEIGHT).count()
    return weights, draw_limit(weights, size)


def keep_sampled(documents: DataFrame, targets: DataFrame, size: int | None = None, seed: int = 0) -> DataFrame:
    """The drawn rows of ``documents`` with their own columns.

    Null and empty texts weigh as much as average ones and usually stay.  Rows
    that repeat a ``doc_id`` are drawn or left together if their texts agree.
    """
    ratios = log_ratios(documents, targets)
    drawn = weighted(documents.select(F.struct("*").alias("row"), "doc_id", "text"), ratios, seed)
    draws = saved(drawn.select("log_weight", "draw"), "draws")
    if size is None:
        size = draws.where(F.col("log_weight") >= LEAST_LOG_WEIGHT).count()
    return drawn.where(F.col("draw") >= draw_limit(draws, size)).select("row.*")
