"""Toxicity from two language models, one of toxic and one of ordinary text.

Both are Kneser-Ney models of a word and the one before it.  A class keeps what
its own count of a pair exceeds a discount by.  What is taken off, which grows
with the number of different words before a word, is the count of the single
word.  That is discounted in turn: the rest goes to the word's first bytes, so
that variants of one expression help each other, and from there to all text.
How a share is spread over the pairs or words below follows the counts of both
classes together: a rare expression hardly moves the score.

The models are stored tables, joined with the pairs of each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.arrays import fold_case, mix, slices, span_hashes, string_buffers, word_bounds
from rollcall.llm.tables import saved, small

HEAD_BYTES = 4
HEAD_SHIFT = 44
DISCOUNT = 3.0
SHARPNESS = 8.0
CALIBRATION_ROWS = 100_000
CLASSES = ("toxic", "ordinary")


@dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood ratios of pairs, words and word beginnings, and the middle between the classes.

    ``unseen`` is the ratio of words whose beginning is in no table.
    """

    pairs: DataFrame
    words: DataFrame
    heads: DataFrame
    unseen: float
    middle: float = 0.0
    slope: float = 1.0


def _text_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct pairs of each text in rows ``(key, text)``; ``first`` marks the one of the text's first word.

    The upper bits of a word's hash are those of its first bytes.
    """
    low_bits = np.uint64((1 << HEAD_SHIFT) - 1)
    for batch in batches:
        data, offsets = string_buffers(batch.column(1))
        for a, b in slices(offsets):
            part = fold_case(data[offsets[a]:offsets[b]])
            starts, ends, first = word_bounds(part, offsets[a:b + 1] - offsets[a])
            heads = span_hashes(part, starts, np.minimum(ends, starts + HEAD_BYTES))
            words = (heads & ~low_bits) | (span_hashes(part, starts, ends) & low_bits)
            row = np.repeat(np.arange(b - a), np.diff(first))
            begins = np.arange(len(words)) == first[row]
            before = np.where(begins, np.uint64(0), np.roll(words, 1))
            pairs = mix(mix(before + np.uint64(1)) + words)
            at = np.unique(mix(pairs + row.astype(np.uint64)), return_index=True)[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row[at] + a)), pa.array(pairs[at].view(np.int64)),
                 pa.array(words[at].view(np.int64)), pa.array(begins[at].astype(np.int32))],
                ["key", "pair", "word", "first"])


def _head() -> Column:
    return F.shiftrightunsigned("word", HEAD_SHIFT)


def _taken_off(suffix: str = "") -> list[Column]:
    """What the discount takes off each class: its count in the next level."""
    return [F.sum(F.least(F.col(c), F.lit(DISCOUNT))).alias(c + suffix) for c in CLASSES]


def _shares(level: DataFrame, above: list[Column]) -> DataFrame:
    """Each class's probability, as a multiple of that in both together, given that of the level above."""
    own = [F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / F.col("total") for c in CLASSES]
    return level.withColumns({f"{c}_share": o + a for c, o, a in zip(CLASSES, own, above)})


def _below(level: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Shares in a level whose rows have their parents' ``key``."""
    above = [f"{c}_above" for c in CLASSES]
    parents = parents.select(key, *[F.col(f"{c}_share").alias(a) for c, a in zip(CLASSES, above)])
    return _shares(level.join(small(parents), key), [F.col(a) for a in above])


def _ratios(level: DataFrame, key: str) -> DataFrame:
    """Log ratios of those that have a count of their own; others are judged by the level above."""
    return saved(level.where(F.greatest(*CLASSES) > DISCOUNT).select(
        key, F.log(F.col("toxic_share") / F.col("ordinary_share")).alias(f"{key}_ratio")), f"{key}_ratios")


def fit(texts: DataFrame) -> ToxicityModel:
    """Both models from ``texts (toxic, text)``; a text counts once for each of its pairs.

    Ordinary counts are scaled to the size of the toxic text, so both classes
    discount alike.
    """
    sizes = texts.agg(*[F.sum(F.when(F.col("toxic") == c, F.octet_length("text"))) for c in (1, 0)]).first()
    scale = max(sizes[0] or 0, 1) / max(sizes[1] or 0, 1)
    counts = (texts.select("toxic", "text").mapInArrow(_text_pairs, "key int, pair long, word long, first int")
              .groupBy("word", "pair").agg(F.sum("key").cast("double").alias("toxic"),
                                           (F.sum(1 - F.col("key")) * scale).alias("ordinary"))
              .withColumn("total", F.col("toxic") + F.col("ordinary")))
    # Pairs without a count of their own matter only by what they add to their word.
    known, total = F.when(F.greatest(*CLASSES) > DISCOUNT, F.col("pair")), F.sum("total").alias("total")
    pairs = saved(counts.withColumn("pair", known).groupBy("word", "pair")
                  .agg(*[F.sum(c).alias(c) for c in CLASSES], total, *_taken_off("_off")), "pairs")
    words = saved(pairs.groupBy("word").agg(*[F.sum(f"{c}_off").alias(c) for c in CLASSES], total), "words")
    heads = saved(words.groupBy(_head().alias("head")).agg(*_taken_off(), total), "heads")
    rest = heads.agg(*_taken_off(), total).first()
    base = [((rest[c] or 0) + 1) / max(rest["total"] or 0, 1) for c in CLASSES]

    heads = saved(_shares(heads, [F.lit(x) for x in base]), "head_shares")
    words = saved(_below(words.withColumn("head", _head()), heads, "head"), "word_shares")
    pairs = _below(pairs.where("pair IS NOT NULL"), words, "word")
    return ToxicityModel(_ratios(pairs, "pair"), _ratios(words, "word"), _ratios(heads, "head"),
                         float(np.log(base[0] / base[1])))


def calibrated(model: ToxicityModel, strength: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Put the middle into the widest gap that leaves fewest labelled rows on the wrong side.

    With rows of one class only, everything is predicted to be of that class.
    """
    if not toxic.any() or toxic.all():
        return replace(model, middle=-1e9 if len(toxic) and toxic.all() else 1e9)
    order = np.argsort(strength)
    x, y = strength[order], toxic[order]
    wrong = np.concatenate([[0], np.cumsum(y)]) + np.concatenate([np.cumsum(~y[::-1])[::-1], [0]])
    ends = np.concatenate([[x[0] - 0.01], x, [x[-1] + 0.01]])
    wrong = np.where(np.diff(ends) > 0, wrong, len(x) + 1)
    best = np.flatnonzero(wrong == wrong.min())
    gap = best[np.argmax(np.diff(ends)[best])]
    apart = np.median(x[y]) - np.median(x[~y])
    return replace(model, middle=float(ends[gap] + ends[gap + 1]) / 2, slope=float(8 / max(apart, 0.1)))


def train(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit both models on the rows of ``labels (doc_id, toxic)``; null or other labels are ignored.

    A fifth of the rows is kept out of the counts to set the middle, by at most
    ``CALIBRATION_ROWS`` of them.
    """
    labels = saved(labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id")
                   .agg(F.max("toxic").cast("int").alias("toxic"))
                   .withColumn("aside", F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0), "labels")
    rows = documents.select("doc_id", "text").join(small(labels), "doc_id").select("text", "toxic", "aside", "doc_id")
    model = fit(rows.where("NOT aside"))
    aside = rows.where("aside").orderBy(F.xxhash64("doc_id", F.lit(1))).limit(CALIBRATION_ROWS)
    kept = scored(aside, model, "strength").select("strength", "toxic").toPandas()
    return calibrated(model, kept["strength"].to_numpy(float), kept["toxic"].to_numpy() == 1)


def _strengths(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(key, strength)`` for each different text with words in ``texts (key, text)``.

    The strength is a soft maximum of the log-likelihood ratios of all pairs:
    one toxic expression is enough in a text of any length, several add up.
    Copies of a text share a key and are averaged.
    """
    pairs = texts.mapInArrow(_text_pairs, "key long, pair long, word long, first int").withColumn("head", _head())
    for table, key in ((model.pairs, "pair"), (model.words, "word"), (model.heads, "head")):
        pairs = pairs.join(small(table), key, "left")
    ratio = F.coalesce("pair_ratio", "word_ratio", "head_ratio", F.lit(model.unseen))
    return pairs.groupBy("key").agg(
        (F.log(F.sum(F.exp(SHARPNESS * ratio)) / F.sum("first")) / SHARPNESS).alias("strength"))


def scored(documents: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """``documents`` with a double column ``score`` or ``strength`` computed from each whole ``text``.

    The score is from 0 to 1; 0.5 is the middle between the classes.  Texts
    without words have a strength of 0.
    """
    key = F.xxhash64(F.coalesce("text", F.lit("")))
    found = small(saved(_strengths(documents.select(key.alias("key"), "text"), model), "strengths"))
    strength = F.coalesce("_strength", F.lit(0.0))
    away = F.greatest(F.lit(-50.0), F.least(F.lit(50.0), model.slope * (strength - model.middle)))
    return (documents.withColumn("_key", key).join(found.toDF("_key", "_strength"), "_key", "left")
            .withColumn(column, strength if column == "strength" else 1 / (1 + F.exp(-away)))
            .drop("_key", "_strength"))
