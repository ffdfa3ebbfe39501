"""Benchmark items inside training documents, found by MinHash containment search.

An item is short and a document may be long, so their Jaccard similarity says
little; what counts is the share of the item's shingles that the document
contains.  Items are partitioned by size, and each size has its own sketch
length: so many of the item's smallest shingle hashes that a document with the
wanted share must contain at least one.  Candidates are then verified on all
shingles.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.tables import saved, small

SHINGLE_WORDS = 5


def _words(text: str) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _runs(size: int) -> Column:
    """Hashes of all runs of ``size`` of the word hashes in ``_w``, which has at least as many."""
    return F.transform(F.sequence(F.lit(0), F.size("_w") - size),
                       lambda i: F.xxhash64(*[F.get("_w", i + j) for j in range(size)]))


def _shingles(short: Sequence[int] = ()) -> Column:
    """Hashes of all runs of five words, and of those with a length in ``short``; a shorter text is also one run."""
    none = F.array().cast("array<bigint>")
    runs = F.when(F.size("_w") >= SHINGLE_WORDS, _runs(SHINGLE_WORDS)).when(
        F.size("_w") > 0, F.array(F.xxhash64("_w"))).otherwise(none)
    return F.concat(runs, *[F.when(F.size("_w") >= n, _runs(n)).otherwise(none) for n in short]) if short else runs


def _with_shingles(table: DataFrame, key: str, short: Sequence[int] = ()) -> DataFrame:
    """One row for each shingle of each text, and one with null for a text without any.

    The outer form matters: for the inner one Spark tests the array's size on
    the scan, which would hash every word anew for each shingle.
    """
    hashed = F.transform(_words("text"), lambda w: F.xxhash64(w))
    return (table.select(key, hashed.alias("_w")).select(key, _shingles(short).alias("shingles"))
            .select(key, F.explode_outer("shingles").alias("shingle")))


def short_lengths(items: DataFrame) -> list[int]:
    """Numbers of words, below five, that items have."""
    words = items.where("item_id IS NOT NULL").select(F.size(_words("text")).alias("words"))
    return sorted(r["words"] for r in words.where(F.col("words").between(1, SHINGLE_WORDS - 1)).distinct().collect())


def item_sketches(items: DataFrame, percent: int = 80) -> tuple[DataFrame, DataFrame]:
    """All distinct shingles of each item, and its sketch.

    Items of one size partition ``s`` keep their ``s - ceil(s * percent / 100) + 1``
    smallest hashes.  If fewer than ``percent`` of 100 shingles may be missing,
    they cannot all be those.
    """
    sets = _with_shingles(items.where("item_id IS NOT NULL"), "item_id").where(
        "shingle IS NOT NULL").distinct()
    sized = sets.groupBy("item_id").agg(F.sort_array(F.collect_list("shingle")).alias("all"))
    sized = saved(sized.withColumn("size", F.size("all")), "items")
    kept = F.col("size") - F.ceil(F.col("size") * percent / 100).cast("int") + 1
    return (saved(sized.select("item_id", "size", F.explode("all").alias("shingle")), "shingles"),
            saved(sized.select("item_id", F.explode(F.slice("all", F.lit(1), kept)).alias("shingle")), "sketches"))


def contained_items(documents: DataFrame, items: DataFrame, percent: int = 80) -> DataFrame:
    """``(doc_id, item_id, containment)`` for each item of which a document holds at least ``percent`` of 100 shingles.

    ``items`` has ``item_id`` and ``text``.  An item with fewer than five words
    is one shingle, looked for among document runs of its own length.  Null and
    empty texts match nothing; rows without id are left out; repeated rows count
    once.
    """
    shingles, sketches = item_sketches(items, percent)
    short = short_lengths(items)
    texts = documents.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    candidates = saved(_with_shingles(texts, "doc_id", short).join(small(sketches), "shingle")
                       .select("doc_id", "item_id").distinct(), "candidates")
    hits = texts.join(small(candidates.select("doc_id").distinct()), "doc_id", "left_semi")
    pairs = _with_shingles(hits, "doc_id", short).join(small(shingles), "shingle").distinct()
    found = pairs.groupBy("doc_id", "item_id", "size").count().join(small(candidates), ["doc_id", "item_id"])
    return found.where(F.col("count") * 100 >= F.col("size") * percent).select(
        "doc_id", "item_id", (F.col("count") / F.col("size")).alias("containment"))


def without_items(documents: DataFrame, items: DataFrame, percent: int = 80) -> DataFrame:
    """``documents`` without those that contain an item; their columns are unchanged."""
    found = saved(contained_items(documents, items, percent).select("doc_id").distinct(), "contaminated")
    return documents.join(small(found), "doc_id", "left_anti").select(documents.columns)
