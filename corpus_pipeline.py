"""Cleaning of a document corpus for training, stage by stage.

Each stage takes what the one before has written and returns the documents it
keeps.  The last one adds their pieces.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from rollcall.llm import queries
from rollcall.llm.decontaminate import without_items
from rollcall.llm.jaccard import first_of_each_group
from rollcall.llm.pieces import encoded
from rollcall.llm.quality import keep_sampled
from rollcall.llm.repeats import without_repeats
from rollcall.sources.storage import work_root


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that resemble those labelled as good."""
    return keep_sampled(docs, queries.good_documents(spark, sf_dir))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies: four fifths of their five-word shingles shared."""
    return first_of_each_group(docs, shingle=5, percent=80)


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has."""
    return without_repeats(docs)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without_items(docs, queries.table(spark, sf_dir, "benchmark"))


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the ids of their pieces and the text read back from them."""
    return encoded(docs, queries.tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", good_quality),
    ("n-gram Jaccard join", one_of_each_group),
    ("suffix-array dedup", new_passages),
    ("benchmark decontamination", no_benchmark_items),
    ("SentencePiece encoding and decoding", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each result is written and read again by the next."""
    docs, root = queries.table(spark, sf_dir, "documents"), work_root(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        path = posixpath.join(root, str(i))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
