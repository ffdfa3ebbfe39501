"""Jobs over a folder of Parquet tables, one for each operator."""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import (decontaminate, exact_search, infill, jaccard, neighbours, pieces, quality, repeats, token_files,
                          toxicity, url_templates)
from rollcall.sources.storage import work_root

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block"}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of documents labelled as good."""
    return table(spark, data_dir, "labels").where("quality = 1").select("doc_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps after passages of 50 bytes and more that an earlier one has are cut."""
    cut = repeats.cut_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts, places and checksums of all documents, read back from compressed files."""
    folder = work_root(spark, "tokens")
    token_files.write_tokens(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), folder)
    read = token_files.read_tokens(spark, folder)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth embedding among all others."""
    return neighbours.nearest_neighbours(table(spark, data_dir, "embeddings"))


def filtered_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on each page's url by rules and path templates."""
    return url_templates.judged_pages(table(spark, data_dir, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain at least four fifths of a benchmark item."""
    return decontaminate.contained_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; a fifth of the ids is held out from training."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    model = toxicity.train(documents, table(spark, data_dir, "labels").where(~held_out).select("doc_id", "toxic"))
    return toxicity.scored(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weight of each document, and whether it was drawn."""
    weights, limit = quality.importance_sample(table(spark, data_dir, "documents"), good_documents(spark, data_dir))
    return weights.withColumn("kept", F.col("draw") >= limit)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard.jaccard_groups(table(spark, data_dir, "documents"), shingle=3, percent=90)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of each document, and whether its text reads back from them unchanged."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    coded = pieces.encoded(documents, tokenizer_file("piece_bpe_32k.model"))
    return coded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"),
                        F.col("decoded").eqNullSafe(F.col("text")).alias("same_text"))


def infill_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widths and checksums of all documents as fill-in-the-middle texts, and of the texts restored from these."""
    cut = infill.fill_in_middle(table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(infill.restored("output", "form"), 256).alias("restored_sha256"))


def largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five largest inner products of every fiftieth embedding with all others."""
    return exact_search.largest_products(table(spark, data_dir, "embeddings"))
