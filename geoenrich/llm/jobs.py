"""Jobs over the tables of a folder, most of them over ``documents``, one for each operator of this package.

Each takes the session and the folder of Parquet tables, works on all rows
and whole texts, and returns its full result. Vocabulary files of tokenizers
are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from geoenrich.llm import (decontamination, fill_in_middle, fingerprints, jaccard_join, language_id, licence_scan, line_dedup,
                           nearest_vectors, packing, substring_dedup, token_counts)
from geoenrich.session import read_table

#: Documents with more tokens don't fit the context of the model that they are counted for.
TOKEN_LIMIT = 4096


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the tokenizer folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those with a label.

    ``held_out`` marks the other quarter, chosen by a checksum of the id, on
    which accuracy can be measured.
    """
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language_id.train(docs.where("not held_out"))
    return language_id.predict(docs.select("doc_id", "held_out", "text"), model).drop("text")


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without passages of 50 words that an earlier one has."""
    return substring_dedup.remove_repeated_passages(read_table(spark, tables_dir, "documents"))


def remove_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without runs of lines that an earlier one has, and how many lines went."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs)


def compare_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they and the next document's are."""
    return fingerprints.compare_with_edits(read_table(spark, tables_dir, "documents"))


def find_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences and licence notices in the documents."""
    return licence_scan.scan_licences(read_table(spark, tables_dir, "documents"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, and which."""
    return decontamination.contaminated(read_table(spark, tables_dir, "documents"),
                                        read_table(spark, tables_dir, "benchmark"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest id among its near duplicates."""
    return jaccard_join.near_duplicates(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id")


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds the model's context."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, vocabulary("piece_bpe_32k.model"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents tokenised and packed into sequences of 1,024 tokens."""
    return packing.pack(read_table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json"))


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors.MultiIndex(vectors).search(vectors.where(F.col("vec_id") % 50 == 0))


def reorder_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of all documents prepared for filling in the middle, and of the texts restored from them."""
    made = fill_in_middle.fill_in_middle(read_table(spark, tables_dir, "documents"))
    text = fill_in_middle.restored(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(text, 256).alias("restored_sha256"))
