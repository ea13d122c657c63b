"""From raw documents to packed training sequences.

``run`` applies the stages of ``STAGES`` one after the other to the
``documents`` table. Each stage works on all that the one before kept; its
result is written to the shared folder and read again. All but the last
return documents with the columns that they came with.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from geoenrich.llm import decontamination, jaccard_join, language_id, line_dedup, packing
from geoenrich.llm.jobs import vocabulary
from geoenrich.llm.staging import where_listed
from geoenrich.session import read_table, write_stage


def row_hash() -> Column:
    """The hash by which the operators tell rows apart, also those of one id."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which no language is found: those without text or without any letter."""
    model = language_id.train(docs)
    return language_id.predict(docs, model).where(F.col("lang_pred") != language_id.UNKNOWN).select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut runs of lines that an earlier document has; documents that lose all their text go."""
    cut = line_dedup.remove_repeated_lines(docs).where(~((F.col("n_removed") > 0) & (F.trim("text") == "")))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, length).otherwise(F.col("n_chars")))
    return cut.select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates, once."""
    found = jaccard_join.near_duplicates(docs).select(
        F.coalesce("group", "row_hash").alias("group"), F.col("group").isNull().alias("alone"), F.col("row_hash").alias("_row"),
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("first"))
    found = write_stage(found, "groups")
    # Several rows may have the smallest id of their group.
    tied = found.where("first").groupBy("group", "alone").agg(F.min("_row").alias("kept"), F.count("*").alias("rows"))
    tied = found.where("first").join(write_stage(tied.where("rows > 1").drop("rows"), "tied"), ["group", "alone"])
    judged = found.where("not first").select("_row", F.lit(False).alias("_stays")).unionAll(
        tied.select("_row", (F.col("_row") == F.col("kept")).alias("_stays"))).distinct()
    judged = write_stage(judged, "judged")
    # Only texts that may be judged are joined; most are alone and stay where they are.
    listed, others = where_listed(docs.withColumn("_row", row_hash()), judged.select("_row"))
    listed = listed.join(judged, "_row", "left")
    once = listed.where("_stays").dropDuplicates(["_row"])
    return others.select(docs.columns).unionAll(listed.where("_stays is null").select(docs.columns)).unionAll(once.select(docs.columns))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain an item of the ``benchmark`` table."""
    rows = docs.withColumn("_row", row_hash())
    found = decontamination.contaminated(rows.select(F.col("_row").alias("doc_id"), "text"),
                                         read_table(spark, tables_dir, "benchmark"))
    found = write_stage(found.select(F.col("doc_id").alias("_row")).distinct(), "contaminated")
    return rows.join(found, "_row", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1,024 tokens."""
    return packing.pack(docs, vocabulary("byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", keep_known_languages),
    ("line deduplication", cut_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = write_stage(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
