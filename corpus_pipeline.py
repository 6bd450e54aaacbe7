"""From raw documents to packed training sequences, in five stages.

Each stage takes a SparkSession, the documents its predecessor kept, and the folder with the other
tables. Its result is written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.llm import corpus, decontamination, jaccard_join, passage_dedup, perplexity
from pitchline.llm.storage import stored
from pitchline.sources.tables import read_table


def _with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date after its texts were cut."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_fluent(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose perplexity is far above that of trusted ones in their language."""
    trusted = perplexity.trusted_documents(read_table(spark, tables_dir, "labels"))
    return perplexity.classify(docs, trusted).where("kept").select("doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id; a repeated row
    stays once. Documents without an id are kept."""
    # Small fragments: the workers still hold memory from the stage before.
    groups = jaccard_join.near_duplicate_components(docs, fragment=1_000_000).where("doc_id is not null")
    later = groups.groupBy("doc_id").agg(F.min("component_id").alias("first"), F.max("component_id").alias("last")).where("doc_id != first and doc_id != last")
    first = docs.where("doc_id is not null").join(later.select("doc_id"), "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
    return first.select(*docs.columns).unionByName(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has, and drop documents of which no word is left."""
    return _with_length(passage_dedup.remove_repeated_passages(docs)).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut benchmark passages, and drop documents that are mostly benchmark."""
    return _with_length(decontamination.remove_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents that are left into training sequences."""
    return corpus.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_fluent),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed sequences."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
