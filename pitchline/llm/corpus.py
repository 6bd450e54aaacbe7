"""Jobs over a corpus: each takes a SparkSession and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.llm import decontamination, jaccard_join, licenses, packing, passage_dedup, perplexity, phrases, quality_rules, sharding, web_archive, whitening
from pitchline.llm.piece_encoding import encode_documents
from pitchline.llm.token_counts import read_pieces, token_counts
from pitchline.session import run_folder
from pitchline.sources.tables import read_table

VOCABULARY = "piece_bpe_32k.model"


def _pieces() -> list[str]:
    return read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text that they decode to."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        model = file.read()
    encoded = encode_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"), model, decoded=True)
    return encoded.select(
        "doc.doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of every language."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the four strongest directions, one row for each."""
    rows, model = whitening.whiten(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    n, explained, error = (model.n, model.explained, model.identity_error) if model else (None, [None], None)
    return rows.select("row.vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.array(*[F.lit(share).cast("double") for share in explained])[F.col("place")].alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of equal counts."""
    return sharding.shard_documents(read_table(spark, tables_dir, "documents"), 16)


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measures and the verdict of the quality rules."""
    return quality_rules.apply_quality_rules(read_table(spark, tables_dir, "documents"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document states."""
    return licenses.find_licences(read_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to web archives and read back from them."""
    pages = read_table(spark, tables_dir, "pages")
    packages = web_archive.write_archives(pages, f"{run_folder(spark, 'web_archives')}/packages")
    id_type = pages.schema["page_id"].dataType
    return web_archive.read_archives(packages).select(
        F.col("page_id").cast(id_type).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(id_type).alias("refers_to")
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and word pieces of every document."""
    return token_counts(read_table(spark, tables_dir, "documents"), _pieces())


def pack_documents(docs: DataFrame) -> DataFrame:
    """``docs`` packed into sequences of 4096 tokens; texts that agree but for case are one
    duplicate cluster."""
    keyed = docs.select("doc_id", "source", F.xxhash64(F.lower("text")).alias("cluster"), "text")
    return packing.pack_sequences(token_counts(keyed, _pieces(), ("doc_id", "source", "cluster")))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in training sequences."""
    return pack_documents(read_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document shares with the benchmark."""
    return decontamination.contamination_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document has, and the ranges cut."""
    found = passage_dedup.find_repeated_passages(read_table(spark, tables_dir, "documents"))
    return found.select("doc.doc_id", "text", "removed")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose 4-word shingles have a Jaccard similarity of 0.85 or more."""
    return jaccard_join.near_duplicate_components(read_table(spark, tables_dir, "documents"), n=4, percent=85)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's perplexity under a model of the trusted ones, and the verdict."""
    trusted = perplexity.trusted_documents(read_table(spark, tables_dir, "labels"))
    judged = perplexity.classify(read_table(spark, tables_dir, "documents"), trusted)
    return judged.select("doc.doc_id", "doc.lang", "perplexity", "threshold", "kept")
