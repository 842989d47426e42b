"""Corpus jobs over a folder of tables, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dimloom.llm.licenses import license_notices
from dimloom.llm.mixing import drawn
from dimloom.llm.near_copies import near_copies
from dimloom.llm.packing import packed
from dimloom.llm.quality import quality
from dimloom.llm.secret_scan import secret_report
from dimloom.llm.shards import sharded
from dimloom.llm.vector_codes import code_digests
from dimloom.llm.vectors import linked_vectors
from dimloom.llm.web_archives import archived_pages
from dimloom.session import scratch_path
from dimloom.sources.tables import table_path


# Shares of the tokens that training data should have; what is not named keeps its present share.
TRAINING_MIX = {"lang": {"en": 0.54, "fr": 0.17, "de": 0.17, "es": 0.12}, "topic": {"table": 0.02}}


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy group of every document: four-word shingles, 85 % alike."""
    return near_copies(read(spark, tables_dir, "documents"), width=4, percent=85)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in 24 shards of near-equal bytes."""
    docs = read(spark, tables_dir, "documents")
    docs = docs.selectExpr("doc_id", "text", "crc32(coalesce(text, '')) as text_crc32", "'bytes' as law", "cast(null as int) as grown_shard")
    return sharded(docs, 24).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents in packed token sequences."""
    return packed(read(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"]).drop("ids")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of every document."""
    return license_notices(read(spark, tables_dir, "documents"))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding."""
    return linked_vectors(read(spark, tables_dir, "embeddings"), least=0.95)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in every document."""
    return secret_report(read(spark, tables_dir, "documents"))


def mixture_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calibrated sampling probability of every document, and the draw."""
    return drawn(read(spark, tables_dir, "documents"), TRAINING_MIX).drop("text_key")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What web archives of all pages hold that store each payload once."""
    return archived_pages(read(spark, tables_dir, "pages"), scratch_path(spark, "web-archives"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-byte code of every embedding."""
    return code_digests(read(spark, tables_dir, "embeddings"))
