"""The corpus operations applied to whole tables.

Each function takes the session and a folder that holds ``documents``,
``pages`` and ``benchmark`` as Parquet, and returns one row per document or
page, or per group of duplicates, with digests that make results easy to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import decontamination, encoding, lattice, line_dedup, main_text, near_copies, personal_data, quality, secret_scan, shared_passages, warc
from emporium.session import fresh_folder


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def page_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract(_table(spark, tables, "pages"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document; a source owns its documents, and keeps a repository per language."""
    return secret_scan.secrets_report(_table(spark, tables, "documents"), owner=F.col("source"),
                                      repository=F.concat_ws("/", "source", "lang"))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Every document encoded to piece ids and decoded again."""
    return encoding.round_trip(_table(spark, tables, "documents"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The measures of every document and whether the quality rules keep it."""
    return quality.quality_report(_table(spark, tables, "documents"))


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = decontamination.contamination_report(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def page_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Every page written to WARC archives in the shared folder, and the records read back."""
    folder = fresh_folder(spark, "warc")
    files = warc.write_archives(_table(spark, tables, "pages"), folder)
    return warc.read_archives(spark, files, folder).drop("url")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data_report(_table(spark, tables, "documents"))


def document_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return near_copies.near_copy_classes(_table(spark, tables, "documents"))


def document_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The lines of every document that repeat an earlier line of the corpus."""
    return line_dedup.repeated_lines_report(_table(spark, tables, "documents"))


def document_shared_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of fifty words or more that documents share, each with the first document that has it."""
    return shared_passages.shared_passages(_table(spark, tables, "documents")).withColumnsRenamed(
        {"doc": "doc_id", "first_doc": "first_doc_id"})


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The probability of every document under models learnt from nine in ten of them, told apart by their ids' checksums."""
    checksum = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return lattice.score_report(_table(spark, tables, "documents"), held_out=checksum % 10 == 0)
