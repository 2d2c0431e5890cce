"""One function per job: ``job(spark, source_dir) -> DataFrame``.

``source_dir`` holds the Parquet tables ``documents``, ``labels``, ``pages`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetstar.llm.decontamination import contained_items
from sheetstar.llm.filter_audit import filter_interactions
from sheetstar.llm.host_verdicts import judge_pages
from sheetstar.llm.license_scan import license_notices
from sheetstar.llm.line_templates import recurring_lines
from sheetstar.llm.near_duplicates import near_duplicates
from sheetstar.llm.packing import pack
from sheetstar.llm.quality_rules import judge
from sheetstar.llm.repeated_passages import repeated_passages
from sheetstar.llm.token_files import scan_token_files, write_token_files
from sheetstar.llm.toxicity import toxicity
from sheetstar.llm.warc_archives import read_archives, write_archives


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page by host rules and by trust spread over links."""
    return judge_pages(_table(spark, source_dir, "pages"))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License notices in all documents, with coverage and place."""
    return license_notices(_table(spark, source_dir, "documents"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain an item of the benchmark."""
    return contained_items(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def shared_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of documents that occur earlier in the corpus."""
    return repeated_passages(_table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures of every document and whether it passes the rules."""
    return judge(_table(spark, source_dir, "documents"))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode all documents to flat token files and count each document's tokens from the files."""
    placed = write_token_files(_table(spark, source_dir, "documents"))
    return scan_token_files(placed).join(placed, ["file", "number"]).select("doc_id", "n_tokens", "number", "start")


def boilerplate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines whose template recurs across documents."""
    return recurring_lines(_table(spark, source_dir, "documents"))


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to web archives and report each record as read back."""
    records = read_archives(write_archives(_table(spark, source_dir, "pages")), with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(_table(spark, source_dir, "documents"))


def training_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return pack(_table(spark, source_dir, "documents"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document after disguised words have been restored."""
    return toxicity(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def filter_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each text filter removes at every step of every order of the filters, per source."""
    return filter_interactions(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))
