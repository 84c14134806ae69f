"""Corpus jobs over a folder of tables: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import (
    benchmark_leaks,
    bpe,
    context_mixing,
    license_scan,
    near_copies,
    quality_rules,
    repeated_passages,
    secret_scan,
    shards,
    token_alignment,
)
from tillroll.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability and code length of every document."""
    return context_mixing.text_scores(_table(spark, data_dir, "documents"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures, failed rules and verdict of every document."""
    return quality_rules.quality_report(_table(spark, data_dir, "documents"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in documents, as fingerprints."""
    return secret_scan.secret_report(_table(spark, data_dir, "documents"))


def find_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items contained in documents."""
    return benchmark_leaks.benchmark_leaks(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def digest_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and fingerprints of every document's ids and decoded text."""
    return bpe.token_digests(_table(spark, data_dir, "documents"))


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that several documents share, and which of them to keep."""
    return repeated_passages.repeated_passages(_table(spark, data_dir, "documents"))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return near_copies.near_copy_classes(_table(spark, data_dir, "documents"))


def plan_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document."""
    return shards.shard_report(_table(spark, data_dir, "documents"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License names and notices in every document."""
    return license_scan.license_report(_table(spark, data_dir, "documents"))


def align_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers' tokens correspond in every document."""
    return token_alignment.alignment_report(_table(spark, data_dir, "documents"))
