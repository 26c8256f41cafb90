"""The text operators as jobs over a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import (byte_pairs, decontamination, line_quality, simhash, token_counts,
                          token_records, toxicity, weak_labels, web_archives)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _vocabulary(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    return toxicity.toxicity_scores(_read(spark, folder, "documents"), _read(spark, folder, "labels"))


def token_record_files(spark: SparkSession, folder: str) -> DataFrame:
    return token_records.token_records(_read(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    return decontamination.contamination(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def byte_pair_digests(spark: SparkSession, folder: str) -> DataFrame:
    return byte_pairs.encoding_digests(
        _read(spark, folder, "documents"), _vocabulary("byte_bpe_multi_50k.tiktoken"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    return simhash.near_duplicate_groups(_read(spark, folder, "documents"))


def piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    return token_counts.count_tokens(_read(spark, folder, "documents"), _vocabulary("piece_bpe_32k.model"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    return web_archives.archive_round_trip(_read(spark, folder, "pages"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return line_quality.judge_documents(_read(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    return weak_labels.quality_scores(_read(spark, folder, "documents"))
