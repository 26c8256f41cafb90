"""Training corpus pipeline: from raw documents to token ids, one stored stage after the other.

``STAGES`` lists (name, function) pairs.  A function takes the documents that the
stage before kept and the folder with the other tables; all but the last return
documents with the same columns.

Every stage judges texts, not ids: rows that repeat a ``doc_id``, or have none, are
kept or dropped each by its own text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import byte_pairs, decontamination, line_quality, simhash, toxicity
from starmart.session import materialize, scratch_path


def _text_key() -> Column:
    """Tells texts apart; rows with the same text share the verdict on it."""
    return F.xxhash64("text")


def _keyed(docs: DataFrame) -> DataFrame:
    """The texts with their key as ``doc_id``."""
    return docs.select(_text_key().alias("doc_id"), "text")


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop short, repetitive and template-only documents, and template lines from the others."""
    kept = line_quality.kept_documents(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def toxicity_filter(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return toxicity.harmless_documents(docs, labels)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near copies; of those with its text, that with the smallest id."""
    groups = simhash.near_duplicate_groups(_keyed(docs))
    chosen = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    # Equal texts are reduced to one in each task before they are shuffled.
    texts = docs.groupBy(_text_key().alias("key")).agg(
        F.min_by(F.struct(*docs.columns), F.struct("doc_id")).alias("document"))
    return texts.join(chosen, "key", "left_semi").select("document.*")


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontamination.contamination(_keyed(docs), benchmark).where("contaminated")
    rows = docs.select(_text_key().alias("key"), F.struct(*docs.columns).alias("document"))
    return rows.join(found.select(F.col("doc_id").alias("key")), "key", "left_anti").select("document.*")


def byte_pair_encoding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``n_tokens`` of each document, and ``decoded_sha256`` of what the ids decode to.

    The ids are stored before they are decoded, so that no executor holds the
    tables of both steps at once.
    """
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = materialize(byte_pairs.encode(docs, ranks))
    return byte_pairs.decode(encoded, ranks).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality_rules", quality_rules),
    ("toxicity", toxicity_filter),
    ("near_duplicates", near_duplicates),
    ("benchmark_decontamination", benchmark_decontamination),
    ("byte_pair_encoding", byte_pair_encoding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each result is stored and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
