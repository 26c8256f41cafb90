"""Toxicity scores: logistic regression over hashed word n-grams, trained by FTRL-proximal.

Features of a text are the presence of its words, neighbouring word pairs, pairs
with one word between them, and word openings, which inflected and compound forms
share; all as 64-bit hashes.  FTRL-proximal keeps a
learning rate per feature and its L1 penalty leaves most weights at exactly
zero, so those that remain are a small table that every task can hold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm import textblocks as tb
from starmart.llm.hashed_linear import rows_below, score_texts, train_weights

#: Bytes that separate words: ASCII other than letters and digits.
NO_WORD = tb.char_table(bytes(
    b for b in range(128) if not chr(b).isalnum()))
#: Bytes of a word that count as its opening.
OPENING = 4


def hashed_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature hashes of all texts of a column, and the text number of each; repeats stay."""
    data, offsets = tb.text_buffer(column)
    data = tb.LOWER[data]
    starts, ends, first = tb.spans(data, offsets, NO_WORD)
    words, owner = tb.span_hashes(data, starts, ends), tb.owners(first)
    long = ends - starts > OPENING
    openings = tb.span_hashes(data, starts[long], starts[long] + OPENING) ^ np.uint64(OPENING)
    keys, texts = [words, openings], [owner, owner[long]]
    for gap in (1, 2):
        left = np.flatnonzero(owner[gap:] == owner[:-gap]) if len(owner) > gap else np.zeros(0, np.int64)
        pair = words[left] * np.uint64(0x9E3779B97F4A7C15 + 2 * gap) + words[left + gap]
        keys.append(pair ^ (pair >> np.uint64(31)))
        texts.append(owner[left])
    return np.concatenate(keys), np.concatenate(texts)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth whose labels are never learnt."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity_weights(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> DataFrame:
    """``feature`` and ``weight`` learnt from labelled documents outside the :func:`held_out` fifth.

    At most ``max_rows`` labels are learnt, chosen by a hash of ``doc_id``, which
    bounds the training task.  NULL labels are left out.
    """
    chosen = (labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1))
              .select("doc_id", F.col("toxic").alias("label")).distinct()
              .orderBy(F.xxhash64("doc_id"), "label").limit(max_rows))
    return train_weights(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), hashed_features)


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from a half) of every text.

    ``labels`` has ``doc_id`` and ``toxic``.  A fifth of the documents, marked by
    ``held_out``, never lends its labels, so accuracy can be measured on it; of the
    others at most ``max_rows`` are learnt.  NULL and empty texts are scored like a
    text without any telling word.
    """
    return score_texts(docs, toxicity_weights(docs, labels, max_rows), hashed_features).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def harmless_documents(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> DataFrame:
    """The rows of ``docs`` that :func:`toxicity_scores` predicts as not toxic, each judged by itself."""
    return rows_below(docs, toxicity_weights(docs, labels, max_rows), hashed_features)
