"""Linear text scorers over hashed features, trained by FTRL-proximal.

FTRL-proximal keeps a learning rate per feature, and its L1 penalty leaves most
weights at exactly zero.  What remains is a small table that every task can hold.
A feature function maps a column of texts to feature hashes and, for each, the
number of its text.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import textblocks as tb
from starmart.session import materialize

Features = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

#: The feature that every text has.
BIAS = 0


def ftrl_weights(rows: list[tuple[np.ndarray, int]], size: int, epochs: int, alpha: float,
                 beta: float, l1: float, l2: float) -> np.ndarray:
    """Weights by FTRL-proximal over rows of (feature numbers, label), one row at a time."""
    z, n = np.zeros(size), np.zeros(size)

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for at, label in rows:
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / alpha * w
            n[at] += slope * slope
    return weights(np.arange(size))


def _trainer(features_of, min_documents, epochs, alpha, beta, l1, l2):
    def train(batches):
        features, labels = [], []
        seen = np.zeros(1 << 24, np.uint16)
        low = np.uint64((1 << 24) - 1)
        for batch in tb.text_slices(batches):
            keys, owner = features_of(batch["text"])
            cuts = np.argsort(owner, kind="stable")
            for part in np.split(keys[cuts], np.cumsum(np.bincount(owner, minlength=len(batch)))[:-1]):
                part = np.unique(part)
                seen[np.unique(part & low)] += 1
                features.append(part)
            labels += batch["label"].to_pylist()
        if not labels:
            return
        # Features of very few documents carry no evidence; dropping them bounds the model.
        features = [x[seen[x & low] >= min_documents] for x in features]
        vocabulary = np.unique(np.concatenate([*features, np.array([BIAS], np.uint64)]))
        bias = np.searchsorted(vocabulary, [np.uint64(BIAS)])
        rows = [(np.concatenate([np.searchsorted(vocabulary, x), bias]), y)
                for x, y in zip(features, labels)]
        w = ftrl_weights(rows, len(vocabulary), epochs, alpha, beta, l1, l2)
        kept = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays(
            [pa.array(vocabulary[kept].view(np.int64)), pa.array(w[kept])], ["feature", "weight"])
    return train


def train_weights(texts: DataFrame, features_of: Features, min_documents: int = 5, epochs: int = 8,
                  alpha: float = 2.0, beta: float = 1.0, l1: float = 3.0, l2: float = 0.0) -> DataFrame:
    """Learn (``feature``, ``weight``) from a bounded table of ``doc_id``, ``text``, ``label`` (0 to 1).

    One task sees the rows one after the other, so the caller bounds their number.
    Without rows there are no weights, and every score is one half.
    """
    ordered = texts.select("doc_id", "text", F.col("label").cast("double").alias("label")).repartition(
        1).sortWithinPartitions(F.xxhash64("doc_id"), "text", "label")
    return materialize(ordered.mapInArrow(
        _trainer(features_of, min_documents, epochs, alpha, beta, l1, l2), "feature long, weight double"))


def _scored(rows: DataFrame, weights: DataFrame, features_of: Features) -> DataFrame:
    """``row``, ``text`` as ``row``, ``score``; what ``row`` holds is passed on."""
    table = weights.orderBy("feature").toArrow()
    keys = table["feature"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys, values = keys[order], table["weight"].to_numpy()[order]

    def score(batches):
        base = values[keys == BIAS].sum()
        for batch in tb.text_slices(batches):
            found, owner = features_of(batch["text"])
            total = np.full(len(batch), base)
            if len(keys):
                at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
                hit = keys[at] == found
                pairs = np.unique(np.stack([owner[hit], at[hit]]), axis=1)
                total += np.bincount(pairs[0], values[pairs[1]], len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))],
                ["row", "score"])

    return rows.mapInArrow(score, f"row {rows.schema['row'].dataType.simpleString()}, score double")


def score_texts(docs: DataFrame, weights: DataFrame, features_of: Features) -> DataFrame:
    """``doc_id``, ``text`` rows as ``doc_id``, ``score``: the probability of label 1.

    Whole texts are scored.  NULL and empty texts have the score of the bias alone.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("row"), "text")
    return _scored(rows, weights, features_of).withColumnRenamed("row", "doc_id")


def rows_below(docs: DataFrame, weights: DataFrame, features_of: Features, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores under ``limit``."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return _scored(rows, weights, features_of).where(F.col("score") < limit).select("row.*")
