"""Fingerprints by consistent weighted sampling, against the exact generalised Jaccard similarity."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from starmart.llm.weighted_samples import fingerprints, likeness, word_weights


def _similarity(a, b):
    """Sum of lesser word counts over sum of greater ones."""
    a, b = (Counter(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in (a, b))
    greater = sum((a | b).values())
    return sum((a & b).values()) / greater if greater else 1.0


def test_weights_are_word_counts(spark, docs, texts):
    got = {r.doc_id: sorted(e.weight for e in r.w or []) for r in
           docs.select("doc_id", word_weights(F.coalesce("text", F.lit(""))).alias("w")).collect()}
    assert got == {i: sorted(Counter(re.findall(r"[^\x20\x09-\x0D]+", t or "")).values()) for i, t in texts.items()}


def test_agreement_estimates_the_similarity(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    pairs = []
    for i in range(40):
        # Skewed made-up texts, so that many words occur more than once.
        left = [words[int(rng.random() ** 3 * 60)] for _ in range(150)]
        right = left[:i * 4] + [words[int(rng.random() ** 2 * 60)] for _ in range(150 - i * 4)]
        pairs.append((i, " ".join(left), " ".join(right)))
    frame = spark.createDataFrame(pairs, "pair int, left string, right string")
    samples = 90
    sides = [fingerprints(frame.select("pair", F.col(side).alias("text")), samples)
             .withColumnRenamed("fingerprint", side) for side in ("left", "right")]
    got = {r.pair: r.near for r in sides[0].join(sides[1], "pair").select(
        "pair", likeness(F.col("left"), F.col("right"), samples).alias("near")).collect()}
    errors = [got[i] - _similarity(a, b) for i, a, b in pairs]
    assert len(got) == 40
    assert max(map(abs, errors)) < 4.5 * 0.5 / math.sqrt(samples)
    assert abs(sum(errors) / 40) < 4 * 0.5 / math.sqrt(samples * 40)


def test_equal_texts_and_odd_rows(spark, docs, texts):
    rows = fingerprints(docs).collect()
    assert set(rows[0].asDict()) == {*docs.columns, "fingerprint"} - {"text"}
    prints = {r.doc_id: r.fingerprint for r in rows}
    assert len(rows) == len(prints) == len(texts)
    by_words = {}
    for i, text in texts.items():
        key = frozenset(Counter(re.findall(r"[^\x20\x09-\x0D]+", text or "")).items())
        by_words.setdefault(key, set()).add(prints[i])
    assert all(len(same) == 1 for same in by_words.values())
    assert len({p for same in by_words.values() for p in same}) == len(by_words)


def test_repeated_rows_null_ids_and_empty_table(spark):
    frame = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "c"), (None, "c"), (None, None)],
                                  "_key0 int, text string")
    rows = fingerprints(frame).collect()
    assert sorted((r._key0 or 0) for r in rows) == [0, 0, 1, 1]
    assert len({r.fingerprint for r in rows}) == 3
    assert fingerprints(frame.where("false")).count() == 0
