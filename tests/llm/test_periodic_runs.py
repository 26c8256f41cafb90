"""Periodic runs against a search that tries every period at every place."""

import random
import re

import numpy as np

from starmart.llm.periodic_runs import agreement, compress, periodic_runs


def _runs(words, least_words=24, least_periods=3):
    found = {}
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least_words, least_periods * period):
                found.setdefault((start, end), period)
            start = end - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def _random_text(rng):
    """Made-up words, some of them repeated as passages inside passages."""
    words = []
    while len(words) < rng.choice([5, 40, 200, 500]):
        part = [rng.choice("abcdefg"[:rng.randint(1, 7)]) for _ in range(rng.randint(1, 12))]
        for _ in range(rng.choice([0, 1])):
            part = part * rng.randint(2, 5) + part[:rng.randint(0, len(part))]
        words += part * rng.choice([1, 1, 2, 3, 9]) + part[:rng.randint(0, len(part))]
    return words


def test_agreement_equals_comparing_word_by_word():
    rng = random.Random(2)
    for size in (1, 2, 50, 400):
        for alphabet in (1, 2, 5):
            words = np.array([rng.randrange(alphabet) for _ in range(size)])
            levels = compress(words)
            x, y = (np.array([rng.randrange(size + 1) for _ in range(300)]) for _ in range(2))
            x, y = np.minimum(x, y)[x != y], np.maximum(x, y)[x != y]
            ahead, back = agreement(levels, x, y), agreement(levels, x, y, backward=True)
            for a, b, forward, backward in zip(x, y, ahead, back):
                want = next((i for i in range(size - b) if words[a + i] != words[b + i]), size - b)
                assert forward == want
                want = next((i for i in range(a) if words[a - 1 - i] != words[b - 1 - i]), a)
                assert backward == want


def test_runs_equal_a_full_search(spark):
    rng = random.Random(3)
    rows = [(i, _random_text(rng)) for i in range(300)]
    rows += [(300, ["x"] * 5000), (301, ["a", "b"] * 12), (302, ["a", "b"] * 11 + ["a"]), (303, ["a b"] * 2)]
    frame = spark.createDataFrame([(i, " \n".join(words)) for i, words in rows], "doc_id int, text string")
    got = {r.doc_id: r for r in periodic_runs(frame).collect()}
    assert len(got) == len(rows)
    for i, words in rows:
        words = " ".join(words).split(" ")
        runs = _runs(words)
        assert [tuple(run) for run in got[i].runs] == runs
        assert got[i].collapsed == _collapsed(words, runs)


def test_odd_rows(spark, docs, texts):
    found = periodic_runs(docs.withColumnRenamed("score", "runs_of").union(docs.where("doc_id = 3")))
    rows = found.collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        assert [tuple(run) for run in row.runs] == _runs(words)
        assert row.collapsed == _collapsed(words, _runs(words))
    assert periodic_runs(docs.where("false")).count() == 0
