"""Text quality without labels: noisy heuristics, weighed against each other, teach a linear scorer.

Each heuristic calls a document good or bad, or abstains.  How often they agree
over the whole corpus tells how reliable each one is: expectation-maximisation
estimates their accuracies and, for each combination of votes, the probability
that a document is good.  A linear scorer over hashed word shapes then learns
those probabilities, so that it also judges what no heuristic looks at.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import textblocks as tb
from starmart.llm.hashed_linear import score_texts, train_weights
from starmart.session import materialize

GOOD, BAD, ABSTAIN = 1, 0, 2
UPPER = tb.char_table(bytes(range(65, 91)))
LETTERS = tb.char_table(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))
MARKS = tb.char_table(b"#*$%&|<>!=_~^")
#: Byte classes of word shapes: letters and digits lose their identity, marks keep it.
SHAPE = np.arange(256, dtype=np.uint8)
SHAPE[LETTERS], SHAPE[UPPER], SHAPE[48:58] = ord("a"), ord("A"), ord("0")

#: Name, and the bounds of its measure: up to the first votes good, from the second on bad.
LABELLERS = {
    "capitals": (0.15, 0.4),          # share of bytes of words that are A-Z
    "marks": (0.01, 0.03),            # share of bytes of words that are marks
    "no_letters": (0.05, 0.2),        # share of words without a letter
    "repeated_words": (0.2, 0.5),     # share of words in three-word windows found before
    "repeated_lines": (0.2, 0.4),     # share of lines with a word that came before
    "brevity": (1 / 60, 1 / 30),      # one over the number of words
}


def _measures(column: pa.Array) -> np.ndarray:
    """One row per labeller, one column per text."""
    data, offsets = tb.text_buffer(column)
    starts, ends, first = tb.spans(data, offsets, tb.WHITE_SPACE)
    words, owner, count = tb.span_hashes(data, starts, ends), tb.owners(first), np.diff(first)

    def inside(table):
        total = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])
        return total[ends] - total[starts]

    size = np.maximum(tb.per_text(ends - starts, first), 1)
    window = np.flatnonzero(owner[2:] == owner[:-2]) if len(owner) > 2 else np.zeros(0, np.int64)
    often, _ = tb.repeats(tb.sequence_hashes(words, window, window + 3), owner[window])
    lines, line_ends, line_first = tb.spans(data, offsets, tb.char_table(b"\n"))
    _, again = tb.repeats(tb.span_hashes(data, lines, line_ends), tb.owners(line_first))
    some = np.maximum(count, 1)
    return np.stack([
        tb.per_text(inside(UPPER), first) / size, tb.per_text(inside(MARKS), first) / size,
        tb.per_text(inside(LETTERS) == 0, first) / some,
        np.bincount(owner[window[often]], minlength=len(count)) / some,
        tb.per_text(again, line_first) / np.maximum(np.diff(line_first), 1), 1 / some])


def _votes(batches):
    low, high = (np.array(bound)[:, None] for bound in zip(*LABELLERS.values()))
    digits = 3 ** np.arange(len(LABELLERS))
    for batch in tb.text_slices(batches):
        measure = _measures(batch["text"])
        votes = np.where(measure <= low, GOOD, np.where(measure >= high, BAD, ABSTAIN))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array((digits @ votes).astype(np.int32))], ["doc_id", "votes"])


def vote_posteriors(patterns: np.ndarray, counts: np.ndarray, tolerance: float = 1e-6) -> np.ndarray:
    """Probability of good for each combination of votes (rows of GOOD, BAD or ABSTAIN).

    The two classes start from the majority of votes; the steps end when no
    probability moves by more than ``tolerance``.  Likelihood never falls between
    steps, so they do end.
    """
    voted = np.stack([patterns == v for v in (BAD, GOOD, ABSTAIN)], axis=2).astype(float)
    good = 0.5 + 0.45 * np.sign(voted[:, :, 1].sum(1) - 2 * voted[:, :, 0].sum(1))
    while True:
        log = []
        for belief in (1 - good, good):
            weight = belief * counts
            rates = np.einsum("p,plv->lv", weight, voted) + 0.1
            rates /= rates.sum(1, keepdims=True)
            log.append(np.log(weight.sum() + 0.1) + np.einsum("plv,lv->p", voted, np.log(rates)))
        new = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
        if np.abs(new - good).max(initial=0) <= tolerance:
            return new
        good = new


def shape_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word endings by shape, each with how common it is in its text (by powers of two)."""
    data, offsets = tb.text_buffer(column)
    starts, ends, first = tb.spans(data, offsets, tb.WHITE_SPACE)
    shapes = tb.span_hashes(SHAPE[data], np.maximum(starts, ends - 3), ends)
    owner = tb.owners(first)
    pairs, count = np.unique(np.stack([owner.astype(np.uint64), shapes]), axis=1, return_counts=True)
    texts = pairs[0].astype(np.int64)
    level = np.log2(count / np.diff(first)[texts]).astype(np.int64).astype(np.uint64)
    return pairs[1] ^ (level * np.uint64(0x9E3779B97F4A7C15)), texts


def quality_scores(docs: DataFrame, max_rows: int = 12_000) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``kept`` (from a half) of every text.

    The heuristics vote on all documents.  The scorer learns from at most
    ``max_rows`` of them, chosen by a hash of ``doc_id``, which bounds its task.
    NULL and empty texts have no words and count as too short.
    """
    votes = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _votes, "doc_id long, votes int"))
    # At most 3 ** labellers combinations, whatever the number of documents.
    seen = votes.groupBy("votes").count().orderBy("votes").collect()
    code = np.array([r["votes"] for r in seen], np.int64)
    patterns = code[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    good = vote_posteriors(patterns, np.array([r["count"] for r in seen], float))
    belief = docs.sparkSession.createDataFrame(
        list(zip(code.tolist(), good.tolist())), "votes int, label double")
    chosen = (votes.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id")).limit(max_rows)
              .join(F.broadcast(belief), "votes").select("doc_id", "label"))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    weights = train_weights(sample, shape_features, alpha=0.5, l1=1.0)
    return score_texts(docs, weights, shape_features).withColumn("kept", F.col("score") >= 0.5)
