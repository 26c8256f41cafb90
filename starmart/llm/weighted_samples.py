"""Document fingerprints by consistent weighted sampling of a text's words.

A word's weight is how often its text has it.  Each sample picks one word and weight
level so that two texts pick the same with a probability equal to their generalised
Jaccard similarity: the sum of the lesser weights over the sum of the greater.

For sample ``j`` and a word of weight ``w``, hashes of the word and ``j`` give two gamma
variates: ``c``, and ``r = d + e`` with exponential ``d`` and ``e``.  The weight is rounded
down to a grid of logarithmic step ``r`` and offset ``d``, at level
``t = floor((ln(w) + d) / r)``, and the word with the least ``c * exp(-e - r * t)`` wins.
That value depends on the word and its level alone, so it also names the winner.  A
weight of one is always at level zero, where ``r`` and ``d`` don't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of a fingerprint per sample.
DIGITS = 4


def _bound(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    """Runs of characters other than space, tab and line ends; an empty entry may remain."""
    for blank in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.split(text, " ")


def word_weights(text: Column) -> Column:
    """The distinct words of a text as structs of ``word`` (a 64-bit hash) and ``weight`` (its count)."""
    def counted(words):
        def entries(starts):
            return F.transform(starts, lambda start, i: F.struct(
                F.get(words, start).alias("word"),
                (F.coalesce(F.get(starts, i + 1), F.size(words)) - start).alias("weight")))

        first = F.filter(F.sequence(F.lit(0), F.size(words) - 1),
                         lambda i: (i == 0) | (F.get(words, i) != F.get(words, i - 1)))
        return F.when(F.size(words) > 0, _bound(first, entries))

    hashes = F.transform(F.array_remove(_words(text), ""), lambda word: F.xxhash64(word))
    return _bound(F.sort_array(hashes), counted)


def _uniform(bits: Column, start: int, width: int) -> Column:
    """A number between 0 and 1, without either, from ``width`` bits of a hash."""
    part = F.shiftrightunsigned(bits, start).bitwiseAND((1 << width) - 1)
    return (part.cast("double") + 0.5) * 2.0 ** -width


def _sample(word: Column, log_weight: Column, number: int) -> Column:
    """The value by which a word takes part in one sample; the least of a text wins."""
    step, rest = F.xxhash64(word, F.lit(2 * number)), F.xxhash64(word, F.lit(2 * number + 1))
    exp_d, exp_e = _uniform(step, 0, 32), _uniform(step, 32, 32)
    lowest = -F.ln(_uniform(rest, 0, 32) * _uniform(rest, 32, 32)) * exp_e
    d, r = -F.ln(exp_d), -F.ln(exp_d * exp_e)
    return F.when(log_weight == 0, lowest).otherwise(lowest * F.exp(-r * F.floor((log_weight + d) / r)))


def fingerprints(docs: DataFrame, samples: int = 48) -> DataFrame:
    """The columns of ``docs`` with ``fingerprint`` in place of ``text``.

    A fingerprint has four hexadecimal digits for each of ``samples`` samples.  Equal
    texts have equal fingerprints; so have all texts without words, NULL included.
    Rows that agree in every column give one row.  An empty table gives no rows.

    More samples estimate the similarity more closely: its standard error is at most
    ``0.5 / sqrt(samples)``.
    """
    others = [c for c in docs.columns if c != "text"]
    keys = [f"_key{i}" for i in range(len(others))]
    # The text's hash is taken before its words become rows, so once per text.
    weighted = docs.select(
        *(F.col(c).alias(key) for c, key in zip(others, keys)), F.xxhash64("text").alias("_text"),
        word_weights(F.coalesce("text", F.lit(""))).alias("_weights"))
    terms = weighted.select(*keys, "_text", F.explode_outer("_weights").alias("_entry")).select(
        *keys, "_text", F.col("_entry.word").alias("_word"),
        F.ln(F.col("_entry.weight").cast("double")).alias("_log_weight"))
    winners = terms.groupBy(*keys, "_text").agg(*(
        F.min(_sample(F.col("_word"), F.col("_log_weight"), j)).alias(f"_sample{j}") for j in range(samples)))
    # Of a winner's hash, the last digits do: different winners share them once in 65,536 times.
    codes = [F.right(F.concat(F.lit("0" * DIGITS), F.lower(F.hex(F.xxhash64(f"_sample{j}")))), F.lit(DIGITS))
             for j in range(samples)]
    return winners.select(*(F.col(key).alias(c) for c, key in zip(others, keys)),
                          F.concat(*codes).alias("fingerprint"))


def likeness(left: Column, right: Column, samples: int = 48) -> Column:
    """The share of samples on which two fingerprints agree: an estimate of the texts' similarity."""
    agree = [(F.substring(left, DIGITS * j + 1, DIGITS) == F.substring(right, DIGITS * j + 1, DIGITS)).cast("int")
             for j in range(samples)]
    return sum(agree[1:], agree[0]) / F.lit(float(samples))
