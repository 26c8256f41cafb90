"""Spellings of one word: pairs of vocabulary words that differ by one letter, and the common form of each.

The pairs are those that a composition of finite-state machines accepts: the vocabulary
as a minimised acceptor, a transducer that inserts, deletes or replaces exactly one letter,
and the acceptor again.  Spark deals the vocabulary into pieces so that no task needs all
of it.  In a piece all words agree outside a range of places, where the edit lies: those
that share their first half, and those that share their second.  A piece that is still
large is halved again, with two parts for its words, until it is small; no pair is lost,
and each is found in one piece only.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import materialize

#: Basic and accented Latin letters.
LETTERS = "[A-Za-zÀ-ÿ]+"
_PIECE = ["key", "source", "begin", "end", "word", "n"]


class Acceptor:
    """Minimised acceptors of words of equal length; equal states are kept once, over all words added.

    A state is a number.  ``edges`` maps its letters to the next states and ``accepted`` holds
    what may follow it.  State 0 ends a word.
    """

    def __init__(self):
        self.numbers: dict[tuple, int] = {(): 0}
        self.edges: list[dict[str, int]] = [{}]
        self.accepted: list[set[str]] = [{""}]

    def _state(self, edges: list[tuple[str, int]]) -> int:
        key = tuple(edges)
        if key not in self.numbers:
            self.numbers[key] = len(self.edges)
            self.edges.append(dict(edges))
            self.accepted.append({letter + rest for letter, after in edges for rest in self.accepted[after]})
        return self.numbers[key]

    def add(self, words: list[str]) -> int | None:
        """The start state for sorted, distinct words of one length; None without words."""
        if not words:
            return None
        length = len(words[0])
        unfinished: list[list[tuple[str, int]]] = [[] for _ in range(length + 1)]

        def finish(word: str, shared: int) -> None:
            """Number the states of a word behind the part that it shares with the next one."""
            for depth in range(length, shared, -1):
                unfinished[depth - 1].append((word[depth - 1], self._state(unfinished[depth])))
                unfinished[depth] = []

        for word, following in zip(words, words[1:]):
            finish(word, next(i for i in range(length) if word[i] != following[i]))
        finish(words[-1], 0)
        return self._state(unfinished[0])


def one_edit_pairs(short: list[str], long: list[str], at_end: bool) -> Iterator[tuple[str, str]]:
    """Pairs among ``short``, and of ``short`` with ``long``, that differ by one letter.

    ``long`` words have one letter more.  A letter put behind the last one counts if ``at_end``.
    """
    machine = Acceptor()
    start, other = machine.add(sorted(short)), machine.add(sorted(long))
    if start is None:
        return
    edges, accepted = machine.edges, machine.accepted
    replaced: dict[int, list[tuple[str, str]]] = {}
    todo = [("", start, other)]
    while todo:
        before, state, beside = todo.pop()
        if state not in replaced:
            after = list(edges[state].items())
            replaced[state] = [
                (a + rest, b + rest) for i, (a, x) in enumerate(after) for b, y in after[:i]
                for rest in (accepted[x] if x == y else accepted[x] & accepted[y])]
        for a, b in replaced[state]:
            yield before + a, before + b
        if beside is not None:
            for letter, after in edges[beside].items():
                for rest in accepted[state] & accepted[after]:
                    # Of equal letters in a row, the last one counts as the inserted one.
                    if not rest.startswith(letter) and (rest or at_end):
                        yield before + rest, before + letter + rest
        for letter, after in edges[state].items():
            following = None if beside is None else edges[beside].get(letter)
            if following is not None or len(accepted[after]) > 1:
                todo.append((before + letter, after, following))


def _near_words(members: Iterator[tuple]) -> Iterator[tuple[str, int, int, str]]:
    """For the words of one piece: how many near words each has in it, and the most frequent one."""
    parts: dict[tuple, tuple[dict, dict]] = {}
    for source, begin, end, word, n in members:
        more = len(word) - source
        # Pieces are told apart by a hash; words that only share that are separated here.
        part = parts.setdefault((source, begin, end, word[:begin], word[end + more:]), ({}, {}))
        part[more][word[begin:end + more]] = word, n
    for (source, _, end, _, _), (short, long) in parts.items():
        if not short or len(short) + len(long) < 2:
            continue
        near: dict[str, list] = {}
        for a, b in one_edit_pairs(list(short), list(long), end == source):
            one = short[a]
            two = short[b] if len(a) == len(b) else long[b]
            for (word, _), (other, n) in ((one, two), (two, one)):
                best = near.get(word)
                if best is None:
                    near[word] = [1, n, other]
                else:
                    best[0] += 1
                    if n > best[1] or n == best[1] and other < best[2]:
                        best[1:] = n, other
        for word, (count, n, other) in near.items():
            yield word, count, n, other


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search the pieces of a partition sorted by ``key``."""
    def found(rows: pa.Table) -> pa.RecordBatch | None:
        keys = rows["key"].to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
        several = np.diff(cuts) > 1
        rows = rows.filter(pa.array(np.repeat(several, np.diff(cuts))))
        columns = [rows[c].to_pylist() for c in _PIECE[1:]]
        members, near = zip(*columns), []
        for size in np.diff(cuts)[several].tolist():
            near += _near_words(next(members) for _ in range(size))
        if near:
            return pa.RecordBatch.from_arrays(
                [pa.array(c) for c in zip(*near)], ["word", "n_near", "near_n", "near_word"])

    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if rest is None else pa.concat_tables([rest, rows])
        keys = rows["key"].to_numpy()
        # The last piece may go on in the next batch.
        last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        rest = rows.slice(last)
        if last and (near := found(rows.slice(0, last))):
            yield near
    if rest is not None and len(rest) and (near := found(rest)):
        yield near


def _piece(source: Column, begin: Column, end: Column) -> Column:
    """The piece of a word for edits of a ``source``-letter word between two places."""
    word = F.col("word")
    left = F.substring(word, F.lit(1), begin)
    right = F.substring(word, end + F.length(word) - source + 1, source)
    return F.struct(F.xxhash64(source, begin, end, left, right).alias("key"), source.alias("source"),
                    begin.alias("begin"), end.alias("end"))


def _halves(source: Column, begin: Column, end: Column) -> Column:
    middle = F.floor((begin + end) / 2).cast("int")
    return F.array(_piece(source, begin, middle), _piece(source, middle, end))


def _pieces(words: DataFrame, least_letters: int, large: int) -> DataFrame:
    """The vocabulary in pieces of bounded size; a word is in each piece where it may have a near word."""
    length = F.length("word")
    none = F.lit(0)
    pieces = words.select("word", "n", F.explode(F.concat(
        _halves(length, none, length),
        F.when(length > least_letters, _halves(length - 1, none, length - 1)).otherwise(F.array()))).alias("p")
    ).select("p.*", "word", "n")
    while True:
        places = F.col("end") - F.col("begin")
        # An acceptor's memory grows with the words and, for long ones, the square of their letters.
        crowded = materialize(pieces.groupBy("key").agg(
            F.count("*").alias("words"), F.max(places).cast("long").alias("places"))
            .where((F.col("words") > 1) & (F.col("places") > 1))
            .where(F.col("words") * F.greatest(F.col("places") * F.col("places"), F.lit(1024)) > 1024 * large)
            .select("key", F.lit(True).alias("crowded")))
        if crowded.isEmpty():
            return pieces
        whole = F.array(F.struct("key", "source", "begin", "end"))
        pieces = materialize(pieces.join(crowded, "key", "left").select("word", "n", F.explode(
            F.when(F.col("crowded"), _halves(F.col("source"), F.col("begin"), F.col("end"))).otherwise(whole)
        ).alias("p")).select("p.*", "word", "n"))


def _roots(forms: DataFrame, ratio: int) -> DataFrame:
    """``word`` and ``root``: the end of each chain of forms."""
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    most = forms.agg(F.max("form_n")).first()[0]
    # Each form is ``ratio`` times as frequent as the one before, and each round doubles the steps taken.
    for _ in range(math.ceil(math.log2(math.log(most, ratio) + 1)) if most else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("end"))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("end", "root").alias("root")))
    return roots


def vocabulary(docs: DataFrame, letters: str = LETTERS, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """``word`` and ``n``: how often all texts have it.  Only A-Z become lower case."""
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(letters), F.lit(0))).alias("word")).where(
        F.length("word") >= least_letters)
    return words.groupBy(F.translate("word", string.ascii_uppercase, string.ascii_lowercase).alias("word")).agg(
        F.count("*").alias("n")).where(F.col("n") >= least_count)


def spelling_variants(docs: DataFrame, letters: str = LETTERS, least_letters: int = 7, least_count: int = 2,
                      ratio: int = 10, large: int = 10_000) -> DataFrame:
    """One row per word of the texts with at least ``least_letters`` letters and ``least_count`` occurrences.

    ``n`` counts the word and ``n_near`` the words one letter away from it.  ``form`` is the most
    frequent of those (of equally frequent ones the first in code-point order) if its count ``form_n``
    is at least ``ratio`` (two or more) times ``n``, else NULL.  ``root`` follows forms to the last one;
    a word without a form is its own root.  ``large`` bounds the words in a piece, which changes the work and
    never the result.

    NULL texts have no words, repeated rows count each time, and an empty table gives no rows.
    """
    words = materialize(vocabulary(docs, letters, least_letters, least_count))
    near = _pieces(words, least_letters, large).repartition("key").sortWithinPartitions("key").select(*_PIECE).mapInArrow(
        _search, "word string, n_near long, near_n long, near_word string")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near_word").alias("word")))
    found = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    common = -F.col("best.order") >= ratio * F.col("n")
    judged = materialize(words.join(found, "word", "left").select(
        "word", F.when(common, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.order")).alias("form_n")))
    return judged.join(_roots(judged.where("form is not null"), ratio), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
