"""Stretches of a text that repeat one passage over and over, found on words.

A run is a stretch of words that recur at a fixed distance, its period, and that no
neighbouring word extends.  Every run is found, whatever its period:

1. *Grammar.*  The words of a text are compressed in rounds.  One round replaces each
   block of equal symbols by one symbol, the next replaces pairs of neighbours whose
   first symbol is on the left side of a random division of all symbols and whose second
   is on the right.  Both decide by neighbouring symbols alone, so equal passages are
   compressed alike, but for their edges, until no symbol occurs twice.
2. *Candidates.*  A run of at least three periods ``q`` holds two words ``q`` apart at
   some multiple of ``2 q``.  Checking that grid for every period takes ``n log n`` looks.
3. *Extension.*  From a candidate, the grammar tells how far the text behind (and before)
   both places agrees, climbing while whole phrases agree and descending to the first
   difference, in a number of steps that grows with the logarithm of the text's length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import textblocks as tb

#: Grid places that are looked at together, which bounds memory on very long texts.
CHUNK = 1 << 20


class Level(NamedTuple):
    """One round of compression: its symbols, and how they are put together to phrases.

    A place is a border between symbols, numbered by the symbol behind it.
    """

    symbols: np.ndarray  #: With -1 behind the last one, which equals no symbol
    is_border: np.ndarray  #: Whether a phrase ends and begins at a place
    phrase: np.ndarray  #: The phrase that holds a symbol
    first: np.ndarray  #: The place at which a phrase begins
    blocks: bool  #: Whether phrases are blocks of equal symbols


def _named(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Equal values as equal numbers from zero, and how many there are."""
    distinct, names = np.unique(values, return_inverse=True)
    return names, len(distinct)


def compress(symbols: np.ndarray) -> list[Level]:
    """The rounds of compression, from the symbols up to phrases of which no two are equal."""
    levels, sides = [], np.random.default_rng(1)
    names, distinct = _named(symbols)
    blocks = True
    while distinct < len(names):
        border = np.ones(len(names) + 1, bool)
        if blocks:
            border[1:-1] = names[1:] != names[:-1]
        else:
            left = sides.random(distinct) < 0.5
            border[1:-1] = ~(left[names[:-1]] & ~left[names[1:]])
        first = np.flatnonzero(border)
        if len(first) <= len(names):
            levels.append(Level(np.append(names, -1), border, np.cumsum(border) - 1, first, blocks))
            length = np.diff(first)
            second = length if blocks else np.where(length == 2, names[first[1:] - 1] + 1, 0)
            names, distinct = _named(names[first[:-1]] * (int(second.max()) + 1) + second)
        blocks = not blocks
    border = np.ones(len(names) + 1, bool)
    places = np.arange(len(names) + 1)
    return [*levels, Level(np.append(names, -1), border, places, places, False)]


def agreement(levels: list[Level], x: np.ndarray, y: np.ndarray, backward: bool = False) -> np.ndarray:
    """For each pair of places, how many symbols behind them (or before them) are the same."""
    x, y, start = x.copy(), y.copy(), x
    turned_at = np.full(len(x), len(levels) - 1)
    sign, behind = (-1, 1) if backward else (1, 0)

    def match(level: Level, who: np.ndarray) -> np.ndarray:
        """Move pairs over the symbols that agree; returns those that moved."""
        who = who[level.symbols[x[who] - behind] == level.symbols[y[who] - behind]]
        if level.blocks:
            edge = [level.first[level.phrase[at[who] - behind] + 1 - behind] for at in (x, y)]
            step = np.minimum(np.abs(edge[0] - x[who]), np.abs(edge[1] - y[who]))
        else:
            step = 1
        x[who] += sign * step
        y[who] += sign * step
        return who

    climbing = np.arange(len(x))
    for number, level in enumerate(levels[:-1]):
        todo = climbing[~(level.is_border[x[climbing]] & level.is_border[y[climbing]])]
        while len(todo):
            moved = match(level, todo)
            turned_at[np.setdiff1d(todo, moved, assume_unique=True)] = number
            todo = moved[~(level.is_border[x[moved]] & level.is_border[y[moved]])]
        climbing = climbing[turned_at[climbing] > number]
        x[climbing], y[climbing] = level.phrase[x[climbing]], level.phrase[y[climbing]]
    for number in range(len(levels) - 1, -1, -1):
        here = np.flatnonzero(turned_at >= number)
        if number < len(levels) - 1:
            above = here[turned_at[here] > number]
            x[above], y[above] = levels[number].first[x[above]], levels[number].first[y[above]]
        while len(here):
            here = match(levels[number], here)
    return np.abs(x - start)


def _grid(first: np.ndarray, least_words: int, least_periods: int):
    """Places and periods to look at, for texts that begin at ``first``; every run has one of them."""
    n_words = np.diff(first)
    periods = np.where(n_words >= least_words, n_words // least_periods, 0)
    text = np.repeat(np.arange(len(periods)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    step = np.maximum(least_words, least_periods * period) - period
    looks = -((period - n_words[text]) // step)
    ends = np.cumsum(looks)
    begin = 0
    while begin < len(text):
        end = max(begin + 1, int(np.searchsorted(ends, ends[begin] + CHUNK)))
        count = looks[begin:end]
        number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        yield (np.repeat(first[text[begin:end]], count) + number * np.repeat(step[begin:end], count),
               np.repeat(period[begin:end], count))
        begin = end


def find_runs(words: np.ndarray, first: np.ndarray, least_words: int, least_periods: int) -> np.ndarray:
    """Rows of start, end and smallest period of all runs, by start and period.

    ``words`` are numbers; text ``i`` owns ``first[i]`` to ``first[i + 1]``, and texts share no number.
    """
    levels = compress(words)
    symbols = levels[0].symbols
    found = [np.zeros((0, 3), np.int64)]
    for place, period in _grid(first, least_words, least_periods):
        alike = symbols[place] == symbols[place + period]
        place, period = place[alike], period[alike]
        start = place - agreement(levels, place, place + period, backward=True)
        end = place + period + agreement(levels, place, place + period)
        long = end - start >= np.maximum(least_words, least_periods * period)
        found.append(np.unique(np.column_stack([start, end, period])[long], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # Multiples of a run's period give the same stretch again.
    smallest = np.ones(len(runs), bool)
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[smallest]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def _joined(data: np.ndarray, start: np.ndarray, end: np.ndarray, owner: np.ndarray, texts: int) -> pa.Array:
    """The given words of each text with one space between them."""
    spaced = np.append(owner[1:] == owner[:-1], False)[:len(owner)]
    lengths = end - start + spaced
    joined = tb.gathered(np.append(data, np.uint8(32)), start, lengths)
    ends = np.concatenate([[0], np.cumsum(lengths)])
    joined[ends[1:][spaced] - 1] = 32
    offsets = ends[np.searchsorted(owner, np.arange(texts + 1))].astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), texts, [None, pa.py_buffer(offsets), pa.py_buffer(joined)]).cast(
        pa.string())


def _search(least_words: int, least_periods: int):
    def search(batches):
        for batch in tb.text_slices(batches):
            data, offsets = tb.text_buffer(batch["text"])
            start, end, first = tb.spans(data, offsets, tb.WHITE_SPACE)
            owner, places = tb.owners(first), np.arange(len(start))
            letters = pa.Array.from_buffers(pa.large_binary(), len(start), [
                None, pa.py_buffer(np.concatenate([[0], np.cumsum(end - start)]).astype(np.int64)),
                pa.py_buffer(data[~tb.WHITE_SPACE[data]])])
            names = letters.dictionary_encode().indices.to_numpy().astype(np.int64)
            runs = find_runs(owner * (len(start) + 1) + names, first, least_words, least_periods)
            repeated = np.zeros(len(start) + 1, np.int64)
            np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
            np.add.at(repeated, runs[:, 1], -1)
            kept = places[np.cumsum(repeated)[:-1] == 0]
            text = np.searchsorted(first, runs[:, 0], side="right") - 1
            spans = pa.StructArray.from_arrays(
                [pa.array(runs[:, 0] - first[text]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])],
                ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays([
                batch["row"],
                pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(batch) + 1)).astype(np.int32)),
                                         spans),
                _joined(data, start[kept], end[kept], owner[kept], len(batch))], ["row", "runs", "collapsed"])

    return search


def periodic_runs(docs: DataFrame, least_words: int = 24, least_periods: int = 3) -> DataFrame:
    """The columns of ``docs`` with ``runs`` and ``collapsed`` in place of ``text``.

    ``runs`` lists ``start`` (word number from zero), ``length`` and smallest ``period``
    in words of every run of at least ``least_words`` words and ``least_periods`` periods
    (two or more), by start and period.  ``collapsed`` is the text with only the first
    period of each run, its words joined by single spaces.

    A NULL text is empty, without runs.  Rows are searched one by one, repeated ones
    too.  An empty table gives no rows.
    """
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*(F.col(c).alias(f"c{i}") for i, c in enumerate(others))).alias("row"), "text")
    found = rows.mapInArrow(
        _search(least_words, least_periods),
        f"row {rows.schema['row'].dataType.simpleString()}, "
        "runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return found.select(*(F.col(f"row.c{i}").alias(c) for i, c in enumerate(others)), "runs", "collapsed")
