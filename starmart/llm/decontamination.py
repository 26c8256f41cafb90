"""Benchmark passages in training text, found with a positional inverted index.

The index is split by documents: a shard holds some documents' words as sorted
terms, each with the positions where it occurs.  A phrase is looked up in every
shard by intersecting the position lists of its words, each shifted by the
word's place in the phrase, from the rarest word on.  With ``slop``, a word may
stand that many places off, which finds passages with words put in or left out.
"""

from __future__ import annotations

from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import textblocks as tb
from starmart.session import materialize

#: Bytes between words, once A-Z are a-z: all of ASCII but digits and a-z.
BETWEEN_WORDS = tb.char_table(bytes(b for b in range(128) if not chr(b).isdigit() and not 97 <= b <= 122))

_INDEX = ("shard long, doc_ids array<long>, first array<int>, terms array<long>, term_first array<int>, "
          "positions array<int>")

_FOUND = ("shard long, row long, doc_id long, n_words long, "
          "passages array<struct<item_id:long,start:int,end:int>>")


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = tb.text_buffer(column)
    data = tb.LOWER[data]
    starts, ends, first = tb.spans(data, offsets, BETWEEN_WORDS)
    return tb.span_hashes(data, starts, ends), first


def _lists(*columns: np.ndarray | pa.Array) -> list[pa.Array]:
    """One row that holds each array as a list."""
    return [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x)) for x in columns]


def build_index(docs: DataFrame) -> DataFrame:
    """The stored index of all words of ``docs`` (``doc_id``, ``text``): one row per numbered shard."""
    def build(batches):
        task = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(tb.text_slices(batches)):
            words, first = _terms(batch["text"])
            positions = np.argsort(words, kind="stable")
            terms, term_first = np.unique(words[positions], return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array([task + number]), *_lists(
                batch["doc_id"], first.astype(np.int32), terms.view(np.int64),
                np.append(term_first, len(words)).astype(np.int32), positions.astype(np.int32))],
                ["shard", "doc_ids", "first", "terms", "term_first", "positions"])

    return materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(build, _INDEX))


def phrase_windows(items: list[tuple[int, str]], width: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By length: the word hashes of all windows of that length, and the item of each."""
    words, first = _terms(pa.array([text for _, text in items], pa.string()))
    windows: dict[int, tuple[list, list]] = {}
    for (item, _), start, end in zip(items, first[:-1].tolist(), first[1:].tolist()):
        length = min(width, end - start)
        if length:
            rows, owner = windows.setdefault(length, ([], []))
            rows += [words[i:i + length] for i in range(start, end - length + 1)]
            owner += [item] * (end - start - length + 1)
    return {n: (np.stack(rows), np.array(owner)) for n, (rows, owner) in windows.items()}


def _near(starts: np.ndarray, other: np.ndarray, slop: int) -> np.ndarray:
    """The ``starts`` that have a value of sorted ``other`` at most ``slop`` away."""
    return starts[np.searchsorted(other, starts - slop) < np.searchsorted(other, starts + slop, "right")]


def phrase_starts(phrase: np.ndarray, terms: np.ndarray, term_first: np.ndarray,
                  positions: np.ndarray, slop: int) -> np.ndarray:
    """Where a phrase, given as places in ``terms``, begins."""
    order = np.argsort(term_first[phrase + 1] - term_first[phrase], kind="stable")
    starts = None
    for place in order.tolist():
        found = positions[term_first[phrase[place]]:term_first[phrase[place] + 1]] - place
        starts = found if starts is None else _near(starts, found, slop)
        if not len(starts):
            break
    return starts


def _searcher(windows, slop):
    def search(batches):
        for batch in batches:
            for shard in range(len(batch)):
                doc_ids = batch["doc_ids"][shard].values
                first, terms, term_first, positions = (
                    batch[name][shard].values.to_numpy() for name in ("first", "terms", "term_first", "positions"))
                terms, hits = terms.view(np.uint64), [[] for _ in doc_ids]
                for length, (phrases, items) in windows.items() if len(terms) else ():
                    at = np.minimum(np.searchsorted(terms, phrases), len(terms) - 1)
                    for row in np.flatnonzero((terms[at] == phrases).all(axis=1)).tolist():
                        starts = phrase_starts(at[row], terms, term_first, positions, slop)
                        starts = starts[starts >= 0]
                        owner = np.searchsorted(first, starts, "right") - 1
                        # A phrase lies within one document.
                        inside = starts + length <= first[np.minimum(owner + 1, len(first) - 1)]
                        for doc, start in zip(owner[inside].tolist(), starts[inside].tolist()):
                            mine, item = hits[doc], int(items[row])
                            start -= int(first[doc])
                            last = mine[-1] if mine else None
                            # Overlapping windows of an item grow into one passage.
                            if last and last["item_id"] == item and last["start"] <= start <= last["end"]:
                                last["end"] = max(last["end"], start + length)
                            else:
                                mine.append({"item_id": item, "start": start, "end": start + length})
                yield pa.RecordBatch.from_arrays([
                    pa.repeat(batch["shard"][shard], len(doc_ids)), pa.array(np.arange(len(doc_ids))), doc_ids, pa.array(np.diff(first).astype(np.int64)), pa.array(
                        hits, pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int32()),
                                                  ("end", pa.int32())])))],
                    ["shard", "row", "doc_id", "n_words", "passages"])
    return search


def find_passages(index: DataFrame, benchmark: DataFrame, width: int = 10, slop: int = 0,
                  block: int = 10_000) -> DataFrame:
    """``doc_id``, ``n_words`` and ``passages`` (item, first word, end) of every indexed document.

    A passage is ``width`` consecutive words of a ``benchmark`` item (``item_id``,
    ``text``), or all of a shorter item.  Each task holds ``block`` items at a time;
    more items are searched in further blocks.  NULL and empty texts have no words,
    and an item without words or without an id matches nothing.  Rows that repeat a
    ``doc_id``, or have none, are searched one by one; an empty table gives no rows.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit(""))).where(
        "item_id is not null").distinct()
    windows = [phrase_windows([tuple(x) for x in part], width) for part in batched(items.toLocalIterator(), block)]
    blocks = [index.mapInArrow(_searcher(part, slop), _FOUND) for part in windows or [{}]]
    found = reduce(DataFrame.union, blocks)
    if len(blocks) > 1:
        # A row's place in the index tells it from others with its doc_id.
        found = found.groupBy("shard", "row", "doc_id", "n_words").agg(
            F.flatten(F.collect_list("passages")).alias("passages"))
    return found.select("doc_id", "n_words", "passages")


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = 10, block: int = 10_000) -> DataFrame:
    """Per document, how many of its words lie in benchmark passages and which items those are from."""
    found = find_passages(build_index(docs), benchmark, width, block=block)
    words = F.array_distinct(F.flatten(F.transform(
        "passages", lambda p: F.sequence(p["start"], p["end"] - 1))))
    items = F.array_sort(F.array_distinct(F.transform("passages", lambda p: p["item_id"].cast("string"))))
    return found.select(
        "doc_id", "n_words", F.size(words).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("passages") > 0).alias("contaminated"))
