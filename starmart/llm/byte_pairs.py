"""Byte-level BPE: words are merged by Spark higher-order functions, ids decode to binary pieces.

The merge ranks are a constant map in the query.  Words that are frequent in the
corpus are merged once for all documents, and the resulting table, of bounded
size, goes to every task; each task's remaining distinct words are merged by the
same expression where they occur.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm import textblocks as tb
from starmart.llm.chunks import chunks
from starmart.session import materialize

#: How the vocabularies split text into words before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Stands before and behind a word's pieces; no token holds it.
_EDGE = "."
#: The ranks are a literal array of small maps; a token's checksum says which map has it.
_MAPS = 8192
#: Longer words are merged where they occur.
_LONGEST = 40
#: Slices of text stored in a file; each takes about a megabyte, and a task reads a file at once.
FILE_SLICES = 16
#: Characters of texts without a cut that a task counts before it hands on their words.
_UNCUT = 1 << 23


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def rank_literal(ranks: dict[bytes, int]) -> Column:
    """The ranks by hexadecimal token, as a constant that is computed once per query."""
    maps: list[dict[str, int]] = [{} for _ in range(_MAPS)]
    for token, rank in ranks.items():
        key = token.hex().upper()
        maps[zlib.crc32(key.encode()) % _MAPS][key] = rank
    return F.from_json(F.lit(json.dumps(maps)), "array<map<string,int>>")


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def merged(words: Column, ranks: Column) -> Column:
    """The token ids of each word of an array: array of arrays.

    A word starts as its single bytes, with the rank of each pair of neighbours.
    Each step of the fold joins the leftmost pair of the lowest rank and looks up
    the two pairs that this makes, until no pair has a rank.
    """
    def with_ranks(table: Column) -> Column:
        def rank(token: Column) -> Column:
            return F.try_element_at(F.get(table, (F.crc32(token) % _MAPS).cast("int")), token)

        def step(state: Column, _: Column) -> Column:
            pieces, pairs = state["pieces"], state["pairs"]

            def join(i: Column) -> Column:
                token = F.concat(F.get(pieces, i - 1), F.get(pieces, i))
                return _let(token, lambda new: F.struct(
                    F.concat(F.slice(pieces, F.lit(1), i - 1), F.array(new),
                             F.slice(pieces, i + 2, F.size(pieces))).alias("pieces"),
                    F.concat(F.slice(pairs, F.lit(1), i - 2),
                             F.array(rank(F.concat(F.get(pieces, i - 2), new)),
                                     rank(F.concat(new, F.get(pieces, i + 1)))),
                             F.slice(pairs, i + 2, F.size(pairs))).alias("pairs")))

            return _let(F.array_min(pairs), lambda best: F.when(best.isNull(), state).otherwise(
                _let(F.array_position(pairs, best).cast("int"), join)))

        def fold(code: Column) -> Column:
            size = (F.length(code) / 2).cast("int")
            pairs = F.transform(F.sequence(F.lit(-1), F.length(code) - 1, F.lit(2)), lambda i: F.when(
                (i > 0) & (i < F.length(code) - 1), rank(F.substring(code, i, F.lit(4)))))
            pieces = F.concat(F.array(F.lit(_EDGE)), F.transform(
                F.sequence(F.lit(1), F.length(code) - 1, F.lit(2)),
                lambda i: F.substring(code, i, F.lit(2))), F.array(F.lit(_EDGE)))
            done = F.aggregate(F.sequence(F.lit(1), size), F.struct(
                pieces.alias("pieces"), pairs.alias("pairs")), step)["pieces"]
            return _let(done, lambda p: F.transform(F.slice(p, F.lit(2), F.size(p) - 2), rank))

        return F.transform(words, lambda word: _let(F.hex(F.encode(word, "UTF-8")), lambda code: _let(
            rank(code), lambda whole: F.when(whole.isNotNull(), F.array(whole)).otherwise(fold(code)))))

    return _let(ranks, with_ranks)


def _count_words(batches):
    """Words and their counts, summed over as much of a partition as fits."""
    counts: Counter = Counter()
    uncut = 0
    split = regex.compile(SPLIT).findall

    def rows():
        words: Counter = Counter()
        for chunk, n in counts.items():
            for word in split(chunk):
                if len(word) <= _LONGEST:
                    words[word] += n
        counts.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

    for batch in tb.text_slices(batches):
        for text in batch["text"].to_pylist():
            if text:
                parts = chunks(text, at_marks=True)
                counts.update(parts)
                uncut += len(text) if len(parts) == 1 else 0
        if len(counts) > 150_000 or uncut > _UNCUT:
            yield rows()
            uncut = 0
    yield rows()


def _csr(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.values.to_numpy(), offsets[:-1], np.diff(offsets)


def _one(values: pa.Array) -> pa.ListArray:
    """A single row that holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def encode(docs: DataFrame, ranks: dict[bytes, int], frequent: int = 150_000) -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text; a NULL or empty text has no ids.

    ``frequent`` bounds the table of words that are merged ahead; any other value
    gives the same ids.
    """
    table = rank_literal(ranks)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    common = (texts.mapInArrow(_count_words, "word string, n long").groupBy("word")
              .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(frequent))
    merged_ahead = materialize(
        common.groupBy((F.crc32("word") % 256).alias("part")).agg(F.collect_list("word").alias("words"))
        .select("words", merged(F.col("words"), table).alias("ids"))).toArrow()
    known, lists = (merged_ahead[c].combine_chunks() for c in ("words", "ids"))
    names, lists = (x.combine_chunks() if isinstance(x, pa.ChunkedArray) else x
                    for x in (known.flatten(), lists.flatten()))
    total = len(names)

    def split(batches):
        place = dict(zip(names.to_pylist(), range(total)))
        find = regex.compile(SPLIT).findall
        for batch in tb.text_slices(batches):
            parts = [chunks(text, at_marks=True) if text else [] for text in batch["text"].to_pylist()]
            seen = list(set().union(*parts))
            words = [find(chunk) for chunk in seen]
            rare = list({w for found in words for w in found if w not in place})
            own = dict(zip(rare, range(total, total + len(rare))))
            flat = np.fromiter((
                place[w] if w in place else own[w] for found in words for w in found), np.int32)
            size = np.fromiter(map(len, words), np.int64, len(words))
            number = dict(zip(seen, range(len(seen))))
            at = np.fromiter(map(number.__getitem__, chain.from_iterable(parts)), np.int64)
            first = np.concatenate([[0], np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))])
            yield pa.RecordBatch.from_arrays([
                _one(batch["doc_id"]), _one(pa.array(tb.per_text(size[at], first).astype(np.int32))),
                _one(pa.array(tb.gathered(flat, (np.cumsum(size) - size)[at], size[at]))),
                _one(pa.array(rare, pa.string()))], ["doc_ids", "counts", "places", "rare"])

    def join(batches):
        ids, starts, lengths = _csr(lists)
        for batch in batches:
            for row in range(len(batch)):
                more, more_starts, more_lengths = _csr(pa.array(batch["rare"][row].values))
                places = batch["places"][row].values.to_numpy()
                begin = np.concatenate([starts, more_starts + len(ids)])[places]
                size = np.concatenate([lengths, more_lengths])[places]
                first = np.concatenate([[0], np.cumsum(batch["counts"][row].values.to_numpy())])
                out = np.concatenate([[0], np.cumsum(tb.per_text(size, first))])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_ids"][row].values, pa.ListArray.from_arrays(
                        pa.array(out, pa.int32()), pa.array(tb.gathered(np.concatenate([ids, more]), begin, size)))],
                    ["doc_id", "ids"])

    blocks = texts.mapInArrow(
        split, "doc_ids array<long>, counts array<int>, places array<int>, rare array<string>")
    # Stored in between, a task needs one Python worker at a time instead of two.
    return materialize(blocks.withColumn("rare", merged(F.col("rare"), table)), FILE_SLICES).mapInArrow(
        join, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with ``decoded``: the binary pieces of all ids in a row."""
    pieces = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token
    data, sizes = np.frombuffer(b"".join(pieces), np.uint8), np.array([len(p) for p in pieces])
    starts = np.cumsum(sizes) - sizes

    def concatenate(batches):
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, len(batch), 256)):
                ids = part["ids"].flatten().to_numpy()
                first = part["ids"].offsets.to_numpy().astype(np.int64)
                text = tb.gathered(data, starts[ids], sizes[ids])
                ends = np.concatenate([[0], np.cumsum(tb.per_text(sizes[ids], first - first[0]))])
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], pa.Array.from_buffers(
                    pa.binary(), len(part), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(text)])],
                    ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(
        concatenate, "doc_id long, ids array<int>, decoded binary")


def encoding_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode all texts: ``n_tokens``, a digest of the ids and one of the decoded bytes."""
    ranks = read_ranks(ranks_path)
    return decode(encode(docs, ranks), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
