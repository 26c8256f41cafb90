"""Near-duplicate groups by SimHash fingerprints, linked with BK-trees.

Every text gets a 64-bit fingerprint: each bit is the majority vote of the
hashes of its word shingles.  Texts whose fingerprints differ in few bits are
linked, and linked texts form one group.

Fingerprints are compared in shards.  With ``radius`` bits allowed to differ,
two linked fingerprints agree entirely on at least one of ``radius + 1`` bands
of bits, so each fingerprint joins one shard per band.  A large shard is split in
the same way by the bits that still vary in it, until all shards are small, so a
big group of slightly edited copies is spread over many tasks.  A shard's BK-tree
keeps children by their Hamming distance to the parent; a search follows only
edges within the radius.  Equal fingerprints are merged first.
"""

from __future__ import annotations

from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm import textblocks as tb
from starmart.operators.components import connected_components
from starmart.session import materialize

BITS = 64


def shingle_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray,
                   width: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of each run of ``width`` words joined by spaces, and each text's first run."""
    joined = tb.gathered(np.append(data, np.uint8(32)), starts, ends - starts + 1)
    begin = np.concatenate([[0], np.cumsum(ends - starts + 1)])
    joined[begin[1:] - 1] = 32
    count = np.diff(first)
    runs = np.where(count > 0, np.maximum(count - width + 1, 1), 0)
    run_first = np.concatenate([[0], np.cumsum(runs)])
    left = np.arange(run_first[-1]) + np.repeat(first[:-1] - run_first[:-1], runs)
    right = np.minimum(left + width, np.repeat(first[1:], runs))
    text, digest = joined.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(text[a:b], seed) for a, b in
                          zip(begin[left].tolist(), (begin[right] - 1).tolist())),
                         np.uint64, len(left))
    return hashes, run_first


def majority_bits(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One fingerprint per text: the bits set in over half of its hashes; zero without any."""
    out = np.zeros(len(first) - 1, np.uint64)
    some = np.flatnonzero(np.diff(first))
    if len(some):
        count = np.diff(first)[some]
        for bit in range(BITS):
            ones = np.add.reduceat((hashes >> np.uint64(bit)).astype(np.int64) & 1, first[some])
            out[some] |= (2 * ones > count).astype(np.uint64) << np.uint64(bit)
    return out


def fingerprints(docs: DataFrame, shingle_words: int = 4, seed: int = 42) -> DataFrame:
    """``doc_id`` and 64-bit ``fingerprint`` of every whole text; A-Z count as a-z."""
    def compute(batches):
        for batch in tb.text_slices(batches):
            data, offsets = tb.text_buffer(batch["text"])
            data = tb.LOWER[data]
            hashes, first = shingle_hashes(
                data, *tb.spans(data, offsets, tb.WHITE_SPACE), shingle_words, seed)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(majority_bits(hashes, first).view(np.int64))],
                ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        compute, "doc_id long, fingerprint long")


class BKTree:
    """Integers by Hamming distance: a node's children are keyed by their distance to it."""

    def __init__(self):
        self.root = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while True:
            distance = (node[0] ^ value).bit_count()
            if distance not in node[1]:
                node[1][distance] = (value, {})
                return
            node = node[1][distance]

    def within(self, value: int, radius: int) -> list[int]:
        """All values at most ``radius`` bits away."""
        found, todo = [], [self.root] if self.root else []
        while todo:
            here, children = todo.pop()
            distance = (here ^ value).bit_count()
            if distance <= radius:
                found.append(here)
            for edge, child in children.items():
                if -radius <= edge - distance <= radius:
                    todo.append(child)
        return found


def shard_links(members: list[tuple[int, int]], radius: int) -> list[tuple[int, int]]:
    """Links that connect whatever is within ``radius`` among (fingerprint, id) members.

    Of the links inside a set that is already connected none is returned, so there
    are fewer links than members.
    """
    tree, parent, ids, links = BKTree(), {}, dict(members), []

    def top(x):
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for value in ids:
        parent[value] = value
        for near in tree.within(value, radius):
            a, b = top(value), top(near)
            if a != b:
                parent[a] = b
                links.append((ids[value], ids[near]))
        tree.add(value)
    return links


def _band_masks(varying: Column, count: int) -> Column:
    """The set bits of ``varying``, dealt out over ``count`` masks."""
    bits = F.filter(F.sequence(F.lit(0), F.lit(BITS - 1)),
                    lambda bit: F.call_function("shiftrightunsigned", varying, bit).bitwiseAND(1) == 1)
    return F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda band: F.aggregate(
        F.filter(bits, lambda _, place: place % count == band), F.lit(0).cast("long"),
        lambda mask, bit: mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))))


def _split(points: DataFrame) -> DataFrame:
    """Each point once for each of its ``masks``, in a part with those that agree on the mask's bits."""
    return points.select("fingerprint", "id", F.explode(F.transform(
        "masks", lambda mask, band: F.xxhash64("part", band, F.col("fingerprint").bitwiseAND(mask)))).alias("part"))


def _shards(points: DataFrame, radius: int, large: int) -> DataFrame:
    """``part``, ``fingerprint``, ``id``: points within ``radius`` of each other share a part."""
    bands = np.array([sum(1 << bit for bit in range(band, BITS, radius + 1)) for band in range(radius + 1)], np.uint64)
    parts = materialize(_split(points.select(
        "fingerprint", "id", F.lit(0).alias("part"),
        F.array(*(F.lit(mask).cast("long") for mask in bands.view(np.int64).tolist())).alias("masks"))))
    small = []
    while True:
        varying = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        crowded = materialize(
            parts.groupBy("part").agg(F.count("*").alias("n"), varying.alias("varying"))
            # With fewer varying bits all points of a part are linked.
            .where((F.col("n") > large) & (F.bit_count("varying") > radius))
            .select("part", _band_masks(F.col("varying"), radius + 1).alias("masks")))
        if crowded.isEmpty():
            return reduce(DataFrame.unionByName, small, parts)
        small.append(parts.join(crowded, "part", "left_anti"))
        parts = materialize(_split(parts.join(crowded, "part")))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, radius: int = 4, seed: int = 42,
                          large: int = 1000) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``radius`` differing bits.  Texts without words, NULL included, have the
    fingerprint zero and are linked like any other.  Shards of more than ``large``
    fingerprints are split; this changes the work, never the links.  Rows that repeat
    a ``doc_id`` are returned one by one; an empty table gives no rows.
    """
    prints = materialize(fingerprints(docs, shingle_words, seed))
    points = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))

    def link(batches):
        for key, members in groupby(_members(batches), key=lambda row: row[0]):
            found = shard_links([m[1:] for m in members], radius)
            if found:
                a, b = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())],
                                                 ["a", "b"])

    shards = _shards(points, radius, large).repartition("part").sortWithinPartitions("part", "fingerprint")
    groups = connected_components(shards.mapInArrow(link, "a long, b long"))
    group_of = points.join(groups, points.id == groups.node, "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(group_of, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def _members(batches):
    """Rows of a sorted partition as (part, fingerprint, id)."""
    for batch in batches:
        prints = batch["fingerprint"].to_numpy().view(np.uint64).tolist()
        yield from zip(batch["part"].to_pylist(), prints, batch["id"].to_pylist())
