"""Token ids as length-delimited binary records, with an offset index beside them.

A record is: payload length (8 bytes, little endian), masked CRC-32C of those
bytes, payload, masked CRC-32C of the payload; the framing of TFRecord files.  The
payload is the ids in two bytes each, or four where the vocabulary needs it.  The
index is a table with each record's document, file and offset, so that records can
be read in any order by range.
"""

from __future__ import annotations

import os
import uuid
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm import textblocks as tb
from starmart.llm.chunks import ChunkTokens, chunks
from starmart.llm.shared_files import create, open_ranges
from starmart.session import materialize, scratch_path

HEADER, FOOTER = 12, 4
_BLOCK = 256
_tokenizers: dict[str, ChunkTokens] = {}


def _crc_table() -> np.ndarray:
    """CRC-32C of each byte value (reflected polynomial 0x82F63B78)."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ np.where(table & 1, np.uint32(0x82F63B78), np.uint32(0))
    return table


CRC = _crc_table()


def _skip_tables() -> np.ndarray:
    """What ``_BLOCK`` zero bytes make of each value of each of a checksum's four bytes."""
    state = np.arange(256, dtype=np.uint32)[None, :] << np.array([[0], [8], [16], [24]], np.uint32)
    for _ in range(_BLOCK):
        state = (state >> 8) ^ CRC[state & 255]
    return state


SKIP = _skip_tables()


def masked_crc(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Masked CRC-32C of many byte ranges, computed side by side.

    Ranges are cut into blocks that end with the range; zeros in front of the first
    block leave the checksum as it is, once the first four bytes are inverted.
    """
    blocks = np.maximum(-(-lengths // _BLOCK), 1)
    first = np.cumsum(blocks) - blocks
    padded = np.zeros((int(blocks.sum()), _BLOCK), np.uint8)
    flat = padded.reshape(-1)
    begin = (first + blocks) * _BLOCK - lengths
    total = int(lengths.sum())
    step = np.arange(total) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    flat[np.repeat(begin, lengths) + step] = data[np.repeat(starts, lengths) + step]
    for i in range(4):
        flat[begin[lengths > i] + i] ^= 255
    state = np.zeros(len(padded), np.uint32)
    for column in np.ascontiguousarray(padded.T):
        state = (state >> 8) ^ CRC[(state ^ column) & 255]
    crc = state[first]
    for i in range(1, int(blocks.max(initial=0))):
        more = np.flatnonzero(blocks > i)
        old = crc[more]
        crc[more] = state[first[more] + i] ^ (
            SKIP[0][old & 255] ^ SKIP[1][old >> 8 & 255] ^ SKIP[2][old >> 16 & 255] ^ SKIP[3][old >> 24])
    # An initial value reaches four bytes deep; shorter ranges take the rest here.
    crc ^= np.where(lengths < 4, np.uint32(0xFFFFFFFF) >> (8 * np.minimum(lengths, 3)).astype(np.uint32),
                    np.uint32(0)).astype(np.uint32)
    crc = ~crc
    return ((crc >> 15) | (crc << 17)) + np.uint32(0xA282EAD8)


def _tokens_of(path: str) -> ChunkTokens:
    """The tokenizer of a task's Python process, with the chunks it has seen."""
    if path not in _tokenizers:
        # A task has one core, and the library's threads cost more than they save on short chunks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        _tokenizers[path] = ChunkTokens(
            lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)],
            partial(chunks, at_marks=True))
    return _tokenizers[path]


def framed(payload: np.ndarray, sizes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Records of payloads that lie behind each other, and where each record begins."""
    starts = np.cumsum(sizes) - sizes
    head = sizes.astype("<u8").view(np.uint8)
    at = starts + np.arange(len(sizes)) * (HEADER + FOOTER)
    out = np.empty(len(payload) + len(sizes) * (HEADER + FOOTER), np.uint8)
    checks = [masked_crc(head, np.arange(len(sizes)) * 8, np.full(len(sizes), 8)),
              masked_crc(payload, starts, sizes)]
    out[at[:, None] + np.arange(8)] = head.reshape(-1, 8)
    out[at[:, None] + np.arange(8, 12)] = checks[0].astype("<u4").view(np.uint8).reshape(-1, 4)
    out[np.arange(len(payload)) + np.repeat(at + HEADER - starts, sizes)] = payload
    out[(at + HEADER + sizes)[:, None] + np.arange(4)] = checks[1].astype("<u4").view(np.uint8).reshape(-1, 4)
    return out.tobytes(), at


def write_records(docs: DataFrame, tokenizer: str, folder: str, end_id: int, id_bytes: int = 2) -> DataFrame:
    """Encode all texts into record files in ascending ``doc_id`` order; returns the stored index.

    Each partition writes one file under ``folder``.  The index lists only files of
    tasks that ended well, so a lost and repeated task leaves no double records.
    A NULL text is empty: its record holds ``end_id`` alone.
    """
    def write(batches):
        part, path, file, offset = TaskContext.get().partitionId(), f"{folder}/{uuid.uuid4().hex}.records", None, 0
        tokens = _tokens_of(tokenizer)
        for batch in tb.text_slices(batches):
            place, counts = tokens.places([text or "" for text in batch["text"].to_pylist()])
            chunk_ids = tokens.lengths[place]
            first = np.concatenate([[0], np.cumsum(counts)])
            n_tokens = tb.per_text(chunk_ids, first)
            ids = np.full(int(n_tokens.sum()) + len(batch), end_id, f"<u{id_bytes}")
            ends = np.cumsum(n_tokens + 1) - 1
            body = np.ones(len(ids), bool)
            body[ends] = False
            ids[body] = tb.gathered(tokens.ids, tokens.starts[place], chunk_ids)
            data, at = framed(ids.view(np.uint8), (n_tokens + 1) * id_bytes)
            file = file or create(path)
            file.write(data)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([part] * len(at), pa.int32()), pa.array([path] * len(at)),
                 pa.array(at + offset), pa.array((n_tokens + 1) * id_bytes)],
                ["doc_id", "part", "file", "offset", "size"])
            offset += len(data)
        if file:
            file.close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    return materialize(ordered.sortWithinPartitions("doc_id").mapInArrow(
        write, "doc_id long, part int, file string, offset long, size long"))


def read_records(index: DataFrame, id_bytes: int = 2, window: int = 1 << 22) -> DataFrame:
    """Read indexed records by range: ``doc_id``, ``part``, ``offset``, ``n_tokens``, ``ids_crc32``.

    Neighbouring records are read together, about ``window`` bytes at once.  A record
    whose length or checksums do not match is an error.  ``ids_crc32`` is the
    CRC-32 of the ids as 32-bit little-endian integers.
    """
    def read(batches):
        for batch in batches:
            paths, offset, size = batch["file"].to_pylist(), batch["offset"].to_numpy(), batch["size"].to_numpy()
            end = offset + size + HEADER + FOOTER
            apart = np.array([a != b for a, b in zip(paths, paths[1:])], bool) | (offset[1:] != end[:-1])
            group = np.concatenate([[0], np.cumsum(apart)]) * (1 << 40) + np.cumsum(end - offset) // window
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(paths)]
            for a, b in zip(cuts, cuts[1:]):
                with open_ranges(paths[a]) as file:
                    data = np.frombuffer(file.read_at(int(end[b - 1] - offset[a]), int(offset[a])), np.uint8)
                at = offset[a:b] - offset[a]
                stored = data[at[:, None] + np.arange(12)].copy()
                length = stored[:, :8].copy().view("<u8")[:, 0].astype(np.int64)
                if not (np.array_equal(length, size[a:b])
                        and np.array_equal(stored[:, 8:].copy().view("<u4")[:, 0],
                                           masked_crc(data, at, np.full(b - a, 8)))
                        and np.array_equal(data[(at + HEADER + length)[:, None] + np.arange(4)].copy()
                                           .view("<u4")[:, 0], masked_crc(data, at + HEADER, length))):
                    raise ValueError(f"damaged records in {paths[a]} from {offset[a]}")
                crc = [zlib.crc32(data[s:e].view(f"<u{id_bytes}").astype("<u4"))
                       for s, e in zip((at + HEADER).tolist(), (at + HEADER + length).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][a:b], batch["part"][a:b], batch["offset"][a:b],
                     pa.array(length // id_bytes), pa.array(crc, pa.int64())],
                    ["doc_id", "part", "offset", "n_tokens", "ids_crc32"])

    return index.mapInArrow(read, "doc_id long, part int, offset long, n_tokens long, ids_crc32 long")


def token_records(docs: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Write all texts as token records, read them back, and place each in the whole sequence.

    ``start`` counts the ids of all documents before: those of earlier files, then
    those earlier in the same file.
    """
    folder = scratch_path(docs.sparkSession, "token-records")
    read = materialize(read_records(write_records(docs, tokenizer, folder, end_id)))
    files = read.groupBy("part").agg(F.sum("n_tokens").alias("ids"))
    # One row per file, not per document.
    base = files.select("part", F.coalesce(F.sum("ids").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("offset")) - F.col("n_tokens")
    return read.withColumn("inside", inside).join(F.broadcast(base), "part").select(
        "doc_id", (F.col("base") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
