"""Array helpers for text inside Arrow tasks: words, lines and windows of many documents at once.

Texts of a batch lie behind each other in one UTF-8 buffer.  Words are spans of
that buffer and are compared by a 64-bit hash of their bytes, so that counting,
sorting and matching run on arrays instead of one Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are taken in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 20

_SEED = np.random.default_rng(20240229)
_BYTE_CODES = _SEED.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C13


class _Powers:
    """Powers of an odd number modulo 2**64, and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self._steps = (base, pow(base, -1, 1 << 64))
        self._tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self._tables[0]) < n:
            size = len(self._tables[0])
            self._tables = [
                np.concatenate([t, t * np.uint64(pow(step, size, 1 << 64))])
                for t, step in zip(self._tables, self._steps)]
        return self._tables[0][:n], self._tables[1][:n]


_BYTE_POWERS, _WORD_POWERS = _Powers(_BASE), _Powers(0xD1342543DE82EF97)


def char_table(chars: bytes) -> np.ndarray:
    """Lookup table over byte values: true for those in ``chars``."""
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


WHITE_SPACE = char_table(b"\x20\x09\x0a\x0b\x0c\x0d")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Split batches by rows into slices of about ``size`` bytes of text; a longer text is alone."""
    for batch in batches:
        if batch.num_rows:
            sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
            part = np.cumsum(sizes, dtype=np.int64) // size
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                yield batch.slice(start, end - start)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins (one more entry: the end); NULL is empty."""
    texts = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def spans(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray):
    """Start and end of each run of bytes that are no separators, and each text's first run.

    A run ends with its text.  The third array has an entry per text and one
    more, so that text ``i`` owns runs ``first[i]`` to ``first[i + 1]``.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = ~separator[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    opens[borders] = inside[borders]
    closes[borders - 1] = inside[borders - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span, the same wherever the span lies."""
    power, inverse = _BYTE_POWERS.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * power[:-1], out=total[1:])
    return _mixed((total[ends] - total[starts]) * inverse[starts])


def sequence_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run ``starts[i]:ends[i]`` of word hashes, in order."""
    power, inverse = _WORD_POWERS.upto(len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * power[:-1], out=total[1:])
    return _mixed((total[ends] - total[starts]) * inverse[starts] + np.uint64(1))


def owners(first: np.ndarray) -> np.ndarray:
    """The text number of each run, from each text's first run."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` over each text's runs."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]


def gathered(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The pieces ``values[starts[i]:starts[i] + lengths[i]]`` behind each other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]


def repeats(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether its text has it more than once, and whether it came before."""
    keys = keys ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    often, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    often[order[1:]] = same
    often[order[:-1]] |= same
    return often, later
