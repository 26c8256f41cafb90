"""Quality rules for web text: text statistics per document, and lines repeated across a host.

A page template puts the same lines on many pages of a host.  Such lines are
found by counting, per host and normalised line, the distinct documents that
carry it.  They are taken out of the texts, and documents with little left are
rejected.

Copies of one document also share all their lines, though none of them is
template text, so near copies count as one document.  They are told by bands: a band
joins the smallest hashes of a text's five-word windows under some hash functions.  Some of
these functions take all windows alike, the others all lines, so texts share bands if most of
their words and most of their lines agree, which a long menu or many short ones alone don't bring
about.  A document goes by the band that most texts share with it, or by its own text if none does.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import textblocks as tb
from starmart.session import materialize

SYMBOLS = tb.char_table(b"#*$%&|<>")
NEW_LINE = tb.char_table(b"\n")
#: A continuation byte of UTF-8 starts no character.
CONTINUATION = tb.char_table(bytes(range(0x80, 0xC0)))

#: Words in a window, bands per text, and a band's hash functions that take windows and lines alike.
WINDOW, BANDS, BY_WINDOW, BY_LINE = 5, 16, 3, 7
_FACTORS = np.random.default_rng(7).integers(
    1, 2**63, (BANDS, BY_WINDOW + BY_LINE), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Bytes of text looked at together; the arrays made for them take some fifty times as much.
SLICE_BYTES = 1 << 18

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


class _Lines:
    """The lines with a word of a batch's texts; lines of one host with equal words have equal ``keys``."""

    def __init__(self, batch: pa.RecordBatch):
        self.data, self.offsets = data, offsets = tb.text_buffer(batch["text"])
        self.word_start, self.word_end, self.first_word = tb.spans(data, offsets, tb.WHITE_SPACE)
        self.words = tb.span_hashes(data, self.word_start, self.word_end)
        start, end, _ = tb.spans(data, offsets, NEW_LINE)
        from_word, to_word = np.searchsorted(self.word_start, start), np.searchsorted(self.word_start, end)
        worded = to_word > from_word
        self.start, self.end, self.from_word, self.to_word = (x[worded] for x in (start, end, from_word, to_word))
        self.first = np.searchsorted(self.start, offsets)
        self.owner = tb.owners(self.first)
        names, borders = tb.text_buffer(batch["host"])
        self.host = tb.span_hashes(names, borders[:-1], borders[1:])
        self.keys = tb.sequence_hashes(self.words, self.from_word, self.to_word) ^ self.host[self.owner]

    def among(self, keys: pa.ListArray) -> np.ndarray:
        """Whether each line's key is in the list of its text."""
        mark = np.uint64(0x9E3779B97F4A7C15)
        listed = pc.list_flatten(keys).to_numpy().view(np.uint64) ^ (
            pc.list_parent_indices(keys).to_numpy().astype(np.uint64) * mark)
        return np.isin(self.keys ^ (self.owner.astype(np.uint64) * mark), listed)


def _lists(values: np.ndarray, owner: np.ndarray, texts: int) -> pa.ListArray:
    """The values of each text as a list; ``owner`` ascends."""
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(owner, np.arange(texts + 1)).astype(np.int32)), pa.array(values.view(np.int64)))


def _bands(lines: _Lines) -> np.ndarray:
    """``BANDS`` numbers for each text that has words."""
    length = lines.to_word - lines.from_word
    count = np.maximum(length - WINDOW + 1, 1)
    begin = tb.gathered(np.arange(len(lines.words)), lines.from_word, count)
    hashes = tb.sequence_hashes(lines.words, begin, np.minimum(begin + WINDOW, np.repeat(lines.to_word, count)))
    in_line = np.repeat(count, count).astype(np.uint64)
    starts = np.concatenate([[0], np.cumsum(count)])[np.unique(lines.first[:-1][np.diff(lines.first) > 0])]
    bands = np.zeros((len(starts), BANDS), np.uint64)
    for band, factors in enumerate(_FACTORS):
        for number, factor in enumerate(factors):
            # The upper half of the product depends on all bits of the hash.
            values = (hashes * factor) >> np.uint64(32)
            least = np.minimum.reduceat(values if number < BY_WINDOW else values * in_line, starts)
            bands[:, band] = (bands[:, band] ^ least) * factor
            bands[:, band] ^= bands[:, band] >> np.uint64(31)
    return bands


def _signatures(batches):
    """The distinct lines of each text, and its bands."""
    for batch in tb.text_slices(batches, size=SLICE_BYTES):
        lines = _Lines(batch)
        new = ~tb.repeats(lines.keys, lines.owner)[1]
        worded = np.flatnonzero(np.diff(lines.first_word))
        bands = _bands(lines) if len(worded) else np.zeros((0, BANDS), np.uint64)
        yield pa.RecordBatch.from_arrays([
            batch["text_key"], _lists(lines.keys[new], lines.owner[new], len(batch)),
            _lists(bands.reshape(-1), np.repeat(worded, BANDS), len(batch))], ["text_key", "lines", "bands"])


def _judge(min_words: int, max_repeat_percent: int):
    """Measure and judge texts, and take the template lines out of those that are kept."""
    def judge(batches):
        for batch in tb.text_slices(batches, size=SLICE_BYTES):
            lines = _Lines(batch)
            data, offsets, words, first = lines.data, lines.offsets, lines.words, lines.first_word
            characters = np.concatenate([[0], np.cumsum(~CONTINUATION[data], dtype=np.int64)])
            symbols = np.concatenate([[0], np.cumsum(SYMBOLS[data], dtype=np.int64)])

            # Words inside a three-word window that its text has more than once.
            owner = tb.owners(first)
            window = np.flatnonzero(owner[2:] == owner[:-2]) if len(owner) > 2 else np.zeros(0, np.int64)
            often, _ = tb.repeats(tb.sequence_hashes(words, window, window + 3), owner[window])
            repeated = np.zeros(len(words), bool)
            for step in range(3):
                repeated[window[often] + step] = True
            _, duplicate = tb.repeats(tb.span_hashes(data, lines.start, lines.end), lines.owner)

            n_words, n_repeated = np.diff(first), tb.per_text(repeated, first)
            failed = (n_words < min_words) | (100 * n_repeated > max_repeat_percent * n_words)
            gone = lines.among(batch["template"])
            n_gone = tb.per_text((lines.to_word - lines.from_word) * gone, lines.first)
            kept = ~failed & ~((n_words - n_gone < min_words) & (2 * n_gone > n_words))

            # A line goes with the line feed behind it; rejected texts go whole.
            border = np.zeros(len(data) + 1, np.int8)
            border[lines.start[gone]] += 1
            border[np.minimum(lines.end + 1, offsets[1:][lines.owner])[gone]] -= 1
            stays = (np.cumsum(border[:-1], dtype=np.int8) == 0) & np.repeat(kept, np.diff(offsets))
            place = np.concatenate([[0], np.cumsum(stays)])[offsets].astype(np.int32)
            texts = pa.Array.from_buffers(pa.string(), len(batch), [
                pa.py_buffer(np.packbits(kept, bitorder="little")), pa.py_buffer(place), pa.py_buffer(data[stays])])
            yield pa.RecordBatch.from_arrays([
                batch["row"], pa.array(n_words),
                pa.array(tb.per_text(characters[lines.word_end] - characters[lines.word_start], first)),
                pa.array(symbols[offsets[1:]] - symbols[offsets[:-1]]),
                pa.array(tb.per_text(duplicate, lines.first)), pa.array(n_repeated),
                pa.array(failed), pa.array(kept), texts], ["row", *_COUNTS, "base_failed", "kept", "text"])

    return judge


def _template_lines(texts: DataFrame, max_documents: int) -> DataFrame:
    """``text_key`` and ``template``: the lines of a text that over ``max_documents`` documents of its host hold."""
    signed = materialize(texts.mapInArrow(_signatures, "text_key long, lines array<long>, bands array<long>"))
    lines = signed.select("text_key", F.explode("lines").alias("line"))
    # Only lines in as many texts can be in as many documents.
    frequent = lines.groupBy("line").agg(F.count("*").alias("texts")).where(F.col("texts") > max_documents)
    held = materialize(lines.join(frequent, "line").select("text_key", "line").distinct())
    bands = materialize(signed.join(held.select("text_key").distinct(), "text_key", "left_semi").select(
        "text_key", F.explode("bands").alias("band")).distinct())
    shared = bands.groupBy("band").agg(F.count("*").alias("texts")).where(F.col("texts") > 1)
    largest = F.max(F.struct("texts", "band")).alias("largest")
    copies = bands.join(shared, "band").groupBy("text_key").agg(largest).select(
        "text_key", F.col("largest.band").alias("copy"))
    template = held.join(copies, "text_key", "left").groupBy("line").agg(
        F.count_distinct(F.coalesce("copy", "text_key")).alias("documents")).where(F.col("documents") > max_documents)
    # A text's lines bound its list.
    return materialize(held.join(template, "line").groupBy("text_key").agg(F.collect_list("line").alias("template")))


def _judged(docs: DataFrame, host: str, min_words: int, max_repeat_percent: int,
            max_documents: int) -> DataFrame:
    """The verdict of each row, with its other columns in ``row``."""
    texts = docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("row"),
                        F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), "text"
                        ).withColumn("text_key", F.xxhash64("host", "text"))
    template = _template_lines(texts.select("text_key", "host", "text"), max_documents)
    counts = "".join(f", {name} long" for name in _COUNTS)
    # The lists grow with the corpus, so the join is planned for its full size at once, without a sort of the texts.
    return texts.join(template.hint("shuffle_hash"), "text_key", "left").select("row", "host", "text", "template").mapInArrow(
        _judge(min_words, max_repeat_percent),
        f"row {texts.schema['row'].dataType.simpleString()}{counts}, base_failed boolean, kept boolean, text string")


def judge_documents(docs: DataFrame, host: str = "source", min_words: int = 50,
                    max_repeat_percent: int = 50, max_documents: int = 20) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text`` and the host column) with its verdict.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them in three-word windows that the text repeats.
    ``kept`` is false for those, and for documents that are depleted: without the
    lines found in more than ``max_documents`` documents of their host they hold
    fewer than ``min_words`` words and under half of their text.  ``text`` is the
    text of a kept document without those lines, and NULL for others.

    Near copies count as one document.  A NULL text is empty and fails; NULL hosts
    count as one host; rows repeating a ``doc_id`` are judged one by one.  An empty
    table gives no rows.
    """
    return _judged(docs, host, min_words, max_repeat_percent, max_documents).select(
        F.col("row.doc_id").cast("long").alias("doc_id"), *_COUNTS, "base_failed", "kept", "text")


def kept_documents(docs: DataFrame, host: str = "source", min_words: int = 50,
                   max_repeat_percent: int = 50, max_documents: int = 20) -> DataFrame:
    """The rows that :func:`judge_documents` keeps, without template lines and with all columns of ``docs``."""
    return _judged(docs, host, min_words, max_repeat_percent, max_documents).where("kept").select(
        *("text" if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
