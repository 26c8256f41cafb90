"""Token counts by a finite-state transducer that is compiled from a tokenizer's vocabulary.

For byte-pair merges, the last token of a text's beginning is the one longest
piece that ends there and stays whole next to the token before it.  What comes
next thus depends on a short stretch before the current character only, which is
the transducer's state; each transition carries by how many tokens the count
changes.  Transitions are compiled when a text first needs them.

No piece reaches from a character into a space behind it, so each chunk of text
that begins with a space starts from the initial state, whatever came before: its
state map is constant, and composing the chunks of a text is adding their counts.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import textblocks as tb
from starmart.llm.chunks import ChunkTokens, spaced_chunks

SPACE = "▁"
#: Pairs of tokens that a transducer remembers before it starts anew.
MOST_PAIRS = 2_000_000
_counters: dict[str, ChunkTokens] = {}


class State(dict):
    """Transitions by character: (next state, change of the token count)."""

    __slots__ = ("machine", "suffix", "tokens", "counts")

    def __init__(self, machine, suffix, tokens, counts):
        self.machine, self.suffix, self.tokens, self.counts = machine, suffix, tokens, counts

    def __missing__(self, char):
        self[char] = step = self.machine.compile(self, char)
        return step


class CountingTransducer:
    """Counts the tokens that ranked merges make of a string; ``ranks`` maps pieces to their order.

    A character outside the vocabulary counts one token for each of its bytes.
    """

    def __init__(self, ranks: dict[str, int]):
        self.ranks = ranks
        self.beginnings = {piece[:n] for piece in ranks for n in range(1, len(piece) + 1)}
        self.forget()

    def forget(self) -> None:
        """Start anew without compiled transitions, which bounds their memory."""
        self.whole: dict[tuple[str, str], bool] = {}
        self.states: dict[tuple, State] = {}
        self.start = self.state("", (None,), (0,))

    def state(self, suffix, tokens, counts) -> State:
        key = suffix, tokens, counts
        if key not in self.states:
            self.states[key] = State(self, *key)
        return self.states[key]

    def merge(self, text: str) -> list[str]:
        """Merge a short string: the best-ranked neighbours first, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, 1 << 30), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 30:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def stays(self, left: str | None, right: str) -> bool:
        """Whether two tokens remain as they are next to each other."""
        key = left or "", right
        if key not in self.whole:
            self.whole[key] = self.merge(key[0] + right) == [x for x in key if x]
        return self.whole[key]

    def compile(self, state: State, char: str) -> tuple[State, int]:
        if char not in self.ranks:
            return self.start, len(char.encode())
        text = state.suffix + char
        token, count = next(
            (text[i:], state.counts[i] + 1) for i in range(len(text))
            if text[i:] in self.ranks and self.stays(state.tokens[i], text[i:]))
        # Only places where a longer piece may have begun matter from here on.
        useful = [text[i:] in self.beginnings for i in range(len(text))] + [True]
        keep = useful.index(True)
        return self.state(
            text[keep:], tuple(t if u else None for t, u in zip((*state.tokens, token), useful))[keep:],
            tuple(c - count if u else 0 for c, u in zip((*state.counts, count), useful))[keep:]), count

    def count(self, text: str) -> int:
        state, total = self.start, 0
        for char in text:
            state, change = state[char]
            total += change
        return total


def piece_ranks(path: str) -> dict[str, int]:
    """Mergeable pieces of a sentencepiece BPE model, best first."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    usable = [i for i in range(model.get_piece_size()) if not (
        model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    ranks = {model.id_to_piece(i): -model.get_score(i) for i in usable}
    if any(SPACE in piece.lstrip(SPACE) for piece in ranks):
        raise ValueError("pieces that reach over a space cannot be counted chunk by chunk")
    return ranks


def _counter(path: str) -> ChunkTokens:
    """Counts by chunk, kept for a task's Python process: a chunk's one "id" is its count."""
    if path not in _counters:
        machine = CountingTransducer(piece_ranks(path))

        def count(texts):
            if len(machine.whole) > MOST_PAIRS:
                machine.forget()
            return [(machine.count(text.replace(" ", SPACE)),) for text in texts]

        _counters[path] = ChunkTokens(count, spaced_chunks)
    return _counters[path]


def count_tokens(docs: DataFrame, model: str, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every whole text; NULL is empty.

    Counts equal those of the ``model`` file's library without begin and end tokens.
    """
    def count(batches):
        counter = _counter(model)
        for batch in tb.text_slices(batches):
            # The model puts a space before every text that is not empty.
            texts = [" " + text.replace(SPACE, " ") if text else "" for text in batch["text"].to_pylist()]
            place, parts = counter.places(texts)
            n_tokens = tb.per_text(counter.ids[place], np.array([0, *accumulate(parts.tolist())]))
            _, offsets = tb.text_buffer(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(offsets)), pa.array(n_tokens), pa.array(n_tokens > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
