"""Texts as chunks that a tokenizer treats alone, so that each distinct chunk is encoded only once.

No token reaches from a visible character into the white space behind it.  A text
may therefore be cut before any white space that follows a visible character; most
chunks are then a space and a word, and a corpus has far fewer of them than words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import chain, count, islice

import numpy as np

#: White space on which regular expression engines disagree; such a text stays whole.
_RARE = re.compile("[\x0b\x0c\x1c-\x1f\x85\xa0  -     　]")
_RUN = re.compile(r"[ \t\r\n][ \t\r\n]")
_SPACED = re.compile(" *[^ ]+| +")
_CHUNK = re.compile(r"[ \t\r\n]*[^ \t\r\n]+|[ \t\r\n]+")
#: A comma or full stop that may belong to one word with the space or mark before it.
_MARKS = re.compile("[^A-Za-z0-9\n\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f][,.]")
#: Put where a text is cut; texts that hold it stay whole.
_CUT = "\x1c"


def chunks(text: str, at_marks: bool = False) -> list[str]:
    """The chunks of a text, which joined give the text.

    ``at_marks`` also cuts between a letter and a comma or full stop, for tokenizers
    that split text there before they merge.
    """
    if _RARE.search(text):
        return [text]
    if _RUN.search(text):
        return _CHUNK.findall(text)
    if at_marks and not _MARKS.search(text):
        for mark in ",.\n":
            text = text.replace(mark, _CUT + mark)
    return text.replace(" ", _CUT + " ").split(_CUT)


def spaced_chunks(text: str) -> list[str]:
    """Chunks cut before spaces alone, for vocabularies whose tokens may end in other white space."""
    if "  " in text or _CUT in text:
        return _SPACED.findall(text)
    return text.replace(" ", _CUT + " ").split(_CUT)


class ChunkTokens:
    """Token ids of each chunk that ``cut`` makes of the texts so far; forgets all of them beyond ``capacity``."""

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]],
                 cut: Callable[[str], list[str]] = chunks, capacity: int = 1_000_000):
        self.encode, self.cut, self.capacity = encode, cut, capacity
        self._clear()

    def _clear(self) -> None:
        # A new chunk gets the next number when it is first looked up.
        self.place: defaultdict[str, int] = defaultdict(count().__next__)
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int64)

    def learn(self, new: list[str]) -> None:
        """Encode the chunks that were numbered last."""
        tokens = self.encode(new)
        lengths = np.fromiter(map(len, tokens), np.int64, len(new))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, np.fromiter(
            chain.from_iterable(tokens), np.int64, int(lengths.sum()))])

    def places(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the chunks of all texts, and how many each text has."""
        if len(self.place) > self.capacity:
            self._clear()
        parts = [self.cut(text) for text in texts]
        counts = np.fromiter(map(len, parts), np.int64, len(parts))
        known = len(self.place)
        places = np.fromiter(map(self.place.__getitem__, chain.from_iterable(parts)), np.int64, int(counts.sum()))
        if len(self.place) > known:
            self.learn(list(islice(reversed(self.place), len(self.place) - known))[::-1])
        return places, counts
