"""Exact byte-level BPE encoding of whole texts by way of their distinct pieces.

The byte-level pre-tokenizer never joins characters across the start of a white space run, nor
from a letter to a sign or digit. Such places are safe boundaries: a token ends there and the
rest starts afresh. A text is cut at them into pieces (mostly a word with the space before it),
each distinct piece is encoded once by the tokenizers library, and the ids of the pieces in
order are those of the text. Added tokens, such as an end-of-text mark, are single pieces.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np

from marquee.llm.worker import once_per_worker

_SPACE = r"\t-\r "
_LATIN = r"A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
# White space, then other characters up to the end of a Latin word that ASCII follows, or else
# up to the next white space.
PIECE = re.compile(rf"[{_SPACE}]*+(?:[^{_SPACE}{_LATIN}]*+[{_LATIN}]++(?![^\x00-\x7f])|[^{_SPACE}]++)|[{_SPACE}]++")
# Start of a white space run, for cutting very long texts.
RUN_START = re.compile(r"(?<=[^\s\u180e])[\t-\r ]")
# A worker forgets its pieces beyond this many, which bounds its memory.
MAX_PIECES = 800_000


class _Codes(dict):
    """Numbers pieces in the order in which they first come; ``new`` lists those that have no ids yet."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self.new.append(piece)
        self[piece] = number = len(self)
        return number


class PieceEncoder:
    """Encodes texts with one tokenizer file and remembers the pieces it has seen."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        added = self.tokenizer.get_added_tokens_decoder().values()
        # The others depend on the text around them, which the library has to see.
        plain = {t.content for t in added if not (t.normalized or t.single_word or t.lstrip or t.rstrip)}
        self.plain = _any_of(plain)
        self.bound = _any_of({t.content for t in added} - plain)
        self._forget()

    def _forget(self) -> None:
        self.code = _Codes()
        self.lengths = np.zeros(1024, np.int64)
        self.starts = np.zeros(1024, np.int64)
        self.ids = np.zeros(4096, np.uint32)
        self.used = 0
        self.open = np.zeros(1024, bool)

    def _split(self, text: str) -> list[str]:
        if self.bound and self.bound.search(text):
            return [text]
        if not self.plain or not self.plain.search(text):
            return PIECE.findall(text)
        pieces = []
        for i, part in enumerate(self.plain.split(text)):
            pieces += [part] if i % 2 else PIECE.findall(part)
        return pieces

    def _learn(self) -> None:
        pieces = self.code.new
        encoded = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        last, n = len(self.code), len(pieces)
        first = last - n
        ids = [e.ids for e in encoded]
        lengths = np.fromiter(map(len, ids), np.int64, n)
        total = int(lengths.sum())
        self.lengths = _room(self.lengths, last)
        self.starts = _room(self.starts, last)
        self.open = _room(self.open, last)
        self.ids = _room(self.ids, self.used + total)
        self.lengths[first:last] = lengths
        self.starts[first:last] = self.used + np.cumsum(lengths) - lengths
        self.ids[self.used:self.used + total] = np.fromiter(chain.from_iterable(ids), np.uint32, total)
        # A piece that ends in a rarer kind of white space has no safe boundary after it.
        self.open[first:last] = [p[-1:].isspace() or p[-1:] == "\u180e" for p in pieces]
        self.used += total
        self.code.new = []

    def codes(self, texts: list[str]) -> list[np.ndarray]:
        """For each text its pieces, as positions in ``lengths`` and ``starts``."""
        if len(self.code) > MAX_PIECES:
            self._forget()
        number = self.code.__getitem__
        found = [np.fromiter(map(number, pieces), np.int64, len(pieces)) for pieces in map(self._split, texts)]
        if self.code.new:
            self._learn()
        for i, codes in enumerate(found):
            if self.open[codes[:-1]].any():
                found[i] = np.array([number(texts[i])], np.int64)
        if self.code.new:
            self._learn()
        return found

    def count(self, texts: list[str]) -> np.ndarray:
        return np.array([self.lengths[c].sum() for c in self.codes(texts)], np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [gather(self.ids, self.starts[c], self.lengths[c]) for c in self.codes(texts)]


def _any_of(strings: set[str]) -> re.Pattern | None:
    """Finds the first of ``strings`` in a text, and the longest of those that start there."""
    return re.compile("(" + "|".join(map(re.escape, sorted(strings, key=len, reverse=True))) + ")") if strings else None


def _room(a: np.ndarray, n: int) -> np.ndarray:
    return a if n <= len(a) else np.concatenate([a, np.zeros(max(n, 2 * len(a)) - len(a), a.dtype)])


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + length]``, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


def encoder(tokenizer_file: str) -> PieceEncoder:
    return once_per_worker(("pieces", tokenizer_file), lambda: PieceEncoder(tokenizer_file))


def segments(text: str, max_chars: int) -> Iterator[str]:
    """``text`` in parts of about ``max_chars``, cut at safe boundaries only."""
    at = 0
    while len(text) - at > max_chars:
        cut = RUN_START.search(text, at + max_chars)
        if not cut:
            break
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


def byte_batches(texts: Iterator[str], batch_bytes: int) -> Iterator[tuple[list[int], list[str]]]:
    """Groups of (row numbers, text parts) of about ``batch_bytes`` each; long texts span several."""
    rows: list[int] = []
    parts: list[str] = []
    size = 0
    for row, text in enumerate(texts):
        for part in segments(text, batch_bytes):
            rows.append(row)
            parts.append(part)
            size += len(part)
            if size >= batch_bytes:
                yield rows, parts
                rows, parts, size = [], [], 0
    if rows:
        yield rows, parts
