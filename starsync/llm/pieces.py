"""Encode texts piece by piece, each distinct piece once.

The byte-pair vocabularies used here never join characters across the start of a white space run
that follows a word. So a text may be cut before every space that follows a non-space character,
and the ids of the text are the ids of its pieces, one after another. Most pieces repeat, and a
table of the pieces seen so far answers for them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np

MARKUP = "<|"  # special tokens start so; texts that hold it are encoded whole
AFTER_SPACE = re.compile(r"\s ")
CUT = re.compile(r"(?<=\S)(?= )")
TABLE_SIZE = 500_000  # pieces remembered by one Python worker, about 150 MB
BATCH_CHARS = 2_000_000
JOINED = 30  # pieces that go to the library as one text, with a special token between them


def cut(text: str) -> list[str]:
    """The pieces of a text after its first one; every piece but the first starts with a space."""
    if AFTER_SPACE.search(text) or text.startswith(" "):
        return CUT.split(text)
    first, *rest = text.split(" ")
    return [first, *[" " + x for x in rest]]


class PieceTable:
    """Values (rows of numbers) of text pieces, computed once by ``encode`` for new pieces.

    A full table keeps the pieces asked for most often, half of its size at most, and forgets those
    asked for once. Very long pieces count for as many as they have values.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], size: int = TABLE_SIZE):
        self.encode, self.size = encode, size
        self.index: dict[str, int] = {}
        self.values = np.zeros(0, np.uint32)
        self.lengths = np.zeros(0, np.int64)
        self.starts = np.zeros(0, np.int64)
        self.asked = np.zeros(0, np.int64)

    def forget_rare(self) -> None:
        often = np.argsort(-self.asked, kind="stable")[: self.size // 2]
        often = often[self.asked[often] > 1]
        keep = np.sort(often[np.cumsum(self.lengths[often]) <= 4 * self.size])
        pieces, lengths = list(self.index), self.lengths[keep]
        ends = np.cumsum(lengths)
        self.values = self.values[np.repeat(self.starts[keep] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]
        self.starts, self.lengths, self.asked = ends - lengths, lengths, self.asked[keep] // 2
        self.index = {pieces[i]: n for n, i in enumerate(keep.tolist())}

    def look_up(self, pieces: list[str]) -> np.ndarray:
        """The number of each piece in the table, adding the new ones."""
        if len(self.index) > self.size or len(self.values) > 8 * self.size:
            self.forget_rare()
        at = np.fromiter(map(self.index.get, pieces, repeat(-1)), np.int64, len(pieces))
        missing = np.flatnonzero(at < 0).tolist()
        if missing:
            new = list({pieces[i]: None for i in missing})
            values, lengths = self.encode(new)
            self.starts = np.append(self.starts, len(self.values) + np.cumsum(lengths) - lengths)
            self.lengths = np.append(self.lengths, lengths)
            self.values = np.append(self.values, values.astype(np.uint32))
            self.index.update(zip(new, range(len(self.index), len(self.lengths)), strict=True))
            at[missing] = [self.index[pieces[i]] for i in missing]
        asked = np.bincount(at, minlength=len(self.lengths))
        asked[: len(self.asked)] += self.asked
        self.asked = asked
        return at

    def ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        at, pieces_per_text = self._pieces(texts)
        lengths = self.lengths[at]
        ends = np.cumsum(lengths)
        take = np.repeat(self.starts[at] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
        return self.values[take], sums(lengths, pieces_per_text)

    def totals(self, texts: list[str]) -> np.ndarray:
        """How many ids each text has, for tables whose pieces hold one value: their number of ids."""
        at, pieces_per_text = self._pieces(texts)
        return sums(self.values[self.starts[at]].astype(np.int64), pieces_per_text)

    def _pieces(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        per_text = [[text] if MARKUP in text else cut(text) for text in texts]
        flat = [piece for pieces in per_text for piece in pieces]
        return self.look_up(flat), np.fromiter(map(len, per_text), np.int64, len(texts))


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``; a run may be empty."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]


def small_batches(texts: list[str], chars: int = BATCH_CHARS) -> Iterator[slice]:
    """Slices of ``texts`` of about ``chars`` characters, one text at least: memory stays bounded."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= chars:
            yield slice(start, i + 1)
            start, held = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


@lru_cache(maxsize=2)
def library_table(tokenizer_file: str, size: int = TABLE_SIZE) -> PieceTable:
    """A table over the tokenizers library, kept by the Python worker from task to task."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    between, token = next(iter(tokenizer.get_added_tokens_decoder().items()), (None, None))

    def encode_each(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())), lengths

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if token is None or any(MARKUP in piece for piece in pieces):
            return encode_each(pieces)
        ids, _ = encode_each([token.content.join(pieces[i : i + JOINED]) + token.content for i in range(0, len(pieces), JOINED)])
        ends = np.flatnonzero(ids == between)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    return PieceTable(encode, size)
