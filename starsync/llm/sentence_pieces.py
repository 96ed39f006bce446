"""Token ids of a SentencePiece byte-pair vocabulary, and texts from ids, by vectorised merge rounds.

No piece of such a vocabulary continues over a space that follows another character, so a text falls
into words that merge on their own. All new words lie in one flat array of symbols. In each round
every word finds its lowest-ranked pair and merges it wherever it stands, the leftmost first where two
overlap; the arrays are compacted, and words without a pair are done. Characters without a symbol of
their own become their UTF-8 bytes.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsync.llm.common import whole_text
from starsync.llm.pieces import PieceTable, small_batches

SPACE = "▁"  # stands for a space inside pieces
CHARS_AT_ONCE = 500_000
NO_PAIR = np.iinfo(np.int64).max
WORDS = regex.compile(f"{SPACE}+[^{SPACE}]*")

codecs.register_error("byte-by-byte", lambda e: ("�", e.start + 1))


def _read_model(model_file: str):
    """Pieces, scores and kinds of a model; refuses models that this encoder would encode differently."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as file:
        model.ParseFromString(file.read())
    norm, kind = model.normalizer_spec, model.SentencePiece
    plain = norm.add_dummy_prefix and norm.escape_whitespaces and not (norm.precompiled_charsmap or norm.remove_extra_whitespaces)
    known = {kind.NORMAL, kind.BYTE, kind.CONTROL, kind.UNKNOWN}
    if not plain or model.trainer_spec.model_type != model.trainer_spec.BPE or model.trainer_spec.treat_whitespace_as_suffix:
        raise ValueError(f"{model_file}: only byte-pair models that leave the text as it is are supported")
    if {p.type for p in model.pieces} - known or sum(p.type == kind.BYTE for p in model.pieces) != 256:
        raise ValueError(f"{model_file}: only models with byte pieces and without user-defined pieces are supported")
    if any(regex.search(f"[^{SPACE}]{SPACE}", p.piece) for p in model.pieces if p.type == kind.NORMAL):
        raise ValueError(f"{model_file}: a piece continues over a space")
    return model.pieces, kind


class PieceMerger:
    """Encodes words (each a run of space signs and what follows it) and decodes ids."""

    def __init__(self, model_file: str):
        pieces, kind = _read_model(model_file)
        normal = {p.piece: i for i, p in enumerate(pieces) if p.type == kind.NORMAL}
        symbols = dict(normal)  # characters that occur inside pieces only get numbers after the ids
        for char in sorted({c for piece in normal for c in piece} - normal.keys()):
            symbols[char] = len(pieces) + len(symbols) - len(normal)
        self.ids, self.size = len(pieces), len(pieces) + len(symbols) - len(normal)
        self.symbol = np.full(0x110000, -1, np.int64)
        for char, number in symbols.items():
            if len(char) == 1:
                self.symbol[ord(char)] = number
        self.chars = {number: char for char, number in symbols.items() if number >= self.ids}

        _, rank = np.unique([-pieces[i].score for i in normal.values()], return_inverse=True)
        rank_of = dict(zip(normal, rank.tolist(), strict=True))
        keys, merged, hasty = [], [], set()
        for piece, number in normal.items():
            for cut in range(1, len(piece)):
                left, right = piece[:cut], piece[cut:]
                if left in symbols and right in symbols:
                    keys.append(symbols[left] * self.size + symbols[right])
                    merged.append(number)
                hasty |= {part for part in (left, right) if part in normal and rank_of[part] >= rank_of[piece]}
        order = np.argsort(keys)
        self.keys, self.merged = np.array(keys, np.int64)[order], np.array(merged, np.int64)[order]
        self.rank = np.full(self.size, NO_PAIR)
        self.rank[list(normal.values())] = rank
        # Once such a piece stands, a pair with its neighbour may come before the same piece further right.
        self.one_at_a_time = np.zeros(self.size, bool)
        self.one_at_a_time[[normal[part] for part in hasty]] = True

        self.bytes = np.zeros(256, np.int64)
        surfaces = []
        for i, p in enumerate(pieces):
            if p.type == kind.BYTE:
                self.bytes[int(p.piece[1:-1], 16)] = i
                surfaces.append(bytes([int(p.piece[1:-1], 16)]))
            else:
                surfaces.append({kind.CONTROL: b"", kind.UNKNOWN: " ⁇ ".encode()}.get(p.type, p.piece.replace(SPACE, " ").encode()))
        self.surface = np.frombuffer(b"".join(surfaces), np.uint8)
        self.surface_length = np.array([len(x) for x in surfaces], np.int64)
        self.surface_start = np.cumsum(self.surface_length) - self.surface_length
        self.opens_with_space = np.array([p.type == kind.NORMAL and p.piece.startswith(SPACE) for p in pieces])

    def pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols makes, or -1."""
        key = np.where((left >= 0) & (right >= 0), left * self.size + right, -1)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.merged[at], -1)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has; words are not empty."""
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        symbols = self.symbol[chars]
        symbols = np.where(symbols < 0, -1 - chars, symbols)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        owner = np.arange(len(words))
        made = np.full(len(symbols), -1)  # the piece of each symbol with its right neighbour
        made[:-1] = self.pair(symbols[:-1], symbols[1:])
        made[np.cumsum(lengths) - 1] = -1
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(owner):
            ranks = np.where(made >= 0, self.rank[made], NO_PAIR)
            starts = np.cumsum(lengths) - lengths
            lowest = np.minimum.reduceat(ranks, starts)
            open_ = lowest < NO_PAIR
            if not open_.all():
                held = np.repeat(open_, lengths)
                done.append((owner[~open_], lengths[~open_], symbols[~held]))
                symbols, made, ranks = symbols[held], made[held], ranks[held]
                owner, lengths, lowest = owner[open_], lengths[open_], lowest[open_]
                if not len(owner):
                    break
                starts = np.cumsum(lengths) - lengths
            word = np.repeat(np.arange(len(lengths)), lengths)
            at = self._merges(np.flatnonzero(ranks == lowest[word]), word, made)
            symbols[at] = made[at]
            last = np.zeros(len(symbols), bool)
            last[starts + lengths - 1] = True
            last[at] = last[at + 1]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            lengths = np.add.reduceat(keep, starts, dtype=np.int64)
            at = np.cumsum(keep)[at] - 1
            symbols, made, last = symbols[keep], made[keep], last[keep]
            changed = np.concatenate([at, at[at > 0] - 1])
            made[changed] = -1
            changed = changed[~last[changed]]
            made[changed] = self.pair(symbols[changed], symbols[changed + 1])
        return self._in_order(done, len(words))

    def _merges(self, at: np.ndarray, word: np.ndarray, made: np.ndarray) -> np.ndarray:
        """Of the lowest-ranked pairs those merged at once: every other one of a run that overlaps."""
        first = np.concatenate([[True], np.diff(word[at]) > 0])
        at = at[first | ~self.one_at_a_time[made[at[np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))]]]]
        run = np.concatenate([[True], np.diff(at) > 1])
        begin = np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
        return at[(np.arange(len(at)) - begin) % 2 == 0]

    def _in_order(self, done: list, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Finished words back in their order, with bytes for characters that have no id."""
        if not done:
            return np.zeros(0, np.int64), np.zeros(words, np.int64)
        owner, lengths, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(owner)
        starts, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
        ids = symbols[_ranges(starts, lengths)]
        strange = np.flatnonzero((ids < 0) | (ids >= self.ids))
        if not len(strange):
            return ids, lengths
        spelled = [(chr(-1 - i) if i < 0 else self.chars[i]).encode() for i in ids[strange].tolist()]
        wide = np.ones(len(ids), np.int64)
        wide[strange] = [len(x) for x in spelled]
        ends = np.cumsum(np.concatenate([[0], wide]))
        out = np.repeat(ids, wide)
        out[_ranges(ends[strange], wide[strange])] = self.bytes[np.frombuffer(b"".join(spelled), np.uint8)]
        bounds = np.cumsum(np.concatenate([[0], lengths]))
        return out, np.diff(ends[bounds])

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> list[str]:
        """Texts from their ids; bytes that are no UTF-8 become replacement characters, one each."""
        wide = self.surface_length[ids]
        written = self.surface[_ranges(self.surface_start[ids], wide)].tobytes()
        ends = np.cumsum(np.concatenate([[0], wide]))
        at = np.cumsum(np.concatenate([[0], lengths]))
        shown = np.concatenate([np.flatnonzero(wide > 0), [len(ids)]])
        first = shown[np.searchsorted(shown, at[:-1])]  # the first id of a text that is visible
        skip = np.zeros(len(lengths), np.int64)
        inside = first < at[1:]
        skip[inside] = self.opens_with_space[ids[first[inside]]]  # the space that encoding puts first
        spans = zip((ends[at[:-1]] + skip).tolist(), ends[at[1:]].tolist(), strict=True)
        cuts = ends[np.flatnonzero(wide == 0)]  # bytes before and after an invisible id make no character together
        if not len(cuts):
            return [written[a:b].decode("utf-8", "byte-by-byte") for a, b in spans]
        texts = []
        for a, b in spans:
            edges = [a, *cuts[np.searchsorted(cuts, a, "right") : np.searchsorted(cuts, b)].tolist(), b]
            texts.append("".join(written[x:y].decode("utf-8", "byte-by-byte") for x, y in pairwise(edges)))
        return texts


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places of runs that begin at ``starts``, one run after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class WordTable(PieceTable):
    """Ids of the words seen so far; texts are cut at the spaces that start a word."""

    def _pieces(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        per_text = [WORDS.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        return self.look_up([w for words in per_text for w in words]), np.fromiter(map(len, per_text), np.int64, len(texts))


@lru_cache(maxsize=2)
def piece_merger(model_file: str) -> PieceMerger:
    return PieceMerger(model_file)


@lru_cache(maxsize=2)
def word_table(model_file: str) -> WordTable:
    """Kept by the Python worker from task to task."""
    return WordTable(piece_merger(model_file).encode)


def text_of_pieces(ids: Column, model_file: str) -> Column:
    """The text that ids stand for; null gives null, and a null id counts as no id."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merger = piece_merger(model_file)
        for batch in batches:
            lengths = batch.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            texts = merger.decode(batch.flatten().to_numpy(zero_copy_only=False).astype(np.int64), lengths)
            yield pa.array(texts, pa.string(), mask=batch.is_null().to_numpy(zero_copy_only=False))

    return decode(F.filter(ids, lambda i: i.isNotNull()))


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Each document with its ids and the text that they decode to.

    One row per row of ``docs``, repeated rows included: doc_id, ids, decoded. A missing text counts as
    empty and has no ids. Other columns of ``docs`` are not read. Texts are encoded whole and without
    begin or end ids, and the ids equal those of the sentencepiece library.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, merger = word_table(model_file), piece_merger(model_file)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in small_batches(texts, CHARS_AT_ONCE):
                ids, lengths = table.ids(texts[part])
                decoded = pa.array(merger.decode(ids, lengths), pa.string())
                ends = pa.array(np.cumsum(np.concatenate([[0], lengths])).astype(np.int32))
                held = pa.ListArray.from_arrays(ends, pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[part], held, decoded], names=["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(code, "doc_id long, ids array<int>, decoded string")
