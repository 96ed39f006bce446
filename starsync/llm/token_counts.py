"""Token counts by rank-synchronous merging of many byte-pair sequences at once.

Pre-tokens are held as one flat array of symbols with a start for each sequence. In every round
each sequence applies its own lowest-ranked pair, all sequences together; a sequence without a
pair left is done, and its surviving symbols are its tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsync.llm.common import whole_text
from starsync.llm.pieces import PieceTable, small_batches, sums

NO_PAIR = np.iinfo(np.int64).max


class RankMerger:
    """Counts the tokens of byte-level pre-tokens under the merge ranks of a vocabulary."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        pairs = [x.split(" ") if isinstance(x, str) else x for x in model["merges"]]
        self.size = len(vocab)
        self.symbols = np.zeros(0x200, np.int64)
        for token, number in vocab.items():
            if len(token) == 1:
                self.symbols[ord(token)] = number
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_PAIR)

    def count(self, pretokens: list[str]) -> np.ndarray:
        """Tokens of each pre-token, given in byte-level characters; none is empty."""
        out = np.zeros(len(pretokens), np.int64)
        symbols = self.symbols[np.frombuffer("".join(pretokens).encode("utf-16-le"), np.uint16)]
        lengths = np.fromiter(map(len, pretokens), np.int64, len(pretokens))
        owner = np.arange(len(pretokens))
        ranks = np.full(len(symbols), NO_PAIR)
        ranks[:-1] = self.rank(symbols[:-1], symbols[1:])
        ranks[np.cumsum(lengths) - 1] = NO_PAIR
        while len(owner):
            lowest = np.minimum.reduceat(ranks, np.cumsum(lengths) - lengths)
            open_ = lowest < NO_PAIR
            if not open_.all():
                out[owner[~open_]] = lengths[~open_]
                held = np.repeat(open_, lengths)
                symbols, ranks = symbols[held], ranks[held]
                owner, lengths, lowest = owner[open_], lengths[open_], lowest[open_]
                if not len(owner):
                    break
            at = leftmost(np.flatnonzero(ranks == np.repeat(lowest, lengths)))
            symbols[at] = self.merged[ranks[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            last = np.zeros(len(symbols), bool)
            last[np.cumsum(lengths) - 1] = True
            last[at] = last[at + 1]
            lengths = np.add.reduceat(keep, np.cumsum(lengths) - lengths, dtype=np.int64)
            at = np.cumsum(keep)[at] - 1
            symbols, ranks, last = symbols[keep], ranks[keep], last[keep]
            changed = np.concatenate([at, at[at > 0] - 1])
            ranks[changed] = NO_PAIR
            changed = changed[~last[changed]]
            ranks[changed] = self.rank(symbols[changed], symbols[changed + 1])
        return out


def leftmost(at: np.ndarray) -> np.ndarray:
    """Of pairs that overlap (as in "aaa") the first, third, ... of each run."""
    run = np.concatenate([[True], np.diff(at) > 1])
    if run.all():
        return at
    first = np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
    return at[(np.arange(len(at)) - first) % 2 == 0]


@lru_cache(maxsize=2)
def count_table(tokenizer_file: str) -> PieceTable:
    """Token counts of text pieces, kept by the Python worker from task to task."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = json.load(file)
    merger = RankMerger(spec["model"])
    special = [x["content"] for x in spec["added_tokens"]]

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts, extra = [], np.zeros(len(pieces), np.int64)
        for i, piece in enumerate(pieces):
            plain = [piece]
            for token in special:
                if token in piece:
                    extra[i] += piece.count(token)
                    plain = [x for part in plain for x in part.split(token)]
            parts.append([word for part in plain if part for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(part)])
        words = [word for part in parts for word in part]
        counts = merger.count(words) if words else np.zeros(0, np.int64)
        per_piece = sums(counts, np.fromiter(map(len, parts), np.int64, len(parts)))
        return per_piece + extra, np.ones(len(pieces), np.int64)

    return PieceTable(encode)


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Tokens of a whole text under a byte-level vocabulary file of the tokenizers library."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = count_table(tokenizer_file)
        for batch in batches:
            texts = batch.tolist()
            yield pd.Series(np.concatenate([np.zeros(0, np.int64), *(table.totals(texts[s]) for s in small_batches(texts))]))

    return count(text)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    One row per row of ``docs``, repeated rows included; a missing or empty text has 0 tokens;
    other columns of ``docs`` are not read.
    """
    text = whole_text()
    return docs.select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_count(text, tokenizer_file).alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > limit)
