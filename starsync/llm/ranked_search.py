"""The documents that answer each query best, by the rare terms they share and how often they use them.

The index is stratified by length. The length of a document matters only through its normaliser, so
documents with the same normaliser form a stratum, sorted next to each other by Spark. Inside a stratum
the documents of a term lie by how often they use it, and what one such use is worth is computed once
for all of them. The most frequent uses in a stratum bound the score of its documents: a query visits
the strata in the order of their bounds and stops at the first that can't reach its results so far.

Queries are taken in blocks with a bounded number of terms. Only uses of the terms of a block are kept
of each document, so what is sorted is small beside the texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsync.llm.common import materialize, whole_text

TERMS_AT_ONCE = 200_000  # terms of one block of queries, more only for a single query that has more
BYTES_AT_ONCE = 8_000_000
BOUNDS_AT_ONCE = 8_000_000  # terms times strata
LENGTH_SHARE = 90  # percent by which the length of a document counts

# ASCII letters are lower-cased; all other ASCII characters but digits separate terms.
TERM_BYTES = bytes(c if c >= 128 or chr(c).isdigit() or chr(c).islower() else ord(chr(c).lower()) if chr(c).isupper() else 32 for c in range(256))


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8."""
    return text.translate(TERM_BYTES).split()


@dataclass
class Queries:
    """A block of queries: ``starts`` cuts ``wanted``, the numbers of their terms, into one run each."""

    ids: list
    numbers: dict[bytes, int]
    wanted: np.ndarray
    starts: np.ndarray


def query_blocks(items: DataFrame, terms_at_once: int = TERMS_AT_ONCE) -> Iterator[Queries]:
    """The queries in blocks that fit a task; rows with the same id are one query with the terms of all."""
    ids, numbers, wanted, starts, open_id = [], {}, [], [0], object()
    for row in items.select("item_id", whole_text().alias("text")).orderBy("item_id").toLocalIterator():
        found = dict.fromkeys(terms(row["text"].encode()))
        if row["item_id"] != open_id:
            if len(numbers) + len(found) > terms_at_once and ids:
                yield Queries(ids, numbers, np.array(wanted, np.int64), np.array(starts))
                ids, numbers, wanted, starts = [], {}, [], [0]
            open_id = row["item_id"]
            ids.append(open_id)
            starts.append(len(wanted))
        held = set(wanted[starts[-2] :])
        wanted += [n for n in (numbers.setdefault(t, len(numbers)) for t in found) if n not in held]
        starts[-1] = len(wanted)
    if ids:
        yield Queries(ids, numbers, np.array(wanted, np.int64), np.array(starts))


def term_uses(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """For each document with terms how many it has, and which of ``numbers`` it uses how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            size = np.cumsum(np.asarray(pa.compute.binary_length(texts)))
            cuts = np.flatnonzero(np.diff(size // BYTES_AT_ONCE)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)], strict=True):
                yield _count(batch.column(0)[a:b], texts[a:b].to_pylist())

    def _count(ids: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
        found = [terms(text) for text in texts]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        number = np.fromiter((n for words in found for n in map(numbers.get, words, repeat(-1))), np.int64, int(lengths.sum()))
        doc = np.repeat(np.arange(len(found)), lengths)
        key, uses = np.unique((doc * len(numbers) + number)[number >= 0], return_counts=True)
        ends = np.searchsorted(key, np.arange(len(found) + 1) * len(numbers)).astype(np.int32)
        held = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32))) for x in (key % max(len(numbers), 1), uses)]
        batch = pa.RecordBatch.from_arrays([ids, pa.array(lengths), *held], names=["doc_id", "length", "terms", "uses"])
        return batch.filter(pa.array(lengths > 0))

    texts = docs.select(F.col("doc_id").cast("long"), whole_text().cast("binary").alias("text"))
    return texts.mapInArrow(count, "doc_id long, length long, terms array<int>, uses array<int>")


class Stratum:
    """The documents of one normaliser, with what each use of a term is worth to them."""

    def __init__(self, normaliser: int, docs: np.ndarray, doc: np.ndarray, term: np.ndarray, uses: np.ndarray, weights: np.ndarray):
        order = np.lexsort((doc, uses, term))
        self.docs, self.doc, term, uses = docs, doc[order], term[order], uses[order]
        group = np.flatnonzero(np.concatenate([[True], (np.diff(term) != 0) | (np.diff(uses) != 0)]))
        worth = weights[term[group]] * (1_000_000_000 * uses[group] // (1000 * uses[group] + 8 * normaliser))
        self.worth = np.repeat(worth, np.diff(np.append(group, len(term))))
        last = np.flatnonzero(np.concatenate([np.diff(term) != 0, [True]]))
        self.terms, self.ends, self.most = term[last], last + 1, self.worth[last]
        self.starts = np.concatenate([[0], self.ends[:-1]])

    def scores(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents that hold any of the wanted terms, and their scores."""
        at = np.minimum(np.searchsorted(self.terms, wanted), len(self.terms) - 1)
        at = at[self.terms[at] == wanted]
        lengths = self.ends[at] - self.starts[at]
        ends = np.cumsum(lengths)
        uses = np.repeat(self.starts[at] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
        total = np.zeros(len(self.docs), np.int64)
        np.add.at(total, self.doc[uses], self.worth[uses])
        found = np.flatnonzero(total)
        return self.docs[found], total[found]


def best(docs: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((docs, -scores))[:most]
    return docs[order], scores[order]


def _strata(batch: pa.RecordBatch, weights: np.ndarray) -> list[Stratum]:
    docs, normaliser = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
    lengths = batch.column(2).value_lengths().to_numpy(zero_copy_only=False)
    term, uses = (batch.column(i).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for i in (2, 3))
    cuts = np.flatnonzero(np.diff(normaliser)) + 1
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return [
        Stratum(int(normaliser[a]), docs[a:b], np.repeat(np.arange(b - a), lengths[a:b]), term[ends[a] : ends[b]], uses[ends[a] : ends[b]], weights)
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(docs)], strict=True)
    ]


def _search_block(docs: DataFrame, queries: Queries, most: int) -> DataFrame:
    spark = docs.sparkSession
    used = materialize(term_uses(docs, queries.numbers), "term-uses")
    total = used.agg(F.count("*").alias("docs"), F.coalesce(F.sum("length"), F.lit(1)).alias("terms")).first()
    holders = np.zeros(len(queries.numbers), np.int64)
    for r in used.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[r["term"]] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    wanted, starts = queries.wanted, queries.starts

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * (len(starts) - 1)
        at_once = max(1, BOUNDS_AT_ONCE // len(weights)) if len(weights) else 1
        for strata in (s[i : i + at_once] for s in (_strata(b, weights) for b in batches if len(b)) for i in range(0, len(s), at_once)):
            most_of = np.zeros((len(strata), len(weights)), np.int64)
            for row, s in zip(most_of, strata, strict=True):
                row[s.terms] = s.most
            for q, (docs_, scores) in enumerate(top):
                mine = np.sort(wanted[starts[q] : starts[q + 1]])
                bounds = most_of[:, mine].sum(axis=1)
                for at in np.argsort(-bounds, kind="stable").tolist():
                    if bounds[at] == 0 or (len(scores) == most and bounds[at] < scores[-1]):
                        break
                    more = strata[at].scores(mine)
                    docs_, scores = best(np.concatenate([docs_, more[0]]), np.concatenate([scores, more[1]]), most)
                top[q] = docs_, scores
        query = np.repeat(np.arange(len(top)), [len(d) for d, _ in top])
        columns = [query, *(np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*top, strict=True))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query", "doc_id", "score"])

    size = F.floor(F.expr(f"({LENGTH_SHARE} * length * {total['docs']}L) div {total['terms']}L"))
    index = (
        used.filter(F.size("terms") > 0)
        .select("doc_id", (100 - LENGTH_SHARE + size).cast("long").alias("normaliser"), "terms", "uses")
        .repartitionByRange("normaliser", "doc_id")
        .sortWithinPartitions("normaliser")
    )
    found = index.mapInArrow(search, "query long, doc_id long, score long")
    names = spark.createDataFrame(list(enumerate(queries.ids)), "query long, item_id long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    ranked = found.withColumn("rank", place).filter(F.col("rank") <= most)
    return ranked.join(names, "query").select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, most: int = 10, terms_at_once: int = TERMS_AT_ONCE) -> DataFrame:
    """The ``most`` highest-scoring documents of each query: item_id, rank, doc_id, score.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Terms are runs of
    digits, ASCII letters (their case is ignored) and characters beyond ASCII. Every document is
    searched; equal scores rank by ascending ``doc_id``, and repeated rows rank each. A missing text has
    no terms, and documents that share no term with a query are not returned, so a query may have fewer
    results or none. Rows of ``items`` with the same id, or without one, are one query.
    """
    blocks = [materialize(_search_block(docs, q, most), "ranked") for q in query_blocks(items, terms_at_once)]
    if not blocks:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, blocks)
