"""Pack documents into training sequences: cutting stock by column generation.

Documents are cut into blocks of a full sequence and a rest. Only the histogram of piece lengths
(at most ``capacity / unit`` classes, whatever the number of documents) reaches the planner. It
solves the linear program "fewest sequences that hold all pieces" over patterns, where a pattern
says how many pieces of each class share a sequence. New patterns come from a knapsack over the
classes, priced by the program's dual values. The solution is rounded down, the few pieces left
get patterns greedily, and pieces take their places by their rank within their class.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsync.llm.common import materialize, whole_text
from starsync.llm.pieces import TABLE_SIZE, library_table, small_batches

TOLERANCE = 1e-3  # the program ends within this share of its optimum

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part long, class long, place long"
COLUMNS = [x.split()[0] for x in PIECES.split(", ")]


@dataclass(frozen=True)
class Run:
    """Pieces ``first`` to ``first + count - 1`` of a class lie in sequences from ``sequence`` on, ``each`` in one."""

    size: int
    first: int
    count: int
    sequence: int
    each: int


def good_patterns(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, list[np.ndarray]]:
    """The value of the most valuable multiset of sizes within the capacity (unbounded knapsack).

    With it, for each size, the best multiset that holds this size, the most valuable first.
    """
    value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fits = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(int(sizes[0]), capacity + 1):
        gains = value[room - sizes[: fits[room]]] + prices[: fits[room]]
        best = gains.argmax()
        value[room], last[room] = gains[best], best
    with_size = value[capacity - sizes] + prices
    patterns = []
    for i in np.argsort(-with_size):
        if with_size[i] <= 1 + TOLERANCE:
            break
        pattern, room = np.zeros(len(sizes)), capacity - sizes[i]
        pattern[i] = 1
        while last[room] >= 0:
            pattern[last[room]] += 1
            room -= sizes[last[room]]
        patterns.append(pattern)
    return float(value[capacity]), patterns


def plan_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns with their number of sequences; together they hold ``demand`` pieces of each size.

    ``sizes`` ascend and none exceeds the capacity; every demand is positive.
    """
    if not len(sizes):
        return []
    patterns = np.diag(np.floor(capacity / sizes))
    inverse = np.diag(1 / np.diag(patterns))
    amounts = inverse @ demand
    while True:
        value, columns = good_patterns(sizes, inverse.sum(axis=0), capacity)
        if value <= 1 + TOLERANCE:
            break
        for column in columns:
            if inverse.sum(axis=0) @ column <= 1 + TOLERANCE:  # the columns before it have changed the prices
                continue
            step = inverse @ column
            rows = np.flatnonzero(step > 1e-9)
            ratios = amounts[rows] / step[rows]
            out = rows[ratios.argmin()]
            amounts = np.maximum(amounts - ratios.min() * step, 0)
            amounts[out] = ratios.min()
            pivot = inverse[out] / step[out]
            inverse = inverse - np.outer(step, pivot)
            inverse[out] = pivot
            patterns[:, out] = column
    times = np.floor(amounts + 1e-6).astype(np.int64)
    left = demand.astype(np.int64) - (patterns @ times).astype(np.int64)
    while (left < 0).any():  # a rounding error may have given one sequence too many
        short = patterns[np.flatnonzero(left < 0)[0]] * (times > 0)
        times[at := int(short.argmax())] -= 1
        left = left + patterns[:, at].astype(np.int64)
    found = [(patterns[:, i].astype(np.int64), int(n)) for i, n in enumerate(times) if n]
    while left.any():
        pattern, room = np.zeros(len(sizes), np.int64), capacity
        for i in np.flatnonzero(left)[::-1]:
            pattern[i] = min(left[i], room // sizes[i])
            room -= pattern[i] * sizes[i]
        used = pattern > 0
        n = int((left[used] // pattern[used]).min())
        found.append((pattern, n))
        left = left - n * pattern
    return found


def place_runs(histogram: dict[int, int], capacity: int) -> list[Run]:
    """Where the pieces of each size class go, by their rank in the class."""
    sizes = np.array(sorted(histogram), np.int64)
    filled, sequence, runs = np.zeros(len(sizes), np.int64), 0, []
    for pattern, times in plan_patterns(sizes, np.array([histogram[s] for s in sizes.tolist()], float), capacity):
        for i in np.flatnonzero(pattern):
            runs.append(Run(int(sizes[i]), int(filled[i]), int(pattern[i]) * times, sequence, int(pattern[i])))
        filled += pattern * times
        sequence += times
    return sorted(runs, key=lambda r: (r.size, r.first))


def cut_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, unit: int, remembered: int) -> DataFrame:
    """Pieces of all documents, each with its place among those of its class and task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part, seen = library_table(tokenizer_file, remembered), TaskContext.get().partitionId(), np.zeros(capacity // unit + 2, np.int64)
        for batch in batches:
            names, texts = batch.column(0), batch.column(1).to_pylist()
            for s in small_batches(texts):
                ids, lengths = table.ids(texts[s])
                doc, start, length, crc, total = [], [], [], [], []
                at = 0
                for i, n in enumerate(lengths.tolist()):
                    own = np.append(ids[at : at + n], np.uint32(end_id)).astype("<u4")
                    at += n
                    for first in range(0, n + 1, capacity):
                        piece = own[first : first + capacity]
                        doc.append(s.start + i)
                        start.append(first)
                        length.append(len(piece))
                        crc.append(zlib.crc32(piece))
                        total.append(n + 1)
                classes = pd.Series((np.array(length) + unit - 1) // unit)
                place = classes.groupby(classes).cumcount().to_numpy() + seen[classes]
                seen += np.bincount(classes, minlength=len(seen))
                columns = [names.take(pa.array(doc)), start, length, crc, total, [part] * len(doc), classes, place]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=COLUMNS)

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(cut, PIECES)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = 2048, unit: int = 16, remembered: int = TABLE_SIZE
) -> DataFrame:
    """Spans of documents and the sequence and offset each span gets.

    ``docs`` has ``doc_id`` and ``text``. A document is its token ids and ``end_id``; a missing or
    empty text is ``end_id`` alone. One row per span; every id lies in exactly one, and the spans
    of a sequence follow one another from offset 0. Repeated rows are packed each. Lengths are
    planned in steps of ``unit`` tokens, which divides ``capacity``. Each Python worker remembers the
    ids of ``remembered`` pieces of text, about 300 bytes each.
    """
    pieces = materialize(cut_documents(docs, tokenizer_file, end_id, capacity, unit, remembered), "pieces")
    counts = materialize(pieces.groupBy("part", "class").agg(F.count("*").alias("held")), "piece-counts")
    histogram = {r["class"]: r["n"] for r in counts.groupBy("class").agg(F.sum("held").alias("n")).collect()}
    runs = place_runs(histogram, capacity // unit)
    keys = np.array([(r.size << 44) + r.first for r in runs], np.int64)
    first, sequence, each = (np.array([getattr(r, k) for r in runs], np.int64) for k in ("first", "sequence", "each"))

    @F.pandas_udf("long")
    def sequence_of(size: pd.Series, rank: pd.Series) -> pd.Series:
        at = np.searchsorted(keys, (size.to_numpy(np.int64) << 44) + rank.to_numpy(np.int64), side="right") - 1
        return pd.Series(sequence[at] + (rank.to_numpy(np.int64) - first[at]) // each[at])

    before = Window.partitionBy("class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("part", "class", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("ahead"))
    in_sequence = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "part", "place")
    return (
        pieces.join(offsets, ["part", "class"])
        .withColumn("sequence_id", sequence_of("class", F.col("ahead") + F.col("place")))
        .withColumn("offset", F.sum("length").over(in_sequence.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length"))
        .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    )
