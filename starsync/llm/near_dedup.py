"""Near duplicates by SimHash: fingerprints of word shingles, linked by a Gray-order index.

Equal fingerprints are one class. Classes within two bits of each other agree in one of three
blocks of bits at least, so Spark brings those that share a block together and each task searches one
block after another with the hierarchical index. Only links that connect something new leave a task.
Where very many share a block, the bits are cut finer and more of them have to agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsync.llm.common import materialize, whole_text
from starsync.llm.components import components
from starsync.llm.gray_index import linked_groups

BITS = 64
LARGE_BLOCK = 200_000  # classes that share a block and are searched by one task
CODES_AT_ONCE = 200_000
WORDS_AT_ONCE = 100_000


def text_fingerprint(text: str, shingle: int = 3, seed: int = 42) -> int:
    """The SimHash of a text: each bit is 1 if it is set in over half of the shingles' hashes.

    ASCII letters are lower-cased, words stand between ASCII white space, and repeated shingles
    count each time. Fewer words than a shingle has make one shingle; no words give 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = max(1, len(words) - shingle + 1)
    set_, hashed = np.zeros(BITS, np.int64), partial(xxhash.xxh64_intdigest, seed=seed)
    for start in range(0, shingles, WORDS_AT_ONCE):
        part = words[start : min(start + WORDS_AT_ONCE, shingles) + shingle - 1]
        grams = map(b" ".join, zip(*(part[i:] for i in range(shingle)), strict=False)) if len(words) >= shingle else [b" ".join(words)]
        hashes = np.fromiter(map(hashed, grams), "<u8")
        set_ += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_ > shingles, bitorder="little").tobytes(), "little", signed=True)


def fingerprint(text: Column, shingle: int = 3, seed: int = 42) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle, seed) for t in texts], dtype="int64")

    return of(text)


def _shared_blocks(classes: DataFrame, radius: int, agreeing: int) -> DataFrame:
    """Each fingerprint once for each choice of ``agreeing`` blocks of bits, with the bits it has there.

    Of ``radius + agreeing`` blocks, fingerprints that differ in ``radius`` bits agree in ``agreeing`` at least.
    """
    count = radius + agreeing
    masks = [((1 << BITS * (i + 1) // count) - 1) ^ ((1 << BITS * i // count) - 1) for i in range(count)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in (sum(c) for c in combinations(masks, agreeing))]
    choices = F.posexplode(F.array(*[F.lit(m).cast("long") for m in signed])).alias("block", "mask")
    return classes.select("fingerprint", choices).select("fingerprint", "block", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bits"))


def _search_blocks(keyed: DataFrame, radius: int) -> DataFrame:
    """Links between the fingerprints of each block; a task holds a few blocks at a time."""

    def links(parts: list[np.ndarray]) -> pa.RecordBatch:
        codes, block, bits = np.concatenate(parts, axis=1)
        key = np.cumsum(np.concatenate([[0], (np.diff(block) != 0) | (np.diff(bits) != 0)]))
        a, b = linked_groups(codes.view(np.uint64), key, radius)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            rows = np.array([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)])
            changes = np.flatnonzero((np.diff(rows[1]) != 0) | (np.diff(rows[2]) != 0))
            if sum(x.shape[1] for x in held) > CODES_AT_ONCE and len(changes):
                yield links([*held, rows[:, : changes[-1] + 1]])
                held, rows = [], rows[:, changes[-1] + 1 :]
            held.append(rows)
        if held:
            yield links(held)

    return keyed.repartition("block", "bits").sortWithinPartitions("block", "bits").mapInArrow(search, "a long, b long")


def link_fingerprints(classes: DataFrame, radius: int = 2, large_block: int = LARGE_BLOCK) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits of each other, directly or by others.

    Fingerprints in blocks with more than ``large_block`` of them are searched again by blocks that agree in more bits.
    """
    found, agreeing = [], 1
    while True:
        keyed = materialize(_shared_blocks(classes, radius, agreeing), "blocks")
        large = materialize(keyed.groupBy("block", "bits").count().filter(F.col("count") > large_block).drop("count"), "large-blocks")
        if agreeing == BITS - radius or large.isEmpty():
            return reduce(DataFrame.unionByName, [*found, _search_blocks(keyed, radius)])
        rest = keyed.join(large, ["block", "bits"], "left_anti").select("fingerprint", "block", "bits")
        found.append(_search_blocks(rest, radius))
        classes = materialize(keyed.join(large, ["block", "bits"], "left_semi").select("fingerprint").distinct(), "crowded")
        agreeing = min(2 * agreeing, BITS - radius)


def _grouped(docs: DataFrame, shingle: int, radius: int, large_block: int) -> DataFrame:
    """Each row's ``doc_id``, the hash of its text, its fingerprint and the smallest ``doc_id`` linked to it."""
    prints = docs.select("doc_id", F.xxhash64(whole_text()).alias("text_hash"), fingerprint(whole_text(), shingle).alias("fingerprint"))
    prints = materialize(prints, "fingerprints")
    classes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "classes")
    labels = components(link_fingerprints(classes.select("fingerprint"), radius, large_block)).withColumnRenamed("node", "fingerprint")
    known = materialize(classes.join(labels, "fingerprint", "left").withColumn("label", F.coalesce("label", "fingerprint")), "labelled")
    firsts = materialize(known.groupBy("label").agg(F.min("first_id").alias("component_id")), "component-ids")
    named = materialize(known.join(firsts, "label").select("fingerprint", "component_id"), "named")
    return prints.join(named, "fingerprint")


def group_near_copies(docs: DataFrame, shingle: int = 3, radius: int = 2, large_block: int = LARGE_BLOCK) -> DataFrame:
    """The fingerprint of each document and the smallest doc_id that links lead to from it.

    Documents link if at most ``radius`` bits of their fingerprints differ. Returns a row for each
    row of ``docs``: doc_id, fingerprint (16 hexadecimal digits), component_id. A missing text
    counts as empty; texts without words have the fingerprint 0 and link like any other.
    """
    groups = _grouped(docs, shingle, radius, large_block)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """The rows of ``docs`` with the smallest doc_id of their group; all columns kept.

    Of rows that share a ``doc_id`` each is judged by its own text.
    """
    groups = _grouped(docs, shingle, radius, LARGE_BLOCK)
    gone = materialize(groups.filter("doc_id <> component_id").select(F.struct("doc_id", "text_hash").alias("gone")).distinct(), "near-copies")
    own = F.struct("doc_id", F.xxhash64(whole_text()).alias("text_hash"))
    return docs.join(gone, own == gone["gone"], "left_anti")
