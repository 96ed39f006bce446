"""SimHash fingerprints of documents, and a search for all fingerprints within a Hamming radius.

Terms are pairs of neighbouring words. Every occurrence of a term votes with its weight for the bits
of its hash that are 1 and against those that are 0; the signs of the sums are the fingerprint.
Texts that share much of their weight differ in few bits.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsync.llm.common import SPACE_CHARS, materialize

BITS = 64
TWO_COUNTERS = 0x1_0000_0001  # the same bit of both halves of a hash


def fingerprints(texts: DataFrame) -> DataFrame:
    """``texts`` (with a column ``text``) with ``fingerprint``, a 64-bit number, in its place.

    The weight of a term is its length in characters, 31 at most: long terms say more about a text.
    Letter case doesn't count. A text of one word has that word as its term; a blank or missing
    text has the fingerprint 0. Even votes set every other bit, so short texts with many of them don't
    come near 0. Two votes are counted in one 64-bit sum, for texts of up to 2^27 words.
    """
    keys = [c for c in texts.columns if c != "text"]
    words = F.array_remove(F.split(F.lower("text"), SPACE_CHARS), "")
    rows = texts.select(F.monotonically_increasing_id().alias("_row"), *keys, words.alias("_words"))
    pairs = F.greatest(F.lit(1), F.size("_words") - 1)
    terms = rows.select("_row", *keys, F.explode_outer(F.arrays_zip(F.slice("_words", F.lit(1), pairs).alias("a"), F.slice("_words", F.lit(2), pairs).alias("b"))).alias("_term"))
    length = F.length("_term.a") + F.coalesce(F.length("_term.b"), F.lit(0))
    votes = terms.select("_row", *keys, F.xxhash64("_term").alias("_hash"), F.when(F.col("_term.a").isNull(), 0).otherwise(F.least(length, F.lit(31))).cast("long").alias("_weight"))
    both = [F.sum(F.shiftrightunsigned("_hash", i).bitwiseAND(F.lit(TWO_COUNTERS)) * F.col("_weight")).alias(f"_votes{i}") for i in range(BITS // 2)]
    summed = votes.groupBy("_row", *keys).agg(F.sum("_weight").alias("_all"), *both)
    bits = F.lit(0).cast("long")
    for i in range(BITS // 2):
        low, high = F.col(f"_votes{i}").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(f"_votes{i}", 32)
        even = F.lit(i % 2)
        bits = bits.bitwiseOR(F.when(2 * low + even > F.col("_all"), F.lit(1 << i)).otherwise(F.lit(0)))
        bits = bits.bitwiseOR(F.when(2 * high + even > F.col("_all"), F.shiftleft(F.lit(1).cast("long"), i + 32)).otherwise(F.lit(0)))
    return summed.select(*keys, F.when(F.col("_all") > 0, bits).otherwise(0).alias("fingerprint"))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of weight two texts have in common: the cosine that the differing bits stand for.

    A text without words has nothing in common with one that has some.
    """
    shared = F.greatest(F.lit(0.0), F.cos(F.bit_count(a.bitwiseXOR(b)) * F.lit(math.pi / BITS)))
    return F.when((a == 0) != (b == 0), 0.0).otherwise(shared)


def block_tables(fingerprint: Column, radius: int) -> Column:
    """Keys of a fingerprint, one for each table; fingerprints within the radius share one at least.

    The bits are cut into ``radius + 3`` blocks. Two fingerprints within the radius agree in three
    blocks; each table puts another choice of three in front, and these are its key.
    """
    edges = [BITS * i // (radius + 3) for i in range(radius + 4)]
    masks = [sum(((1 << edges[b + 1]) - 1) ^ ((1 << edges[b]) - 1) for b in front) for front in combinations(range(radius + 3), 3)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*[F.struct(F.lit(i).alias("table"), fingerprint.bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(signed)])


def within_radius(queries: DataFrame, index: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs (fingerprint, match, distance) of a query and another indexed fingerprint within ``radius`` bits.

    Both frames have a column ``fingerprint``; equal fingerprints count once.
    """
    keys = materialize(index.select("fingerprint").distinct().select(F.col("fingerprint").alias("match"), F.inline(block_tables(F.col("fingerprint"), radius))), "block-tables")
    asked = queries.select("fingerprint").distinct().select("fingerprint", F.inline(block_tables(F.col("fingerprint"), radius)))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("match")))
    near = asked.join(keys, (asked["table"] == keys["table"]) & (asked["key"] == keys["key"]) & (distance <= radius) & (F.col("fingerprint") != F.col("match")))
    return near.select("fingerprint", "match", distance.alias("distance")).distinct()
