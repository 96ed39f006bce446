"""Find the key ranges in which a table changed, without joining it with its earlier state.

Each range of keys has a row count and two checksums that do not depend on the order of its rows.
Ranges with equal sums hold equal rows, so a merge can leave them out. There are never more than
``MOST_RANGES`` + 1 ranges, whatever the size of the table: the sums are small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsync.schema import BIGINT, struct

MOST_RANGES = 65_536

RANGE_SUMS = struct(("key_range", BIGINT), ("rows", BIGINT), ("sum_1", BIGINT), ("sum_2", BIGINT))


def range_bits(lowest: int, highest: int) -> int:
    """How many low bits to drop from keys between ``lowest`` and ``highest`` to get few enough ranges."""
    return max(0, (highest - lowest).bit_length() - (MOST_RANGES.bit_length() - 1))


def range_sums(rows: DataFrame, key: str, bits: int) -> DataFrame:
    """Row count and checksums of each range of 2**``bits`` keys. No two rows may be equal: they would cancel out."""
    columns = [F.col(c) for c in rows.columns]
    columns += [c.isNull() for c in columns]  # a hash passes over nulls
    return rows.groupBy(F.shiftright(key, bits).alias("key_range")).agg(
        F.count("*").alias("rows"),
        F.bit_xor(F.xxhash64(*columns)).alias("sum_1"),
        F.bit_xor(F.xxhash64(F.lit("second"), *columns)).alias("sum_2"),
    )


def widened(sums: DataFrame, bits: int) -> DataFrame:
    """The sums of ranges 2**``bits`` times as wide."""
    return sums.groupBy(F.shiftright("key_range", bits).alias("key_range")).agg(
        F.sum("rows").alias("rows"), F.bit_xor("sum_1").alias("sum_1"), F.bit_xor("sum_2").alias("sum_2")
    )


def compared_ranges(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every range of either state: ``key_range``, its ``rows`` afterwards (0 if gone) and whether it ``changed``."""
    old, new = (s.select("key_range", F.struct("rows", "sum_1", "sum_2").alias(name)) for s, name in ((before, "old"), (after, "new")))
    return old.join(new, "key_range", "full_outer").select(
        "key_range", F.coalesce("new.rows", F.lit(0)).alias("rows"), (~F.col("old").eqNullSafe(F.col("new"))).alias("changed")
    )


def rows_in_changed_ranges(rows: DataFrame, key: str, bits: int, compared: DataFrame) -> DataFrame:
    """The rows whose range changed, found where they lie: only the ranges travel, and their number is bounded."""
    changed = F.broadcast(compared.filter("changed").select(F.col("key_range").alias("__changed")))
    return rows.join(changed, F.shiftright(key, bits) == F.col("__changed"), "left_semi")
