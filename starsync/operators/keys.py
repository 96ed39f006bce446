"""Surrogate keys and key lookups.

Parquet tables have no identity columns, and a global ``row_number`` would put every row in one
partition. ``assign_keys`` numbers rows the way ``zipWithIndex`` does, with DataFrames: sort
globally (range partitions), tag each row with its partition and position, cut the lineage with
a checkpoint so the numbering cannot change on recomputation, then add each partition's offset.
Only one count per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starsync.session import checkpoint_dir, materialize

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def assign_keys(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    key_col: str,
    start_after: int,
    scratch: str | None = None,
) -> DataFrame:
    """Add ``key_col`` = start_after + 1, + 2, ... in the order of ``order_by``, without gaps.

    ``order_by`` must be a total order on ``rows`` (unique values) for the numbering to be
    deterministic. The sorted, position-tagged rows are materialized once, either written to
    ``scratch`` (a new folder on shared storage) or checkpointed to the session's checkpoint
    folder, so a lost executor cannot renumber them.
    """
    spark = rows.sparkSession
    tagged = rows.orderBy(*order_by).withColumn("__mid", F.monotonically_increasing_id())
    if scratch is None:
        checkpoint_dir(spark)
        tagged = tagged.checkpoint(eager=True)
    else:
        tagged.write.mode("errorifexists").parquet(scratch)
        tagged = spark.read.schema(tagged.schema).parquet(scratch)
    pid = F.shiftrightunsigned(F.col("__mid"), _POSITION_BITS)
    counts = sorted(
        (r["pid"], r["n"]) for r in tagged.groupBy(pid.alias("pid")).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, running = [], int(start_after)
    for p, n in counts:
        offsets.append((int(p), running))
        running += int(n)
    if not offsets:
        return tagged.drop("__mid").withColumn(key_col, F.lit(None).cast("bigint"))
    ahead = dict(offsets)
    offset_of = F.array(*[F.lit(ahead.get(p, 0)).cast("bigint") for p in range(max(ahead) + 1)])
    position = F.col("__mid") - F.shiftleft(pid, _POSITION_BITS)
    return tagged.withColumn(
        key_col, (F.get(offset_of, pid.cast("int")) + position + F.lit(1)).cast("bigint")
    ).drop("__mid")


def same_key(left: Sequence[Column | str], right: Sequence[Column | str]) -> Column:
    """Join condition: the columns of both sides are equal and not null, which one 64-bit hash finds.

    Both sides must have the same types. To broadcast a table by a single number takes little memory;
    by text or by several columns it takes 64 MB even for a few rows.
    """
    left, right = ([F.col(c) if isinstance(c, str) else c for c in side] for side in (left, right))
    equal = reduce(Column.__and__, [a == b for a, b in zip(left, right, strict=True)])
    return (F.xxhash64(*left) == F.xxhash64(*right)) & F.coalesce(equal, F.lit(False))  # bare comparisons would become join keys


def latest_keys(dim: DataFrame, business_keys: Sequence[str], key_col: str) -> DataFrame:
    """The largest surrogate key of each business key, closed versions included.

    An aggregation with map-side partial results, so it is one small shuffle.
    """
    return dim.groupBy(*business_keys).agg(F.max(key_col).alias(key_col))


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    on: Sequence[tuple[Column | str, str]],
    key_col: str,
    versions: str = "latest",
    keep_unmatched: bool = False,
) -> DataFrame:
    """Add ``key_col`` from ``dim`` to every row of ``df``; rows with no match are dropped, or kept with a null key.

    ``on`` pairs an expression over ``df`` with a business key column of ``dim``. ``versions``
    is ``"latest"`` (the largest key of the business key) or ``"all"`` (one row per version, as a
    literal join against a history table gives). The join is an equi-join; adaptive execution
    broadcasts the key side when its measured size is small and splits skewed keys otherwise. It
    can split only between plain shuffles, so the keys, a small table, are stored first. By the size of
    the stored table Spark also knows when it is too large to broadcast; for two columns of a wide
    dimension it guesses far too little.
    """
    dim_keys = [d for _, d in on]
    if versions == "latest":
        keys = materialize(latest_keys(dim, dim_keys, key_col), "latest-keys")
    elif versions == "all":
        keys = materialize(dim.select(*dim_keys, key_col), "version-keys")
    else:
        raise ValueError(f"versions must be 'latest' or 'all', not {versions!r}")
    keys = keys.select(*[F.col(d).alias(f"__lk_{i}") for i, d in enumerate(dim_keys)], key_col)
    wanted = [F.col(left) if isinstance(left, str) else left for left, _ in on]
    if len(on) == 1 and isinstance(keys.schema["__lk_0"].dataType, IntegralType):
        cond = wanted[0] == F.col("__lk_0")
    else:
        if not keep_unmatched:
            df = df.filter(reduce(Column.__and__, [c.isNotNull() for c in wanted]))  # else all would meet in one task
        cond = same_key(wanted, [f"__lk_{i}" for i in range(len(on))])
    out = df.join(keys, cond, "left" if keep_unmatched else "inner")
    return out.drop(*[f"__lk_{i}" for i in range(len(dim_keys))])


def fk_violations(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Child rows whose non-null ``child_col`` has no ``parent_col`` value in ``parent``."""
    keys = parent.select(F.col(parent_col).alias("__fk"))
    return child.filter(F.col(child_col).isNotNull()).join(
        keys, F.col(child_col) == F.col("__fk"), "left_anti"
    )
