"""Find the version of a member that was valid on a given day.

A join on ``start <= day < end`` compares every row with every version of its member. Here versions and
days asked for are sorted together, once per member, and each day takes the last version that started
before it. Only distinct pairs of member and day are sorted, so a member with very many rows adds no more
to its group than the days it has; the rows themselves then meet the answers in an equi-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsync.operators.scd2 import Scd2Spec
from starsync.session import materialize


def lookup_version_on(df: DataFrame, dim: DataFrame, on: Sequence[tuple[Column | str, str]], day: Column | str, spec: Scd2Spec) -> DataFrame:
    """Add the surrogate key of the version valid on ``day`` (``yyyymmdd``) to every row of ``df``.

    ``on`` pairs an expression over ``df`` with a business key column of ``dim``. A version is valid from its
    start date until the day before its end date; one that ends on the day it started is never valid. Rows
    whose member is null, unknown or closed on that day, or whose day is null, stay with a null key. The versions of
    one member must not overlap, so a history with restamped end dates is no input.
    """
    ids = [f"__lv_{i}" for i in range(len(on))]
    end, key = F.col(spec.end_col), F.col(spec.surrogate_key)
    asks = [F.col(left) if isinstance(left, str) else left for left, _ in on]
    at = (F.col(day) if isinstance(day, str) else day).cast("int")

    lived = dim.filter(end.isNull() | (end > F.col(spec.start_col))).select(
        *[F.col(d).alias(i) for (_, d), i in zip(on, ids)],
        F.col(spec.start_col).alias("__lv_at"),
        F.struct(end.alias("until"), key.alias("key")).alias("__lv_version"),
    )
    asked = df.select(*[a.alias(i) for a, i in zip(asks, ids)], at.alias("__lv_at")).dropna().distinct()
    events = lived.unionByName(asked, allowMissingColumns=True)
    # On its first day a version sorts before the question.
    so_far = Window.partitionBy(*ids).orderBy("__lv_at", F.col("__lv_version").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    answers = (
        events.withColumn("__lv_last", F.last("__lv_version", ignorenulls=True).over(so_far))
        .filter("__lv_version IS NULL AND __lv_last IS NOT NULL AND (__lv_last.until IS NULL OR __lv_last.until > __lv_at)")
        .select(*ids, "__lv_at", F.col("__lv_last.key").alias(spec.surrogate_key))
    )
    answers = materialize(answers, "valid-versions")  # a join of plain tables can split frequent members
    same = at == F.col("__lv_at")
    for a, i in zip(asks, ids):
        same &= a == F.col(i)
    return df.join(answers, same, "left").drop(*ids, "__lv_at")
