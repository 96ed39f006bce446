"""Change detection between a stored state and a new snapshot.

Three null rules meet here. Set difference treats two nulls as equal; join keys never match a
null; and ``<>`` is unknown when either side is null. ``differs`` offers the null-safe rule (the
default) and the null-blind rule of a plain ``<>`` comparison.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERT, UPDATE, DELETE, UNCHANGED = "insert", "update", "delete", "unchanged"


def differs(left: Sequence[Column], right: Sequence[Column], null_safe: bool = True) -> Column:
    """True when any pair of columns differs.

    Null-safe: a null against a value differs, null against null does not. Null-blind: a pair
    with a null never counts as different, as with ``a <> b OR c <> d`` in SQL.
    """
    cond = F.lit(False)
    for a, b in zip(left, right, strict=True):
        if null_safe:
            cond = cond | ~a.eqNullSafe(b)
        else:
            cond = cond | F.coalesce(a != b, F.lit(False))
    return cond


def classify_changes(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    compare: Sequence[str],
    null_safe: bool = True,
    compare_as=None,
) -> DataFrame:
    """Pair target and source rows on ``keys`` and label each key.

    Output: the key columns, every other column of both sides prefixed ``t_`` and ``s_``, and
    ``action``: insert (source only), delete (target only), update (both, a compared column
    differs) or unchanged. ``compare_as`` optionally maps a column expression to the value that
    is compared (for example case-folded text). One shuffle join of both sides on the keys.
    """
    t = target.select(
        *[F.col(k) for k in keys],
        *[F.col(c).alias(f"t_{c}") for c in target.columns if c not in keys],
        F.lit(True).alias("__in_t"),
    )
    s = source.select(
        *[F.col(k) for k in keys],
        *[F.col(c).alias(f"s_{c}") for c in source.columns if c not in keys],
        F.lit(True).alias("__in_s"),
    )
    j = t.join(s, list(keys), "full_outer")
    conv = compare_as or (lambda c: c)
    changed = differs(
        [conv(F.col(f"t_{c}")) for c in compare], [conv(F.col(f"s_{c}")) for c in compare], null_safe
    )
    action = (
        F.when(F.col("__in_t").isNull(), INSERT)
        .when(F.col("__in_s").isNull(), DELETE)
        .when(changed, UPDATE)
        .otherwise(UNCHANGED)
    )
    return j.withColumn("action", action).drop("__in_t", "__in_s")


def rows_not_in(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct rows of ``left`` with no identical row in ``right`` (SQL ``EXCEPT``).

    Nulls compare equal. Spark plans this as a null-safe anti join plus a distinct.
    """
    cols = list(columns)
    return left.select(*cols).subtract(right.select(*cols))
