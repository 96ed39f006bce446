"""Mirror a source snapshot into a stored table: insert, update and delete in one pass.

Target and source meet in one full outer join on the match keys. Each key is labelled; the
labelled rows carry the measures as they stand after the merge, so the next table state is a
filter and a projection of the same join, and the counts can be observed while it is written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsync.operators.changes import DELETE, INSERT, UNCHANGED, UPDATE, differs


@dataclass(frozen=True)
class MergeSpec:
    """Match keys and measures of a merge.

    ``null_safe=False`` counts a pair as different only when both sides are non-null, like
    ``t.a <> s.a`` in SQL, so a change to or from null alone is no update.
    ``delete_missing=False`` keeps stored rows that the source no longer has (partial feeds).
    ``stored_by`` names the key column that both sides are stored by, in the same number of buckets:
    they then meet on that column alone, which needs no shuffle, and the other keys are compared
    where it is equal.
    """

    keys: tuple[str, ...]
    measures: tuple[str, ...]
    null_safe: bool = True
    delete_missing: bool = True
    stored_by: str | None = None


def merge_snapshot(target: DataFrame, source: DataFrame, spec: MergeSpec, with_old: bool = False) -> DataFrame:
    """Label every key of either side and give the row as it stands after the merge.

    Columns: the keys, the measures after the merge, and ``action`` (insert, update, delete or
    unchanged). Deleted rows keep their stored measures. ``with_old`` adds the measures stored before
    the merge as ``old_<measure>``, null for inserted rows. Keys are unique on each side; a null key
    never matches, as in SQL.
    """
    keys, measures = list(spec.keys), list(spec.measures)
    t = target.select(
        *[F.col(k).alias(f"t_{k}") for k in keys],
        *[F.col(m).alias(f"t_{m}") for m in measures],
        F.lit(True).alias("__in_t"),
    )
    s = source.select(
        *[F.col(k).alias(f"s_{k}") for k in keys],
        *[F.col(m).alias(f"s_{m}") for m in measures],
        F.lit(True).alias("__in_s"),
    )
    cond = None
    for k in keys:
        c = F.col(f"t_{k}") == F.col(f"s_{k}")
        if spec.stored_by not in (None, k):
            c = F.coalesce(c, F.lit(False))  # a bare comparison would become a join key
        cond = c if cond is None else cond & c
    j = t.join(s, cond, "full_outer")
    changed = differs(
        [F.col(f"t_{m}") for m in measures], [F.col(f"s_{m}") for m in measures], spec.null_safe
    )
    only_t, only_s = F.col("__in_s").isNull(), F.col("__in_t").isNull()
    action = (
        F.when(only_s, INSERT)
        .when(only_t, DELETE if spec.delete_missing else UNCHANGED)
        .when(changed, UPDATE)
        .otherwise(UNCHANGED)
    )
    take_source = only_s | (~only_t & changed)
    return j.select(
        *[F.when(only_s, F.col(f"s_{k}")).otherwise(F.col(f"t_{k}")).alias(k) for k in keys],
        *[F.when(take_source, F.col(f"s_{m}")).otherwise(F.col(f"t_{m}")).alias(m) for m in measures],
        action.alias("action"),
        *[F.col(f"t_{m}").alias(f"old_{m}") for m in measures if with_old],
    )


def merged_rows(classified: DataFrame, spec: MergeSpec) -> DataFrame:
    """The table after the merge: every labelled row except deletions."""
    return classified.filter(F.col("action") != DELETE).select(*spec.keys, *spec.measures)
