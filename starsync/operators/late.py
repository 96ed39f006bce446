"""Work a late snapshot into a history that later snapshots have already shaped.

A snapshot says how each member was from its own day until the next load. So only that stretch of
time is rewritten: the version valid on the day is cut there, the snapshot's version is put in, and
the earlier version goes on afterwards if the next load had left it as it was. The result is the
history that loading everything in date order gives, apart from surrogate keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsync.operators.keys import assign_keys
from starsync.operators.scd2 import Scd2Spec, valid_on


def insert_late_snapshot(dim: DataFrame, staged: DataFrame, spec: Scd2Spec, day: int, next_load: int, scratch: str | None = None) -> DataFrame:
    """The history ``dim`` with the full snapshot ``staged`` of ``day``, where ``next_load`` is the first load after it.

    ``staged`` holds one row per business key, ``dim`` has no load on ``day`` and no restamped end dates.
    The latest version of a member keeps its surrogate key, so stored facts still find it. Added versions
    get keys below all stored ones if their member has a later version, and above them if not: the
    largest key of a member is always that of its latest version. ``scratch`` is a new folder for
    numbering them.

    Only the versions valid on the two days are joined with the snapshot; all others pass through.
    """
    if day >= next_load:
        raise ValueError(f"snapshot of {day} is not earlier than the load of {next_load}")
    start, end, current, key = spec.start_col, spec.end_col, spec.current_col, spec.surrogate_key
    member = [f"__member{i}" for i in range(len(spec.business_keys))]

    def by_member(rows: DataFrame, name: str) -> DataFrame:
        compared = F.struct(*[spec.compared(c, F.col(c)).alias(c) for c in spec.tracked])
        return rows.select(
            *[spec.compared(k, F.col(k)).alias(m) for k, m in zip(spec.business_keys, member)],
            F.struct(*rows.columns).alias(name), compared.alias(f"{name}_state"),
        )

    def version(source: str, number: Column, since: Column, until: Column, live: Column) -> Column:
        kept = [F.col(f"{source}.{c}").alias(c) for c in (*spec.business_keys, *spec.tracked)]
        dates = [since.cast("int").alias(start), until.cast("int").alias(end), live.cast("int").alias(current)]
        return F.struct(number.cast("bigint").alias(key), *kept, *dates)

    columns = dim.select(*spec.columns)
    on_day = valid_on(columns, day, spec)
    opened_next = valid_on(columns, next_load, spec).filter(F.col(start) == next_load)
    met = (F.col(start) <= day) & (F.col(end).isNull() | (F.col(end) > day))
    met |= (F.col(start) == next_load) & (F.col(end).isNull() | (F.col(end) > next_load))
    joined = (
        by_member(on_day, "old")
        .join(by_member(staged.select(*spec.business_keys, *spec.tracked), "late"), member, "full_outer")
        .join(by_member(opened_next, "next"), member, "full_outer")
    )

    new, closed = F.lit(None), F.lit(0)
    has_old, has_late, has_next = (F.col(n).isNotNull() for n in ("old", "late", "next"))
    first, last = F.lit(day), F.lit(next_load)
    as_before = F.col("old_state").eqNullSafe(F.col("late_state"))
    goes_on = has_old & (F.col(f"old.{end}").isNull() | (F.col(f"old.{end}") > next_load))
    same_next = has_late & has_next & F.col("late_state").eqNullSafe(F.col("next_state"))
    old_key, next_key = F.col(f"old.{key}"), F.col(f"next.{key}")
    next_end, next_live = F.col(f"next.{end}"), F.col(f"next.{current}")
    split = F.array(
        F.when(has_old, version("old", F.when(~goes_on, old_key), F.col(f"old.{start}"), first, closed)),
        F.when(has_late & ~same_next, version("late", new, first, last, closed)),
        F.when(same_next, version("late", next_key, first, next_end, next_live)),
        F.when(has_next & ~same_next, version("next", next_key, last, next_end, next_live)),
        F.when(goes_on, version("old", old_key, last, F.col(f"old.{end}"), F.col(f"old.{current}"))),
    )
    unsplit = F.array(*[
        F.when(F.col(n).isNotNull(), version(n, F.col(f"{n}.{key}"), *[F.col(f"{n}.{c}") for c in (start, end, current)]))
        for n in ("old", "next")
    ])
    versions = joined.select(F.explode(F.when(as_before, unsplit).otherwise(split)).alias("v")).filter("v IS NOT NULL").select("v.*")

    def members(rows: DataFrame) -> DataFrame:
        return rows.select("*", *[spec.compared(k, F.col(k)).alias(m) for k, m in zip(spec.business_keys, member)])

    later = members(columns.filter(F.col(start) > day).unionByName(versions.filter(F.col(start) > day))).select(*member).distinct()
    added = members(versions.filter(F.col(key).isNull()).drop(key)).join(later.withColumn("__followed", F.lit(True)), member, "left")
    used = dim.agg(F.min(key), F.max(key)).first()
    nth = F.col("__nth")
    numbered = assign_keys(added, [*spec.business_keys, F.desc(start)], "__nth", 0, scratch).withColumn(
        key, F.when(F.col("__followed"), (used[0] or 1) - nth).otherwise((used[1] or 0) + nth)
    )
    return (
        columns.filter(~F.coalesce(met, F.lit(False)))
        .unionByName(versions.filter(F.col(key).isNotNull()))
        .unionByName(numbered.select(*spec.columns))
    )
