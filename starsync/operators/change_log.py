"""Keep a type 2 history from single changes instead of full snapshots.

Versions and changes are both points in time at which the state of a member is known. Putting the points
of a member in order, leaving out those that change nothing, and ending each state where the next begins gives
its new history. So merging the same changes again gives the same history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsync.operators.keys import assign_keys
from starsync.operators.scd2 import Scd2Spec


def merge_changes(dim: DataFrame, changes: DataFrame, spec: Scd2Spec, scratch: str | None = None) -> DataFrame:
    """The history ``dim`` after ``changes``.

    ``changes`` has the business key and tracked columns, ``changed_on`` (``yyyymmdd``), ``change_no`` and
    ``deleted``. Of several changes of a member on one day, the one with the highest ``change_no`` counts; it also
    replaces what the history holds for that day. Changes without a key or a day are left out. The changes of
    one member must arrive in the order of their days; those of one call can have any order.

    A version keeps its surrogate key as long as it starts on the same day; new ones are numbered by
    day and business key above all keys in use. Only members with changes are sorted; the others pass through.
    """
    member = [f"__member{i}" for i in range(len(spec.business_keys))]
    start, end, key = F.col(spec.start_col), F.col(spec.end_col), F.col(spec.surrogate_key)
    members = [spec.compared(k, F.col(k)).alias(m) for k, m in zip(spec.business_keys, member)]
    row = F.struct(*spec.business_keys, *spec.tracked)
    state = F.struct(*[spec.compared(c, F.col(c)).alias(c) for c in spec.tracked])
    nothing = F.lit(None)

    def points(rows: DataFrame, day: Column, exists: Column, number: Column, rank: Column) -> DataFrame:
        known = F.struct(F.when(exists, row).alias("row"), F.when(exists, state).alias("state"))
        return rows.select(*member, day.cast("int").alias("at"), known.alias("known"), number.cast("bigint").alias("key"), rank.alias("rank"))

    def rank(kind: int, order: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), order.cast("bigint").alias("order"))

    new = changes.filter("changed_on IS NOT NULL").select("*", *members).dropna(subset=member)
    stored = dim.select(*spec.columns, *members)
    touched = new.select(*member).distinct()
    lived = stored.join(touched, member, "left_semi").filter(end.isNull() | (end > start))
    yes, no = F.lit(True), F.lit(False)
    known = (
        points(lived.filter(end.isNotNull()), end, no, nothing, rank(0, nothing))
        .unionByName(points(lived, start, yes, key, rank(1, nothing)))
        .unionByName(points(new, F.col("changed_on"), ~F.coalesce("deleted", no), nothing, rank(2, F.col("change_no"))))
        .groupBy(*member, "at")
        .agg(F.max_by("known", "rank").alias("known"), F.max("key").alias("key"))
    )
    in_order = Window.partitionBy(*member).orderBy("at")  # a member has one point a day at most
    turns = known.withColumn("before", F.lag("known.state").over(in_order)).filter(~F.col("known.state").eqNullSafe(F.col("before")))
    versions = turns.withColumn("until", F.lead("at").over(in_order)).filter("known.row IS NOT NULL").select(
        F.col("key").alias(spec.surrogate_key),
        "known.row.*",
        F.col("at").alias(spec.start_col),
        F.col("until").alias(spec.end_col),
        F.col("until").isNull().cast("int").alias(spec.current_col),
    )
    used = dim.agg(F.max(key)).first()[0] or 0
    kept = versions.withColumnRenamed(spec.surrogate_key, "__kept")
    # New versions sort first, so that they are numbered without gaps.
    numbered = assign_keys(kept, [F.col("__kept").isNotNull(), spec.start_col, *spec.business_keys], spec.surrogate_key, used, scratch)
    numbered = numbered.withColumn(spec.surrogate_key, F.coalesce("__kept", spec.surrogate_key))
    return stored.join(touched, member, "left_anti").select(*spec.columns).unionByName(numbered.select(*spec.columns))
