"""Type 2 slowly changing dimensions: keep every version of every member.

A dimension row is one version of a member: surrogate key, business key, tracked attributes,
``start_date`` and ``end_date`` (load dates as ``yyyymmdd``, validity ``[start, end)``) and
``is_current``. One sync compares the current rows with a full snapshot of the source:

=============  ============================  ==========================================
current row    staged row                    result
=============  ============================  ==========================================
none           present                       open a version (also a member that returns)
present        identical (null equals null)  nothing
present        different                     close the current row, open a version
present        none                          close the current row (soft delete)
=============  ============================  ==========================================

Spark plan: the current rows and the snapshot meet in one full outer join on the business key,
which labels every member once. Closed history is read and written back without a shuffle (it
is only joined when ``restamp_history`` is on). New versions are numbered by ``assign_keys``
after all existing keys, in business key order.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsync.operators.changes import DELETE, INSERT, UNCHANGED, UPDATE, differs
from starsync.operators.keys import assign_keys


@dataclass(frozen=True)
class Scd2Spec:
    """Names the columns of a history dimension.

    ``normalize`` (optional) maps a text column to the value compared, for example case-folded;
    it applies to the business keys and tracked columns listed in ``text_columns``. Stored values
    keep their spelling.
    """

    business_keys: tuple[str, ...]
    tracked: tuple[str, ...]
    surrogate_key: str
    normalize: Callable[[Column], Column] | None = None
    text_columns: frozenset[str] = field(default_factory=frozenset)
    start_col: str = "start_date"
    end_col: str = "end_date"
    current_col: str = "is_current"

    @property
    def columns(self) -> list[str]:
        return [
            self.surrogate_key,
            *self.business_keys,
            *self.tracked,
            self.start_col,
            self.end_col,
            self.current_col,
        ]

    def compared(self, name: str, c: Column) -> Column:
        if self.normalize is not None and name in self.text_columns:
            return self.normalize(c)
        return c


def current_rows(dim: DataFrame, spec: Scd2Spec | None = None) -> DataFrame:
    """The live version of each member."""
    return dim.filter(F.col(spec.current_col if spec else "is_current") == 1)


def valid_on(dim: DataFrame, day_key: int, spec: Scd2Spec | None = None) -> DataFrame:
    """Versions valid on day ``day_key`` (``yyyymmdd``): start included, end excluded."""
    s = spec.start_col if spec else "start_date"
    e = spec.end_col if spec else "end_date"
    return dim.filter((F.col(s) <= day_key) & (F.col(e).isNull() | (F.col(e) > day_key)))


def _bk_names(spec: Scd2Spec) -> list[str]:
    return [f"__bk{i}" for i in range(len(spec.business_keys))]


def _classify(dim: DataFrame, staged: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Full outer join of the current rows and the snapshot on the (compared) business key."""
    bk = _bk_names(spec)
    current = dim.filter(F.col(spec.current_col) == 1)
    cur = current.select(
        *[spec.compared(k, F.col(k)).alias(b) for k, b in zip(spec.business_keys, bk)],
        *[F.col(c).alias(f"t_{c}") for c in spec.columns],
        F.lit(True).alias("__in_t"),
    )
    stg = staged.select(
        *[spec.compared(k, F.col(k)).alias(b) for k, b in zip(spec.business_keys, bk)],
        *[F.col(c).alias(f"s_{c}") for c in (*spec.business_keys, *spec.tracked)],
        F.lit(True).alias("__in_s"),
    )
    changed = differs(
        [spec.compared(c, F.col(f"t_{c}")) for c in spec.tracked],
        [spec.compared(c, F.col(f"s_{c}")) for c in spec.tracked],
    )
    action = (
        F.when(F.col("__in_t").isNull(), INSERT)
        .when(F.col("__in_s").isNull(), DELETE)
        .when(changed, UPDATE)
        .otherwise(UNCHANGED)
    )
    return cur.join(stg, bk, "full_outer").withColumn("action", action)


def classify_members(dim: DataFrame, staged: DataFrame, spec: Scd2Spec) -> DataFrame:
    """What a sync of ``staged`` into ``dim`` does to each member, without doing it.

    One row per business key on either side: the business key (stored spelling) and
    ``action`` (insert, update, delete or unchanged).
    """
    j = _classify(dim, staged, spec)
    return j.select(
        *[F.coalesce(F.col(f"t_{k}"), F.col(f"s_{k}")).alias(k) for k in spec.business_keys], "action"
    )


@dataclass
class Scd2Result:
    """The next state of a dimension and what one sync did.

    ``dimension`` is lazy and has an extra ``action`` column: for each member exactly one row
    carries its action (insert on the opened row; update, delete or unchanged on the old row).
    ``counts_of`` turns an observation of it into counts; ``columns`` drops it. Write it, then call
    ``release`` to drop the cached classification. ``changes`` has one row per member seen on
    either side, with ``action``. The dimension is also given in three parts, each with the same
    ``action`` column: ``history`` (versions closed before this load, restamped if asked),
    ``closed`` (versions this load closes) and ``current`` (the live versions afterwards), so
    that a caller can keep closed history as append-only files.
    """

    dimension: DataFrame
    history: DataFrame
    closed: DataFrame
    current: DataFrame
    changes: DataFrame
    opened: DataFrame
    expired: DataFrame
    closed_deleted: DataFrame
    _cached: list[DataFrame]

    @staticmethod
    def count_columns() -> list:
        """Aggregates for ``DataFrame.observe`` over ``dimension``: one count per action."""
        a = F.col("action")
        return [
            F.coalesce(F.sum(F.when(a == x, 1).otherwise(0)), F.lit(0)).alias(x)
            for x in (INSERT, UPDATE, DELETE, UNCHANGED)
        ]

    def release(self) -> None:
        for df in self._cached:
            df.unpersist()


def scd2_sync(
    dim: DataFrame,
    staged: DataFrame,
    spec: Scd2Spec,
    load_date: int,
    restamp_history: bool = False,
    max_key: int | None = None,
    scratch: str | None = None,
) -> Scd2Result:
    """Apply one full snapshot ``staged`` to dimension ``dim`` on load date ``load_date``.

    ``staged`` must hold one row per business key (validated source rows do). With
    ``restamp_history`` every earlier version of a member closed in this load also gets end date
    ``load_date``, which reproduces a closing update filtered on the business key alone.
    ``max_key`` is the largest surrogate key of ``dim`` when the caller knows it (otherwise it is
    computed); ``scratch`` is a new folder for materializing the numbered versions.
    """
    bk = _bk_names(spec)
    history = dim.filter(F.coalesce(F.col(spec.current_col) != 1, F.lit(True)))
    j = _classify(dim, staged, spec)
    j = j.persist(StorageLevel.MEMORY_AND_DISK)

    closing = F.col("action").isin(UPDATE, DELETE)
    old = j.filter(F.col("__in_t")).select(
        *[F.col(f"t_{c}").alias(c) for c in spec.columns if c not in (spec.end_col, spec.current_col)],
        F.when(closing, F.lit(load_date)).otherwise(F.col(f"t_{spec.end_col}")).cast("int").alias(spec.end_col),
        F.when(closing, F.lit(0)).otherwise(F.col(f"t_{spec.current_col}")).cast("int").alias(spec.current_col),
        "action",
    )
    new = j.filter(F.col("action").isin(INSERT, UPDATE)).select(
        *bk,
        *[F.col(f"s_{c}").alias(c) for c in (*spec.business_keys, *spec.tracked)],
        F.lit(load_date).cast("int").alias(spec.start_col),
        F.lit(None).cast("int").alias(spec.end_col),
        F.lit(1).cast("int").alias(spec.current_col),
        "action",
    )
    if max_key is None:
        max_key = dim.agg(F.max(spec.surrogate_key)).collect()[0][0] or 0
    opened = assign_keys(new, bk, spec.surrogate_key, int(max_key), scratch).select(*spec.columns, "action")

    if restamp_history:
        closed_keys = j.filter(closing).select(*bk).withColumn("__closed", F.lit(True))
        hist = history.select(
            "*", *[spec.compared(k, F.col(k)).alias(b) for k, b in zip(spec.business_keys, bk)]
        ).join(closed_keys, bk, "left")
        history = hist.withColumn(
            spec.end_col,
            F.when(F.col("__closed"), F.lit(load_date)).otherwise(F.col(spec.end_col)).cast("int"),
        ).withColumn(
            spec.current_col,
            F.when(F.col("__closed"), F.lit(0)).otherwise(F.col(spec.current_col)).cast("int"),
        )

    # The action of each row travels with the new state, so the counts can be observed while it
    # is written: old rows carry unchanged/update/delete, opened rows insert/update.
    dimension = (
        history.select(*spec.columns, F.lit(None).cast("string").alias("action"))
        .unionByName(old.select(*spec.columns, "action"))
        .unionByName(opened.select(*spec.columns, F.when(F.col("action") == INSERT, INSERT).alias("action")))
    )
    changes = j.select(
        *[F.coalesce(F.col(f"t_{k}"), F.col(f"s_{k}")).alias(k) for k in spec.business_keys], "action"
    )
    hist_part = history.select(*spec.columns, F.lit(None).cast("string").alias("action"))
    closed_part = old.filter(closing).select(*spec.columns, "action")
    current_part = old.filter(~closing).select(*spec.columns, "action").unionByName(
        opened.select(*spec.columns, F.when(F.col("action") == INSERT, INSERT).alias("action"))
    )
    return Scd2Result(
        dimension=dimension,
        history=hist_part,
        closed=closed_part,
        current=current_part,
        changes=changes,
        opened=opened.select(*spec.columns),
        expired=old.filter(F.col("action") == UPDATE).select(*spec.columns),
        closed_deleted=old.filter(F.col("action") == DELETE).select(*spec.columns),
        _cached=[j],
    )
