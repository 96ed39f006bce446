"""The warehouse load: every extract, in date order, into the star schema.

For each extract date (load date ``L`` = that day as ``yyyymmdd``) four loads run in order:
product history, customer history, the calendar, and the fact mirror. Each writes a new
snapshot folder of its table; the date is committed only when all four succeed. When a load
fails, the fact load of that date is skipped and nothing of that date becomes visible, so every
stored table stays as it was before the date. One report row per date and load records the
outcome and the inserted, updated and deleted counts.

Counts are observed while the tables are written (``DataFrame.observe`` in the final stage of
the write), so they cost no extra pass over the data.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsync.operators.changes import DELETE, INSERT, UNCHANGED, UPDATE
from starsync.operators.keys import fk_violations
from starsync.operators.merge import MergeSpec, merge_snapshot, merged_rows
from starsync.operators.ranges import RANGE_SUMS, compared_ranges, range_bits, range_sums, rows_in_changed_ranges, widened
from starsync.operators.scd2 import Scd2Spec, scd2_sync
from starsync.plans.calendar import build_dim_dates
from starsync.plans.sales import SALES_SUMMARY, sales_changes, updated_sales
from starsync.plans.staging import keyed_details, keyed_fact_orders, keyed_headers, stage_customers, stage_products
from starsync.plans.star import (
    CALENDAR_END,
    CALENDAR_START,
    CUSTOMER_SPEC,
    CUSTOMER_SPEC_NOCASE,
    DIM_CUSTOMERS,
    DIM_DATES,
    DIM_PRODUCTS,
    FACT_MERGE,
    FACT_ORDERS,
    LOAD_REPORT,
    PRODUCT_SPEC,
    day_key,
    key_day,
)
from starsync.schema import BIGINT, DOUBLE, INT, STRING, struct
from starsync.session import apply_adaptive_settings, remove_work
from starsync.sources.extracts import SOURCE_SCHEMAS, Sources
from starsync.sources.store import WarehouseStore, buckets_of
from starsync.sources.validate import Validation, rule_for, set_aside_rows

# Load names and status texts, as the load report states them.
OBJECT_PRODUCTS = "pETLSyncDimProducts"
OBJECT_CUSTOMERS = "pETLSyncDimCustomers"
OBJECT_DATES = "pETLFillDimDates"
OBJECT_FACTS = "pETLSyncFactOrders"
SYNC_OK = "ETL to Sync tables successful!"
SYNC_FAILED = "ETL to Sync tables failed! Common Issues: Tables missing"
DATES_OK = "ETL to Fill DimDates table was successful!"
DATES_FAILED = "ETL to Fill DimDates table failed! Common Issues: Tables missing"

STORED_REPORT = struct(
    ("load_date", INT), ("object", STRING), ("status", STRING), ("inserted", BIGINT), ("updated", BIGINT),
    ("deleted", BIGINT), ("unchanged", BIGINT), ("total_rows", BIGINT), ("current_rows", BIGINT),
    ("outside_calendar", BIGINT), ("error", STRING), ("seconds", DOUBLE), ("seq", INT), ("run_id", STRING),
)

ROWS_PER_BUCKET = 1_000_000  # a task groups, sorts and joins the order lines, and the orders, of one bucket

OBJECT_OF = {"products": OBJECT_PRODUCTS, "customers": OBJECT_CUSTOMERS, "dates": OBJECT_DATES, "facts": OBJECT_FACTS}
ALL_LOADS = ("products", "customers", "dates", "facts")
SOURCES_OF = {
    "products": ("products", "categories"),
    "customers": ("customers",),
    "dates": (),
    "facts": ("order_headers", "order_details"),
}


class LoadRefused(ValueError):
    """A load date earlier than the latest date already stored."""


class LoadFailed(RuntimeError):
    """A load of one date failed: nothing of that date was committed, and it can be loaded again."""


@dataclass(frozen=True)
class LoadOptions:
    """Choices of one warehouse run.

    ``restamp_history`` closes every earlier version of a member closed in a load, not only its
    current row. ``customers_nocase`` compares customer text ignoring case and trailing blanks.
    ``fact_merge`` sets the null rule and whether stored facts missing from a feed are deleted.
    ``loads`` picks which of the four loads run (the fact load needs both dimensions).
    ``keep_sales`` keeps the table ``sales_summary`` current from what each fact merge changes; all
    facts are read for it only when the load before did not keep it.
    ``skip_unchanged`` stores checksums of the mirrored facts by range of orders (``fact_ranges``), and
    merges only the ranges in which they differ from those of the load before.
    """

    calendar_start: dt.date = CALENDAR_START
    calendar_end: dt.date = CALENDAR_END
    restamp_history: bool = False
    customers_nocase: bool = False
    fact_merge: MergeSpec = FACT_MERGE
    loads: tuple[str, ...] = ALL_LOADS
    write_quarantine: bool = True
    keep_sales: bool = False
    skip_unchanged: bool = True


@dataclass
class _Outcome:
    obj: str
    ok: bool
    counts: dict[str, int | None] = field(default_factory=dict)
    error: str | None = None
    seconds: float | None = None


class WarehouseLoader:
    """Loads extracts into a warehouse folder, one committed snapshot per load date."""

    def __init__(
        self, spark: SparkSession, warehouse: str, options: LoadOptions = LoadOptions(), fresh: bool = False
    ):
        """``warehouse`` is the root folder; ``fresh`` says it is new, so no state is read back."""
        apply_adaptive_settings(spark)
        self.spark = spark
        self.options = options
        self.store = WarehouseStore(spark, warehouse, fresh)
        # Largest surrogate key per dimension as of the last commit; carried from load to load.
        self._max_keys: dict[str, int] = {}
        self._pending_max_keys: dict[str, int] = {}
        # Rows per dimension as of the last commit (every opened version adds one).
        self._totals: dict[str, int] = {}
        self._pending_totals: dict[str, int] = {}

    # -- public -----------------------------------------------------------------------------
    def run(self, sources: Sources, dates: list[dt.date] | None = None, load_dates: list[int] | None = None) -> DataFrame:
        """Load the given extract dates (all present, by default) in ascending order.

        Extracts that were withdrawn or skipped are left out unless ``dates`` names them. ``load_dates``
        optionally gives the load date stamped for each extract (default: the extract's own day). Returns this run's report rows. Raises ``LoadFailed`` at the first date
        that fails, before any later one; calling ``run`` again with the dates left goes on there.
        """
        needed = sorted({t for load in self.options.loads for t in SOURCES_OF[load]})
        present = present_extracts(sources, needed)
        if dates is None:
            left_out = self.store.dates_left_out()
            dates = sorted(d for d in set().union(*present.values()) if day_key(d) not in left_out)
        stamps = load_dates or [day_key(d) for d in dates]
        if list(stamps) != sorted(stamps):
            raise LoadRefused("load dates must ascend")
        latest = self.store.latest_load_date()
        if latest is not None and stamps and stamps[0] < latest:
            raise LoadRefused(f"load date {stamps[0]} is earlier than stored load date {latest}")
        for day, stamp in zip(dates, stamps, strict=True):
            self.load(sources, day, stamp, present)
        return self.report()

    def withdraw(self, sources: Sources, load_date: int) -> DataFrame:
        """Take the load of a faulty extract back out, and load every later extract again in date order.

        All tables return to their state before that load, with the surrogate keys of that time, so
        the result is that of a run that never saw the extract. Load dates are the days of their
        extracts. Returns this run's report. Should a repeated load fail, the dates before it stay
        loaded and ``run`` goes on with the others; the withdrawn extract is only loaded again when
        ``run`` is given its date.
        """
        later = self.store.withdraw(load_date)
        self._max_keys.clear()
        self._totals.clear()
        return self.run(sources, [key_day(d) for d in later])

    def skip(self, load_date: int, reason: str) -> None:
        """Leave out the extract of a date that will never be complete, so that later ones can load.

        The report shows its loads as failed; the stored report gives ``reason``. Members keep the state of the
        load before. Until a later extract is loaded, ``run`` still loads this one when given its date.
        """
        seq = self.store.skip(load_date)
        self._write_report(load_date, seq, [_Outcome(OBJECT_OF[load], False, error=f"skipped: {reason}") for load in self.options.loads])

    def report(self, run_only: bool = True) -> DataFrame:
        return self.store.read_report(LOAD_REPORT, self.store.run_id if run_only else None)

    def stored_report(self, run_only: bool = False) -> DataFrame:
        return self.store.read_report(STORED_REPORT, self.store.run_id if run_only else None)

    def table(self, name: str, load_date: int | None = None) -> DataFrame:
        """A committed table: the latest, or as it was after the last load of ``load_date``."""
        seq = None
        if load_date is not None:
            seq = max((c.seq for c in self.store.commits if c.load_date <= load_date), default=0)
        return self.store.read(name, _schema(name), seq)

    @contextmanager
    def stored_facts(self, load_date: int) -> Iterator[DataFrame]:
        """The facts as they were after the last load of ``load_date``, read so that joins by order need no shuffle."""
        seq = max((c.seq for c in self.store.commits if c.load_date <= load_date), default=0)
        folder = self.store.folder_of("fact_orders", seq)
        if folder is None:
            yield self.store.empty(FACT_ORDERS)
        else:
            with self.store.buckets("fact_orders", folder, FACT_ORDERS) as facts:
                yield facts

    def set_aside(self) -> DataFrame:
        """The source rows that committed loads set aside, all columns as delivered."""
        folders = sorted({c.folder for c in self.store.commits if c.table_name == "quarantine"})
        columns = list(dict.fromkeys(f.name for s in SOURCE_SCHEMAS.values() for f in s.fields if f.name != "extract_date"))
        rows = self.spark.read.option("mergeSchema", "true").parquet(*[f"{self.store.root}/quarantine/{f}" for f in folders])
        return rows.select("table", "extract_date", "reason", *[c for c in columns if c in rows.columns])

    # -- one load date ------------------------------------------------------------------------
    def load(self, sources: Sources, day: dt.date, stamp: int, present: dict[str, dict[dt.date, int]]) -> None:
        """Load one extract; ``present`` is what ``present_extracts`` finds in ``sources``."""
        latest = self.store.latest_load_date()
        if latest is not None and stamp < latest:
            raise LoadRefused(f"load date {stamp} is earlier than stored load date {latest}")
        opts = self.options
        ext = sources.extract(day)
        seq = self.store.next_seq()
        label = f"v{seq:06d}-{stamp}"
        self._scratch = f"{self.store.root}/_scratch/{label}-{uuid.uuid4().hex[:12]}"
        folders: dict[str, str] = {}
        outcomes: list[_Outcome] = []
        self._validations: list[Validation] = []

        def missing(load: str) -> list[str]:
            return [t for t in SOURCES_OF[load] if day not in present.get(t, {})]

        # The two dimension loads and the calendar of one date are independent: they run as
        # concurrent Spark jobs. The fact load needs both dimensions and runs after them.
        tasks = []
        if "products" in opts.loads:
            tasks.append((OBJECT_PRODUCTS, missing("products"), lambda: self._load_products(ext, stamp, label, folders)))
        if "customers" in opts.loads:
            tasks.append((OBJECT_CUSTOMERS, missing("customers"), lambda: self._load_customers(ext, stamp, label, folders)))
        if "dates" in opts.loads:
            tasks.append((OBJECT_DATES, [], lambda: self._load_dates(label, folders)))
        with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
            results = list(pool.map(lambda t: self._guard(*t), tasks))
        extras = {}
        for (obj, _, _), (out, extra) in zip(tasks, results, strict=True):
            outcomes.append(out)
            extras[obj] = extra
        new_products = extras.get(OBJECT_PRODUCTS)
        new_customers = extras.get(OBJECT_CUSTOMERS)
        dims_ok = all(o.ok for o in outcomes)
        quarantine, facts, keyed = None, None, None
        with ThreadPoolExecutor(max_workers=2) as pool:
            if "facts" in opts.loads and dims_ok:
                rows = max(present[t].get(day, 0) for t in SOURCES_OF["facts"])
                facts, keyed = self._guard(
                    OBJECT_FACTS, missing("facts"), lambda: self._keyed_orders(ext, rows, new_customers, new_products)
                )
            # The set-aside rows of every table are written while the facts load.
            if dims_ok and opts.write_quarantine:
                quarantine = pool.submit(self._guard, "quarantine", [], lambda: self._write_quarantine(label, folders))
            if "facts" in opts.loads:
                if facts is None:
                    facts = _Outcome(OBJECT_FACTS, False, error="skipped: a dimension load of this date failed")
                elif facts.ok:
                    before = facts.seconds
                    facts, _ = self._guard(OBJECT_FACTS, [], lambda: self._load_facts(stamp, label, folders, *keyed))
                    facts.seconds += before
                outcomes.append(facts)
            q_out = quarantine.result()[0] if quarantine is not None else None
        for v in self._validations:
            v.release()
        remove_work(self.spark, self._scratch)  # every job of this load has ended
        committed = all(o.ok for o in outcomes) and (q_out is None or q_out.ok)
        if q_out is not None and not q_out.ok:
            outcomes[-1] = _Outcome(outcomes[-1].obj, False, error=f"set-aside rows not written: {q_out.error}")
        self._write_report(stamp, seq, outcomes)
        if committed:
            self.store.commit(seq, stamp, folders)
            self._max_keys.update(self._pending_max_keys)
            self._totals.update(self._pending_totals)
        self._pending_max_keys = {}
        self._pending_totals = {}
        if not committed:
            raise LoadFailed(f"load date {stamp}: " + "; ".join(f"{o.obj}: {o.error}" for o in outcomes if not o.ok))

    def _guard(self, obj: str, missing_tables: list[str], fn):
        if missing_tables:
            return _Outcome(obj, False, error="missing extract: " + ", ".join(missing_tables)), None
        began = time.monotonic()
        try:
            counts, extra = fn()
            return _Outcome(obj, True, counts, seconds=time.monotonic() - began), extra
        except LoadRefused:
            raise
        except Exception as e:  # a failed load is reported, and its date is not committed
            return _Outcome(obj, False, error=f"{type(e).__name__}: {e}", seconds=time.monotonic() - began), None

    def _validated(self, ext: Sources, table: str, nocase: bool = False, extended: DataFrame | None = None) -> DataFrame:
        """Valid rows of one extract; the set-aside rows are written beside the tables.

        Valid and set-aside rows come from one cached aggregation by key.
        """
        v = Validation(ext.table(table), rule_for(table, nocase), self.options.write_quarantine, extended)
        self._validations.append(v)
        return v.valid()

    def _write_quarantine(self, label: str, folders: dict[str, str]):
        """All set-aside rows of the date in one table, as delivered: the columns of every source table."""
        if self._validations:
            folders["quarantine"] = self.store.write("quarantine", set_aside_rows(self._validations), label)
        return {}, None

    def _sync_dimension(self, table: str, schema: StructType, staged: DataFrame, spec: Scd2Spec, stamp: int, label: str, folders: dict):
        """One type 2 sync, stored as append-only history plus the current rows.

        The snapshot of a dimension is a list of folders: closed versions (one folder per load
        that closed any, never rewritten) and one folder of current versions. A load writes only
        the versions it closes and the new current rows. Restamping rewrites the history, and so
        does ``compact_history``, which a user calls when the folders have become many.
        """
        dim = self.store.read(table, schema)
        stored = self.store.folders_of(table)
        if table not in self._max_keys:
            if stored:
                r = dim.agg(F.max(spec.surrogate_key), F.count(F.lit(1))).collect()[0]
                self._max_keys[table], self._totals[table] = int(r[0] or 0), int(r[1])
            else:
                self._max_keys[table], self._totals[table] = 0, 0
        scratch = f"{self._scratch}/{table}"
        res = scd2_sync(dim, staged, spec, stamp, self.options.restamp_history, self._max_keys[table], scratch)
        history = [f for f in stored if f.endswith("-closed")]
        rewrite_history = self.options.restamp_history
        closed = res.closed.unionByName(res.history) if rewrite_history else res.closed
        closed_obs, current_obs = Observation(f"{table}_{label}_closed"), Observation(f"{table}_{label}_current")
        closed_folder = self.store.write(
            table, closed.observe(closed_obs, *res.count_columns()).drop("action"), f"{label}-closed"
        )
        current_folder = self.store.write(
            table,
            res.current.observe(current_obs, F.count(F.lit(1)).alias("current_rows"), *res.count_columns()).drop("action"),
            f"{label}-current",
        )
        res.release()
        folders[table] = ([] if rewrite_history else history) + [closed_folder, current_folder]
        c, m = closed_obs.get, current_obs.get
        counts = {
            "inserted": int(m[INSERT]),
            "updated": int(c[UPDATE]),
            "deleted": int(c[DELETE]),
            "unchanged": int(m[UNCHANGED]),
            "current_rows": int(m["current_rows"]),
        }
        counts["total_rows"] = self._totals[table] + counts["inserted"] + counts["updated"]
        self._pending_max_keys[table] = self._max_keys[table] + counts["inserted"] + counts["updated"]
        self._pending_totals[table] = counts["total_rows"]
        paths = [f"{self.store.root}/{table}/{f}" for f in folders[table]]
        return counts, self.spark.read.schema(schema).parquet(*paths)

    def _load_products(self, ext: Sources, stamp: int, label: str, folders: dict[str, str]):
        staged = stage_products(
            self._validated(ext, "products"), self._validated(ext, "categories")
        ).drop("extract_date")
        return self._sync_dimension("dim_products", DIM_PRODUCTS, staged, PRODUCT_SPEC, stamp, label, folders)

    def _load_customers(self, ext: Sources, stamp: int, label: str, folders: dict[str, str]):
        nocase = self.options.customers_nocase
        staged = stage_customers(self._validated(ext, "customers", nocase)).drop("extract_date")
        spec = CUSTOMER_SPEC_NOCASE if nocase else CUSTOMER_SPEC
        return self._sync_dimension("dim_customers", DIM_CUSTOMERS, staged, spec, stamp, label, folders)

    def _load_dates(self, label: str, folders: dict[str, str]):
        """Rebuild the calendar, after checking that every stored fact's day is in it.

        If one is not, the load fails and the stored calendar stays.
        """
        o = self.options
        cal = build_dim_dates(self.spark, o.calendar_start, o.calendar_end)
        stored_days = self.store.read("fact_orders", FACT_ORDERS).select("order_date_key").distinct()
        if not fk_violations(stored_days, cal, "order_date_key", "date_key").isEmpty():
            raise RuntimeError("stored facts have order dates outside the new calendar")
        written = Observation(f"dim_dates_{label}")
        folders["dim_dates"] = self.store.write("dim_dates", cal.observe(written, F.count(F.lit(1)).alias("days")), label)
        return {"inserted": int(written.get["days"]), "updated": 0, "deleted": 0}, None

    def compact_history(self, table: str) -> None:
        """Rewrite the closed versions of a dimension into one folder."""
        stored = self.store.folders_of(table)
        closed = [f for f in stored if f.endswith("-closed")]
        if len(closed) < 2:
            return
        seq, stamp = self.store.next_seq(), self.store.latest_load_date()
        rows = self.spark.read.schema(_schema(table)).parquet(*[f"{self.store.root}/{table}/{f}" for f in closed])
        folder = self.store.write(table, rows, f"v{seq:06d}-{stamp}-closed")
        self.store.commit(seq, stamp, {table: [folder, *(f for f in stored if f not in closed)]})

    def _keep_sales(self, merged: DataFrame, staged: DataFrame, dim_products: DataFrame, label: str, folders: dict[str, str]) -> DataFrame:
        """Add what a merge changed to the stored sales summary; returns the changes, with the merged ``rows`` of each."""
        changes = sales_changes(merged)
        scratch = f"{self._scratch}/sales-changes"
        changes.write.mode("errorifexists").parquet(scratch)
        changes = self.spark.read.schema(changes.schema).parquet(scratch)
        if self.store.last_seq("sales_summary") == self.store.last_seq("fact_orders"):
            summary = updated_sales(self.store.read("sales_summary", SALES_SUMMARY), changes, dim_products)
        else:
            first = merge_snapshot(staged.limit(0), staged, self.options.fact_merge, with_old=True)
            summary = updated_sales(self.spark.createDataFrame([], SALES_SUMMARY), sales_changes(first), dim_products)
        folders["sales_summary"] = self.store.write("sales_summary", summary, label)
        return changes

    def _compare_ranges(self, staged: DataFrame, first: int, last: int, label: str, folders: dict[str, str]) -> tuple[DataFrame | None, int]:
        """Store the checksums of the staged facts and compare them with those of the stored facts, if these have any.

        Returns the compared ranges and their width in bits, which never shrinks and is the end of the folder's name.
        """
        earlier = self.store.folder_of("fact_ranges")
        if self.store.last_seq("fact_ranges") != self.store.last_seq("fact_orders"):
            earlier = None
        bits = max(range_bits(first, last), _bits_of(earlier))
        folders["fact_ranges"] = self.store.write("fact_ranges", range_sums(staged, "order_id", bits), f"{label}-{bits}")
        return (self._compared_folders(earlier, folders["fact_ranges"]) if earlier else None), bits

    def _compared_folders(self, earlier: str, later: str) -> DataFrame:
        before, after = (self.store.read_uncommitted("fact_ranges", f, RANGE_SUMS) for f in (earlier, later))
        wider = _bits_of(later) - _bits_of(earlier)
        return compared_ranges(widened(before, wider) if wider else before, after)

    def compared_fact_ranges(self, before: int, after: int) -> DataFrame:
        """The ranges of orders whose facts differ between two load dates, the earlier one first."""
        seqs = [max(c.seq for c in self.store.commits if c.load_date <= d) for d in (before, after)]
        return self._compared_folders(*(self.store.folder_of("fact_ranges", seq) for seq in seqs))

    def _buckets(self, rows: int, stored: int | None) -> int:
        """Buckets for a snapshot of about ``rows`` facts: those stored already, unless the table has outgrown them."""
        wanted = max(self.spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_BUCKET))
        return stored if stored and stored <= 2 * wanted and wanted <= 2 * stored else wanted

    def _keyed_orders(self, ext: Sources, rows: int, dim_customers: DataFrame | None, dim_products: DataFrame | None):
        """Valid orders and lines of one extract with their customer and product keys, dealt out as facts are stored.

        Keys are looked up first, so that each line is shuffled once for all that follows: validation, the
        join with its order, and storage.
        """
        if dim_customers is None:
            dim_customers = self.store.read("dim_customers", DIM_CUSTOMERS)
        if dim_products is None:
            dim_products = self.store.read("dim_products", DIM_PRODUCTS)
        buckets = self._buckets(rows, buckets_of(self.store.folder_of("fact_orders"), "order_id"))
        headers = self._validated(ext, "order_headers", extended=keyed_headers(ext.order_headers, dim_customers, buckets))
        details = self._validated(ext, "order_details", extended=keyed_details(ext.order_details, dim_products, buckets))
        return {}, (headers, details, dim_products, buckets)

    def _load_facts(self, stamp: int, label: str, folders: dict[str, str], headers: DataFrame, details: DataFrame, dim_products: DataFrame, buckets: int):
        o = self.options
        # The staged facts are written once. Lines of orders outside the calendar are counted in
        # that write's final stage (exactly once, even when tasks are retried). Under the mirror
        # rule (null-safe, deletes on) the table after the merge is exactly the staged facts, so
        # that write is the new snapshot and the merge join only counts actions. Otherwise the
        # staged facts go to a scratch folder and the merged rows are written from the join.
        # All of them are stored by order, so that a merge shuffles neither side.
        mirror = o.fact_merge.null_safe and o.fact_merge.delete_missing
        if o.keep_sales and not mirror:
            raise ValueError("the sales summary is kept for mirrored facts only")
        earlier = self.store.folder_of("fact_orders")
        stored_buckets = buckets_of(earlier, "order_id")
        flagged = keyed_fact_orders(details, headers, o.calendar_start, o.calendar_end)
        staged_obs = Observation(f"staged_{label}")
        outside = F.coalesce(F.sum(F.when(~F.col("in_calendar"), 1).otherwise(0)), F.lit(0))
        staged_rows = flagged.observe(
            staged_obs, outside.alias("outside_calendar"), F.min("order_id").alias("first"), F.max("order_id").alias("last")
        ).filter(F.col("in_calendar")).drop("in_calendar")
        target = self.store.read("fact_orders", FACT_ORDERS)
        if mirror:
            folder = self.store.write_buckets("fact_orders", staged_rows, label, "order_id", buckets)
            m = {x: 0 for x in (INSERT, UPDATE, DELETE, UNCHANGED)}
            with ExitStack() as open_:
                staged = open_.enter_context(self.store.buckets("fact_orders", folder, FACT_ORDERS))
                spec = o.fact_merge
                if stored_buckets == buckets:
                    target = open_.enter_context(self.store.buckets("fact_orders", earlier, FACT_ORDERS))
                    spec = replace(spec, stored_by="order_id")
                compared, to_merge = None, staged
                if o.skip_unchanged:
                    seen = staged_obs.get
                    compared, bits = self._compare_ranges(staged, seen["first"] or 0, seen["last"] or 0, label, folders)
                if compared is not None:
                    target, to_merge = (rows_in_changed_ranges(t, "order_id", bits, compared) for t in (target, staged))
                merged = merge_snapshot(target, to_merge, spec, with_old=o.keep_sales)
                if o.keep_sales:
                    merged = self._keep_sales(merged, staged, dim_products, label, folders)
                actions = merged.groupBy("action").agg(F.sum("rows").alias("rows") if o.keep_sales else F.count("*").alias("rows"))
                if compared is not None:
                    skipped = compared.filter("NOT changed").agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"))
                    actions = actions.unionByName(skipped.select(F.lit(UNCHANGED).alias("action"), "rows"))
                for r in actions.collect():
                    m[r["action"]] += int(r["rows"])
            folders["fact_orders"] = folder
        else:
            scratch = self._scratch.removeprefix(f"{self.store.root}/")
            folder = self.store.write_buckets(scratch, staged_rows, "staged", "order_id", buckets)
            with ExitStack() as open_:
                staged = open_.enter_context(self.store.buckets(scratch, folder, FACT_ORDERS))
                if stored_buckets == buckets:
                    target = open_.enter_context(self.store.buckets("fact_orders", earlier, FACT_ORDERS))
                else:
                    target = target.repartition(buckets, "order_id")
                classified = merge_snapshot(target, staged, replace(o.fact_merge, stored_by="order_id"))
                obs = Observation(f"fact_orders_{label}")
                a = F.col("action")
                observed = classified.observe(
                    obs,
                    *[F.coalesce(F.sum(F.when(a == x, 1).otherwise(0)), F.lit(0)).alias(x) for x in (INSERT, UPDATE, DELETE, UNCHANGED)],
                )
                rows = merged_rows(observed, o.fact_merge)
                folders["fact_orders"] = self.store.write_buckets("fact_orders", rows, label, "order_id", buckets)
                m = obs.get
        counts = {
            "inserted": int(m[INSERT]),
            "updated": int(m[UPDATE]),
            "deleted": int(m[DELETE]),
            "unchanged": int(m[UNCHANGED]),
            "total_rows": int(m[INSERT]) + int(m[UPDATE]) + int(m[UNCHANGED]),
            "outside_calendar": int(staged_obs.get["outside_calendar"]),
        }
        return counts, None

    def _write_report(self, stamp: int, seq: int, outcomes: list[_Outcome]) -> None:
        rows = []
        for o in outcomes:
            if o.obj == OBJECT_DATES:
                status = DATES_OK if o.ok else DATES_FAILED
            else:
                status = SYNC_OK if o.ok else SYNC_FAILED
            c = o.counts
            rows.append(
                (
                    stamp, o.obj, status,
                    c.get("inserted"), c.get("updated"), c.get("deleted"), c.get("unchanged"),
                    c.get("total_rows"), c.get("current_rows"), c.get("outside_calendar"),
                    o.error, o.seconds, seq, self.store.run_id,
                )
            )
        self.store.append_report(self.spark.createDataFrame(rows, STORED_REPORT))


def present_extracts(sources: Sources, tables: list[str]) -> dict[str, dict[dt.date, int]]:
    """Which extract dates each table holds, and how many rows of each, from one small aggregation."""
    if not tables:
        return {}
    counts = [
        sources.table(t).filter("extract_date IS NOT NULL").groupBy("extract_date").count().select(F.lit(t).alias("t"), "*") for t in tables
    ]
    out: dict[str, dict[dt.date, int]] = {t: {} for t in tables}
    for r in reduce(DataFrame.unionByName, counts).collect():
        out[r["t"]][r["extract_date"]] = r["count"]
    return out


def _bits_of(folder: str | None) -> int:
    """How wide the ranges of a folder of checksums are."""
    return int(folder.rsplit("-", 1)[1]) if folder else 0


def _schema(name: str) -> StructType:
    return {
        "dim_products": DIM_PRODUCTS,
        "dim_customers": DIM_CUSTOMERS,
        "dim_dates": DIM_DATES,
        "fact_orders": FACT_ORDERS,
        "sales_summary": SALES_SUMMARY,
        "fact_ranges": RANGE_SUMS,
    }[name]


def refresh_warehouse(
    spark: SparkSession,
    sources: Sources,
    warehouse: str,
    dates: list[dt.date] | None = None,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Load every extract (or ``dates``) in ascending order into the warehouse at ``warehouse``.

    Starts from whatever the warehouse folder has committed (empty when new) and returns this
    run's report: one row per load date and load.
    """
    return WarehouseLoader(spark, warehouse, options).run(sources, dates)
