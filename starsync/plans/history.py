"""Queries over the product and customer history dimensions.

Every function takes the Spark session and the folder of source extracts, runs the loads it
needs into a fresh warehouse folder and reads the stored snapshots back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsync.operators.changes import UNCHANGED, rows_not_in
from starsync.operators.late import insert_late_snapshot
from starsync.operators.scd2 import Scd2Spec, classify_members, current_rows, scd2_sync, valid_on
from starsync.plans.refresh import (
    OBJECT_CUSTOMERS,
    OBJECT_PRODUCTS,
    LoadOptions,
    WarehouseLoader,
)
from starsync.plans.runs import CUSTOMER_LOADS, PRODUCT_LOADS, run_loads, source_dates
from starsync.plans.staging import stage_customers, stage_products
from starsync.plans.star import (
    CUSTOMER_SPEC,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    PRODUCT_SPEC,
    day_key,
)
from starsync.session import new_work_dir
from starsync.sources.extracts import Sources, read_sources
from starsync.sources.validate import rule_for, valid_rows


def staged_products(sources: Sources) -> DataFrame:
    """``stage_products`` of every extract (keeps ``extract_date``)."""
    return stage_products(
        valid_rows(sources.products, rule_for("products")),
        valid_rows(sources.categories, rule_for("categories")),
    )


def staged_customers(sources: Sources, nocase: bool = False) -> DataFrame:
    """``stage_customers`` of every extract (keeps ``extract_date``)."""
    return stage_customers(valid_rows(sources.customers, rule_for("customers", nocase)))


def stage_products_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product extract conformed to dimension shape: category name added, names bounded."""
    return staged_products(read_sources(spark, source_dir))


def stage_customers_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer extract conformed: id fixed at five characters, other text bounded."""
    return staged_customers(read_sources(spark, source_dir))


# -- whole histories -----------------------------------------------------------------------
def load_dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product history (type 2) after loading every extract in date order."""
    return run_loads(spark, source_dir, "products", PRODUCT_LOADS, reuse=False).table("dim_products")


def load_dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer history (type 2) after loading every extract in date order."""
    return run_loads(spark, source_dir, "customers", CUSTOMER_LOADS, reuse=False).table("dim_customers")


def load_dim_products_restamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product history where closing a product also restamps its earlier versions' end date."""
    opts = LoadOptions(loads=("products",), restamp_history=True)
    return run_loads(spark, source_dir, "products-restamp", opts, reuse=False).table("dim_products")


def load_dim_customers_restamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer history where closing a customer also restamps its earlier versions' end date."""
    opts = LoadOptions(loads=("customers",), restamp_history=True)
    return run_loads(spark, source_dir, "customers-restamp", opts, reuse=False).table("dim_customers")


def load_dim_customers_nocase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer history comparing text without letter case and trailing blanks."""
    opts = LoadOptions(loads=("customers",), customers_nocase=True)
    return run_loads(spark, source_dir, "customers-nocase", opts, reuse=False).table("dim_customers")


# -- reads of a finished history -------------------------------------------------------------
def _finished(spark: SparkSession, source_dir: str, what: str) -> DataFrame:
    """A finished dimension, from a warehouse already loaded in this application if there is one."""
    loads = PRODUCT_LOADS if what == "products" else CUSTOMER_LOADS
    return run_loads(spark, source_dir, what, loads).table(f"dim_{what}")


def current_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The live version of every product."""
    return current_rows(_finished(spark, source_dir, "products"))


def current_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The live version of every customer."""
    return current_rows(_finished(spark, source_dir, "customers"))


def dim_products_as_of(spark: SparkSession, source_dir: str, day: int = 20000105) -> DataFrame:
    """Product versions valid on ``day`` (``yyyymmdd``)."""
    return valid_on(_finished(spark, source_dir, "products"), day)


def dim_customers_as_of(spark: SparkSession, source_dir: str, day: int = 20000104) -> DataFrame:
    """Customer versions valid on ``day`` (``yyyymmdd``)."""
    return valid_on(_finished(spark, source_dir, "customers"), day)


def order_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product history by business key, versions of one product by surrogate key."""
    return _finished(spark, source_dir, "products").orderBy("product_id", "product_key")


def dim_products_in_category(spark: SparkSession, source_dir: str, category: str = "Seafood") -> DataFrame:
    """Every product version whose category name equals ``category`` exactly."""
    return _finished(spark, source_dir, "products").filter(F.col("product_category_name") == F.lit(category))


def restamp_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions whose end date differs between the default closing rule and restamping."""
    default = _finished(spark, source_dir, "products").select("product_key", "product_id", "end_date")
    restamped = load_dim_products_restamp(spark, source_dir).select(
        "product_key", F.col("end_date").alias("restamped_end_date")
    )
    return default.join(restamped, "product_key").filter(
        ~F.col("end_date").eqNullSafe(F.col("restamped_end_date"))
    ).select("product_key", "product_id", "end_date", "restamped_end_date")


# -- what each load did ------------------------------------------------------------------------
def _loads_of(loader: WarehouseLoader, table: str) -> list[tuple[int, int]]:
    """(seq, load_date) of each committed load of ``table``, in order."""
    return sorted({(c.seq, c.load_date) for c in loader.store.commits if c.table_name == table})


def _before(loader: WarehouseLoader, table: str, schema, seq: int) -> DataFrame:
    return loader.store.read(table, schema, seq - 1)


def _per_load(loader, table, schema, staged_all, fn) -> DataFrame:
    parts = []
    for seq, load_date in _loads_of(loader, table):
        day = dt.datetime.strptime(str(load_date), "%Y%m%d").date()
        staged = staged_all.filter(F.col("extract_date") == F.lit(day)).drop("extract_date")
        parts.append(fn(_before(loader, table, schema, seq), staged, load_date))
    return reduce(DataFrame.unionByName, parts)


def _classified(loader, table, schema, staged_all, spec: Scd2Spec) -> DataFrame:
    def one(prev, staged, load_date):
        return classify_members(prev, staged, spec).filter(F.col("action") != UNCHANGED).select(
            F.lit(load_date).cast("int").alias("load_date"), *spec.business_keys, "action"
        )

    return _per_load(loader, table, schema, staged_all, one)


def classify_product_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product load: each product inserted, updated or deleted."""
    sources = read_sources(spark, source_dir)
    loader = run_loads(spark, source_dir, "products", PRODUCT_LOADS, sources=sources)
    return _classified(loader, "dim_products", DIM_PRODUCTS, staged_products(sources), PRODUCT_SPEC)


def classify_customer_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer load: each customer inserted, updated or deleted."""
    sources = read_sources(spark, source_dir)
    loader = run_loads(spark, source_dir, "customers", CUSTOMER_LOADS, sources=sources)
    return _classified(loader, "dim_customers", DIM_CUSTOMERS, staged_customers(sources), CUSTOMER_SPEC)


_PRODUCT_ROW = ["product_id", "product_name", "product_category_id", "product_category_name"]


def _product_set_difference(spark: SparkSession, source_dir: str, staged_first: bool) -> DataFrame:
    sources = read_sources(spark, source_dir)
    loader = run_loads(spark, source_dir, "products", PRODUCT_LOADS, sources=sources)
    staged_all = staged_products(sources)
    parts = []
    for seq, load_date in _loads_of(loader, "dim_products"):
        day = F.to_date(F.lit(str(load_date)), "yyyyMMdd")
        staged = staged_all.filter(F.col("extract_date") == day)
        current = current_rows(_before(loader, "dim_products", DIM_PRODUCTS, seq))
        diff = rows_not_in(staged, current, _PRODUCT_ROW) if staged_first else rows_not_in(current, staged, _PRODUCT_ROW)
        parts.append(diff.select(day.alias("extract_date"), *_PRODUCT_ROW))
    return reduce(DataFrame.unionByName, parts)


def product_rows_added_or_changed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per load: staged product rows with no identical current row (new and changed rows)."""
    return _product_set_difference(spark, source_dir, staged_first=True)


def product_rows_removed_or_changed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per load: current product rows with no identical staged row (deleted and changed rows)."""
    return _product_set_difference(spark, source_dir, staged_first=False)


def _last_product_sync(spark: SparkSession, source_dir: str):
    """The product sync of the last extract, applied to the history of the earlier ones."""
    sources = read_sources(spark, source_dir)
    dates = source_dates(sources)
    loader = run_loads(spark, source_dir, "products", PRODUCT_LOADS, dates=dates[:-1], sources=sources)
    last = dates[-1]
    staged = staged_products(sources).filter(F.col("extract_date") == F.lit(last)).drop("extract_date")
    return scd2_sync(loader.table("dim_products"), staged, PRODUCT_SPEC, day_key(last))


def scd2_expire_changed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current product rows that the last extract changes, as they are after closing."""
    return _last_product_sync(spark, source_dir).expired


def scd2_insert_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The versions the last extract opens, numbered after the largest stored key."""
    return _last_product_sync(spark, source_dir).opened


def scd2_close_deleted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current product rows missing from the last extract, as they are after closing."""
    return _last_product_sync(spark, source_dir).closed_deleted


# -- load statistics and invariants ----------------------------------------------------------
def dim_change_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per load and dimension: members inserted, updated, deleted, unchanged; rows after."""
    loader = run_loads(spark, source_dir, "dims", LoadOptions(loads=("products", "customers")))
    rep = loader.stored_report(run_only=True).filter(F.col("object").isin(OBJECT_PRODUCTS, OBJECT_CUSTOMERS))
    return rep.select(
        "load_date",
        F.when(F.col("object") == OBJECT_PRODUCTS, "dim_products").otherwise("dim_customers").alias("dimension"),
        "inserted",
        "updated",
        "deleted",
        "unchanged",
        "total_rows",
        "current_rows",
    )


def overlapping_versions(dim: DataFrame, business_keys: list[str]) -> DataFrame:
    """Per business key, the number of version pairs whose validity ranges share a day.

    A sweep over start and end events per key (ends before starts on the same day, because
    the end day is excluded); at each start, the versions still open are the ones it overlaps.
    Versions that start and end on the same day are valid on no day and are skipped.
    """
    v = dim.filter(F.col("end_date").isNull() | (F.col("end_date") > F.col("start_date")))
    starts = v.select(*business_keys, F.col("start_date").alias("at"), F.lit(1).alias("kind"), F.lit(1).alias("delta"))
    ends = v.filter(F.col("end_date").isNotNull()).select(
        *business_keys, F.col("end_date").alias("at"), F.lit(0).alias("kind"), F.lit(-1).alias("delta")
    )
    w = Window.partitionBy(*business_keys).orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    ev = starts.unionByName(ends).withColumn("open_after", F.sum("delta").over(w))
    return ev.filter(F.col("kind") == 1).groupBy(*business_keys).agg(
        F.sum(F.col("open_after") - 1).alias("pairs")
    )


def history_checks(dim: DataFrame, spec: Scd2Spec, last_stage: DataFrame, name: str) -> DataFrame:
    """Violations of the history invariants, one row per rule (all rules, also at zero)."""
    bk = list(spec.business_keys)
    row = [*bk, *spec.tracked]
    cur = current_rows(dim, spec)

    def rule(rule_name: str, df: DataFrame, expr) -> DataFrame:
        return df.agg(F.coalesce(expr, F.lit(0)).cast("bigint").alias("violations")).select(
            F.lit(name).alias("dimension"), F.lit(rule_name).alias("rule"), "violations"
        )

    per_key = dim.groupBy(*bk).agg(F.sum(F.col(spec.current_col)).alias("n_current"))
    per_sk = dim.groupBy(spec.surrogate_key).agg(F.count(F.lit(1)).alias("n"))
    flag_bad = ((F.col(spec.current_col) == 1) & F.col(spec.end_col).isNotNull()) | (
        (F.col(spec.current_col) == 0) & F.col(spec.end_col).isNull()
    )
    parts = [
        rule("many_current", per_key, F.sum(F.when(F.col("n_current") > 1, 1).otherwise(0))),
        rule("overlap", overlapping_versions(dim, bk), F.sum("pairs")),
        rule("flag", dim, F.sum(F.when(flag_bad, 1).otherwise(0))),
        rule("key_reused", per_sk, F.sum(F.when(F.col("n") > 1, 1).otherwise(0))),
        rule("current_not_staged", rows_not_in(cur, last_stage, row), F.count(F.lit(1))),
        rule("staged_not_current", rows_not_in(last_stage, cur, row), F.count(F.lit(1))),
    ]
    return reduce(DataFrame.unionByName, parts)


def dim_history_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invariant violations of both finished history dimensions, per rule."""
    sources = read_sources(spark, source_dir)
    last = source_dates(sources)[-1]
    loader = run_loads(spark, source_dir, "dims", LoadOptions(loads=("products", "customers")), sources=sources)
    sp = staged_products(sources).filter(F.col("extract_date") == F.lit(last)).drop("extract_date")
    sc = staged_customers(sources).filter(F.col("extract_date") == F.lit(last)).drop("extract_date")
    return history_checks(loader.table("dim_products"), PRODUCT_SPEC, sp, "dim_products").unionByName(
        history_checks(loader.table("dim_customers"), CUSTOMER_SPEC, sc, "dim_customers")
    )


# -- extracts that arrive late -------------------------------------------------------------
def late_product_extract(spark: SparkSession, source_dir: str, late: dt.date = dt.date(2000, 1, 4)) -> DataFrame:
    """The product history when the extract of ``late`` only arrives after all later ones were loaded."""
    return _with_late_extract(spark, source_dir, late, "dim_products", PRODUCT_LOADS, PRODUCT_SPEC, staged_products)


def late_customer_extract(spark: SparkSession, source_dir: str, late: dt.date = dt.date(2000, 1, 4)) -> DataFrame:
    """The customer history when the extract of ``late`` only arrives after all later ones were loaded."""
    return _with_late_extract(spark, source_dir, late, "dim_customers", CUSTOMER_LOADS, CUSTOMER_SPEC, staged_customers)


def _with_late_extract(
    spark: SparkSession, source_dir: str, late: dt.date, table: str, loads: LoadOptions, spec: Scd2Spec, stage: Callable[[Sources], DataFrame]
) -> DataFrame:
    sources = read_sources(spark, source_dir)
    on_time = [d for d in source_dates(sources) if d != late]
    dim = run_loads(spark, source_dir, f"late-{table}", loads, on_time, sources).table(table)
    staged = stage(sources.extract(late)).drop("extract_date")
    return insert_late_snapshot(dim, staged, spec, day_key(late), day_key(min(d for d in on_time if d > late)), new_work_dir(spark, "late-keys"))
