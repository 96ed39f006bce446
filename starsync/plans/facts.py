"""Queries over the fact mirror: staging, the merge of the last load, and the finished facts."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsync.functions.conform import fixed_string
from starsync.operators.changes import DELETE, INSERT, UPDATE
from starsync.operators.keys import fk_violations, same_key
from starsync.operators.merge import MergeSpec, merge_snapshot
from starsync.plans import staging
from starsync.plans.calendar import build_dim_dates
from starsync.plans.refresh import OBJECT_FACTS, LoadOptions, WarehouseLoader
from starsync.plans.runs import CUSTOMER_LOADS, PRODUCT_LOADS, run_loads, source_dates
from starsync.plans.star import (
    CALENDAR_END,
    CALENDAR_START,
    FACT_KEYS,
    FACT_MEASURES,
    FACT_MERGE,
    day_key,
)
from starsync.session import materialize
from starsync.sources.extracts import Sources, read_sources
from starsync.sources.validate import CUSTOMER_ID_WIDTH, rule_for, valid_rows


def _valid(sources: Sources, table: str, day: dt.date | None = None) -> DataFrame:
    df = sources.table(table)
    if day is not None:
        df = df.filter(F.col("extract_date") == F.lit(day))
    return valid_rows(df, rule_for(table))


def _staged_facts(sources: Sources, day: dt.date, loader: WarehouseLoader, load_date: int | None = None, versions: str = "latest") -> DataFrame:
    """The staged facts of extract ``day`` with the dimensions as of load ``load_date``."""
    return staging.stage_fact_orders(
        _valid(sources, "order_details", day),
        _valid(sources, "order_headers", day),
        loader.table("dim_customers", load_date),
        loader.table("dim_products", load_date),
        versions=versions,
    ).drop("extract_date")


# -- the finished fact table -----------------------------------------------------------------
def sync_fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact table after mirroring every extract's order lines in date order."""
    return run_loads(spark, source_dir, "facts", reuse=False).table("fact_orders")


def sync_fact_orders_keep_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts merged from partial feeds: inserts and updates, never deletes."""
    opts = LoadOptions(fact_merge=MergeSpec(FACT_KEYS, FACT_MEASURES, delete_missing=False))
    return run_loads(spark, source_dir, "facts-keep", opts, reuse=False).table("fact_orders")


def sync_fact_orders_null_blind(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts merged with a comparison that ignores changes to or from null."""
    opts = LoadOptions(fact_merge=MergeSpec(FACT_KEYS, FACT_MEASURES, null_safe=False))
    return run_loads(spark, source_dir, "facts-nullblind", opts, reuse=False).table("fact_orders")


def fact_change_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fact load: rows inserted, updated, deleted and unchanged, and rows stored after."""
    loader = run_loads(spark, source_dir, "facts")
    return loader.stored_report(run_only=True).filter(F.col("object") == OBJECT_FACTS).select(
        "load_date", "inserted", "updated", "deleted", "unchanged", F.col("total_rows").alias("rows_after")
    )


def calendar_fk_violations(
    spark: SparkSession, source_dir: str, start: dt.date = dt.date(1998, 1, 1), end: dt.date = dt.date(1999, 12, 31)
) -> DataFrame:
    """Stored facts whose day key a narrower calendar (``start`` to ``end``) does not hold."""
    facts = run_loads(spark, source_dir, "facts").table("fact_orders")
    return fk_violations(facts, build_dim_dates(spark, start, end), "order_date_key", "date_key")


def warehouse_readout(spark: SparkSession, source_dir: str) -> DataFrame:
    """The finished star schema as one wide row per fact."""
    loader = run_loads(spark, source_dir, "facts")
    f = loader.table("fact_orders")
    p = loader.table("dim_products").select("product_key", "product_id", "product_name", "product_category_name")
    c = loader.table("dim_customers").select("customer_key", "customer_id", "customer_name", "customer_country")
    d = loader.table("dim_dates").select(F.col("date_key").alias("order_date_key"), "usa_date_name")
    return (
        f.join(p, "product_key")
        .join(c, "customer_key")
        .join(d, "order_date_key")
        .select(
            "order_id",
            F.col("order_date_key").alias("date_key"),
            "usa_date_name",
            "customer_id",
            "customer_name",
            "customer_country",
            "product_id",
            "product_name",
            "product_category_name",
            F.col("actual_order_unit_price").alias("unit_price"),
            F.col("actual_order_quantity").alias("quantity"),
        )
    )


# -- staging of the last extract -----------------------------------------------------------------
def stage_fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The last extract's fact rows, with the dimensions after every load."""
    sources = read_sources(spark, source_dir)
    last = source_dates(sources)[-1]
    loader = run_loads(spark, source_dir, "dims", LoadOptions(loads=("products", "customers")), sources=sources)
    return _staged_facts(sources, last, loader)


def stage_fact_orders_all_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact staging joined to every version of customer and product, not only the latest."""
    sources = read_sources(spark, source_dir)
    last = source_dates(sources)[-1]
    loader = run_loads(spark, source_dir, "dims", LoadOptions(loads=("products", "customers")), sources=sources)
    return _staged_facts(sources, last, loader, versions="all")


def join_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each valid line of the last extract with its order's customer id and order date."""
    sources = read_sources(spark, source_dir)
    last = source_dates(sources)[-1]
    return staging.join_order_lines(
        _valid(sources, "order_details", last), _valid(sources, "order_headers", last)
    ).drop("extract_date")


def lookup_product_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each valid line of the last extract with the latest surrogate key of its product."""
    sources = read_sources(spark, source_dir)
    last = source_dates(sources)[-1]
    dim = run_loads(spark, source_dir, "products", PRODUCT_LOADS, sources=sources).table("dim_products")
    return staging.lookup_product_keys(_valid(sources, "order_details", last), dim).select(
        "order_id", "product_id", "product_key"
    )


def lookup_customer_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each valid order of the last extract with the latest surrogate key of its customer."""
    sources = read_sources(spark, source_dir)
    last = source_dates(sources)[-1]
    dim = run_loads(spark, source_dir, "customers", CUSTOMER_LOADS, sources=sources).table("dim_customers")
    return staging.lookup_customer_keys(_valid(sources, "order_headers", last), dim).select(
        "order_id", "customer_id", "customer_key"
    )


def order_date_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each valid order of the last extract with its calendar day key, if the calendar has it."""
    sources = read_sources(spark, source_dir)
    last = source_dates(sources)[-1]
    return staging.order_date_keys(_valid(sources, "order_headers", last)).select("order_id", "order_date_key")


# -- the last fact merge ---------------------------------------------------------------------
def _last_merge(spark: SparkSession, source_dir: str, columns: tuple[str, ...], action: str | None = None) -> DataFrame:
    """Stored facts before the last load against the last extract's staged facts: the keys with one action, or all.

    A mirror stores the facts it staged as they are, by order. So both sides are read from there and meet
    without being shuffled.
    """
    sources = read_sources(spark, source_dir)
    dates = source_dates(sources)
    loader = run_loads(spark, source_dir, "facts", sources=sources)
    before = day_key(dates[-2]) if len(dates) > 1 else 0
    with loader.stored_facts(before) as target, loader.stored_facts(day_key(dates[-1])) as staged:
        merged = merge_snapshot(target, staged, replace(FACT_MERGE, stored_by="order_id"))
        return materialize((merged.filter(F.col("action") == action) if action else merged).select(*columns), "merged-facts")


def classify_fact_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact key of the last merge with its action."""
    return _last_merge(spark, source_dir, (*FACT_KEYS, "action"))


def merge_insert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact rows the last load inserts."""
    return _last_merge(spark, source_dir, (*FACT_KEYS, *FACT_MEASURES), INSERT)


def merge_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact rows the last load updates, as they stand after the update."""
    return _last_merge(spark, source_dir, (*FACT_KEYS, *FACT_MEASURES), UPDATE)


def merge_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored fact rows the last load deletes, with their stored measures."""
    return _last_merge(spark, source_dir, (*FACT_KEYS, *FACT_MEASURES), DELETE)


# -- lines that do not make it -------------------------------------------------------------------
DROP_REASONS = ("no_order", "no_customer", "no_product", "no_date", "outside_calendar")


def dropped_lines(
    details: DataFrame,
    headers: DataFrame,
    dim_customers: DataFrame,
    dim_products: DataFrame,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
) -> DataFrame:
    """Valid order lines that fact staging drops, each with the first reason that applies.

    The rows may come from any number of extracts. A member counts from the load date of its first version
    on, so the finished dimensions answer for every earlier load.
    """
    h = headers.select(
        "extract_date",
        "order_id",
        fixed_string("customer_id", CUSTOMER_ID_WIDTH).alias("customer_id"),
        "order_date",
        F.lit(True).alias("has_order"),
    )
    # Orders without a customer need no lookup, and would all meet in one task of the join.
    since = _known_since(dim_customers, "customer_id", "customer_since").withColumnRenamed("customer_id", "member")
    known = h.filter(F.col("customer_id").isNotNull()).join(since, same_key(["customer_id"], ["member"]), "left").drop("member")
    h = known.unionByName(h.filter(F.col("customer_id").isNull()), allowMissingColumns=True)
    lines = details.select("extract_date", "order_id", "product_id").join(h, ["extract_date", "order_id"], "left")
    lines = lines.join(_known_since(dim_products, "product_id", "product_since"), "product_id", "left")
    loaded = F.date_format("extract_date", "yyyyMMdd").cast("int")
    reason = (
        F.when(F.col("has_order").isNull(), "no_order")
        .when(~F.coalesce(F.col("customer_since") <= loaded, F.lit(False)), "no_customer")
        .when(~F.coalesce(F.col("product_since") <= loaded, F.lit(False)), "no_product")
        .when(F.col("order_date").isNull(), "no_date")
        .when(~staging.in_calendar("order_date", start, end), "outside_calendar")
    )
    return lines.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def _known_since(dim: DataFrame, member: str, since: str) -> DataFrame:
    """The load date of each member's first version, stored so that a join can broadcast it or split hot members."""
    return materialize(dim.groupBy(member).agg(F.min("start_date").alias(since)), since.replace("_", "-"))


def dropped_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per extract: valid order lines dropped by fact staging, counted by first reason."""
    sources = read_sources(spark, source_dir)
    loader = run_loads(spark, source_dir, "dims", LoadOptions(loads=("products", "customers")), sources=sources)
    dropped = dropped_lines(
        _valid(sources, "order_details"), _valid(sources, "order_headers"), loader.table("dim_customers"), loader.table("dim_products")
    )
    return dropped.groupBy("extract_date", "reason").agg(F.count(F.lit(1)).alias("lines"))


# -- reports over the finished star --------------------------------------------------------------
def sales_by_month_and_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, quantity and lines per calendar month and product category of the finished facts.

    The facts are first reduced to (month, product key) with map-side partial aggregation, so
    the joins to the product history and the calendar see aggregated rows, not every line.
    Revenue is price times quantity; a line with a null measure adds nothing to the sums.
    """
    loader = run_loads(spark, source_dir, "facts")
    f = loader.table("fact_orders")
    per_product = f.groupBy(
        (F.col("order_date_key") / 100).cast("int").alias("month_key"), "product_key"
    ).agg(
        F.sum(F.col("actual_order_unit_price") * F.col("actual_order_quantity")).alias("revenue"),
        F.sum("actual_order_quantity").alias("quantity"),
        F.count(F.lit(1)).alias("lines"),
    )
    p = loader.table("dim_products").select("product_key", "product_category_name")
    months = loader.table("dim_dates").select("month_key", "month_name").distinct()
    return (
        per_product.join(p, "product_key")
        .groupBy("month_key", "product_category_name")
        .agg(
            F.sum("lines").cast("bigint").alias("lines"),
            F.sum("quantity").cast("bigint").alias("quantity"),
            F.sum("revenue").cast("decimal(38,4)").alias("revenue"),
        )
        .join(months, "month_key")
        .select("month_key", "month_name", "product_category_name", "lines", "quantity", "revenue")
    )


def fact_history_as_of(spark: SparkSession, source_dir: str, load_date: int = 20000104) -> DataFrame:
    """The fact rows as they were stored after the latest load on or before ``load_date``."""
    return run_loads(spark, source_dir, "facts").table("fact_orders", load_date)


def calendar_with_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored calendar, with the number of stored fact rows of each day; raises if a fact lacks its day."""
    loader = run_loads(spark, source_dir, "facts")
    days = loader.table("dim_dates")
    per_day = materialize(loader.table("fact_orders").groupBy("order_date_key").agg(F.count(F.lit(1)).alias("fact_rows")), "facts-per-day")
    if not fk_violations(per_day, days, "order_date_key", "date_key").isEmpty():
        raise RuntimeError("stored facts have order dates outside the calendar")
    counted = days.join(per_day, days["date_key"] == per_day["order_date_key"], "left").drop("order_date_key")
    return counted.withColumn("fact_rows", F.coalesce("fact_rows", F.lit(0)).cast("bigint"))


def customer_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, revenue and first and last order day of each customer, over all versions of the customer.

    Facts are summed by order first, so a customer with very many lines is small in the join.
    """
    loader = run_loads(spark, source_dir, "facts")
    customers = loader.table("dim_customers")
    value = F.coalesce(F.col("actual_order_unit_price") * F.col("actual_order_quantity"), F.lit(0))
    orders = loader.table("fact_orders").groupBy("customer_key", "order_id").agg(
        F.sum(value).alias("revenue"), F.min("order_date_key").alias("first_day"), F.max("order_date_key").alias("last_day")
    )
    sold = orders.join(customers.select("customer_key", "customer_id"), "customer_key").groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.min("first_day").alias("first_order_date_key"),
        F.max("last_day").alias("last_order_date_key"),
    )
    shown = ["customer_name", "customer_city", "customer_country", "is_current"]
    latest = customers.groupBy("customer_id").agg(F.max(F.struct("customer_key", *shown)).alias("v"))
    return latest.join(sold, "customer_id", "left").select(
        "customer_id",
        *[F.col(f"v.{c}").alias(c) for c in shown],
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,4)").alias("revenue"),
        "first_order_date_key",
        "last_order_date_key",
    )


def set_aside_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The source rows that the loads of a full refresh set aside, as delivered, read from where they were written."""
    return run_loads(spark, source_dir, "facts").set_aside()


def sales_kept_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored sales totals after each load, as that load left them, without reading any facts."""
    loader = run_loads(spark, source_dir, "sales", LoadOptions(keep_sales=True))
    loaded = sorted({c.load_date for c in loader.store.commits if c.table_name == "sales_summary"})
    parts = [loader.table("sales_summary", d).select(F.lit(d).alias("load_date"), "*") for d in loaded]
    return reduce(DataFrame.unionByName, parts)


def fact_ranges_compared(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of the fact table each later load had to merge: ranges of orders and facts, changed and left out."""
    loader = run_loads(spark, source_dir, "facts")
    loaded = sorted({c.load_date for c in loader.store.commits if c.table_name == "fact_ranges"})
    parts = [loader.compared_fact_ranges(before, after).select(F.lit(after).alias("load_date"), "*") for before, after in pairwise(loaded)]
    compared = reduce(DataFrame.unionByName, parts)
    changed = F.col("changed")
    return compared.groupBy("load_date").agg(
        F.count("*").alias("ranges"),
        F.count_if(changed).alias("ranges_changed"),
        F.sum("rows").alias("facts"),
        F.sum(F.when(changed, F.col("rows")).otherwise(0)).alias("facts_merged"),
    )
