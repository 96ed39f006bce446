"""Checks and rewrites of the source extracts themselves.

These run before (or beside) the loads: validation counts, set-aside rows, key collisions,
truncated text, changing order keys, late and orphaned rows, cheap completeness estimates,
and the row updates and deletes used to replay source changes.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsync.functions.conform import fixed_string
from starsync.operators.dml import delete_where as delete_rows
from starsync.operators.dml import update_where as update_rows
from starsync.operators.key_sketches import key_churn, store_sketches, stored_sketches
from starsync.plans.star import TEXT_BOUND
from starsync.session import materialize, new_work_dir
from starsync.sources.extracts import SOURCE_SCHEMAS, Sources, extract_dates, read_sources
from starsync.sources.validate import (
    CUSTOMER_ID_WIDTH,
    TABLE_KEYS,
    Validation,
    quarantine_summary,
    rule_for,
    set_aside_rows,
    valid_rows,
    validation_report,
)

TABLES = tuple(SOURCE_SCHEMAS)


def validate_extracts(spark: SparkSession, source_dir: str, report_path: str | None = None) -> DataFrame:
    """Per table and extract: rows, exact copies, null keys, conflicting keys, valid rows.

    The counts are written to ``report_path`` (a new folder by default) and read back.
    """
    sources = read_sources(spark, source_dir)
    report = reduce(DataFrame.unionByName, [validation_report(sources.table(t), rule_for(t)) for t in TABLES])
    path = report_path or new_work_dir(spark, "validation-report")
    report.write.parquet(path)
    return spark.read.schema(report.schema).parquet(path)


def quarantine_source_rows(spark: SparkSession, source_dir: str, rows_path: str | None = None) -> DataFrame:
    """Per table, extract, key and reason: the rows no load may use, counted.

    The rows themselves are written to ``rows_path`` (a new folder by default), all columns kept, and counted there:
    they are few, while the source tables would have to be shuffled once more.
    """
    sources = read_sources(spark, source_dir)
    rows = set_aside_rows([Validation(sources.table(t), rule_for(t)) for t in TABLES])
    path = rows_path or new_work_dir(spark, "set-aside-rows")
    rows.write.parquet(path)
    stored = spark.read.schema(rows.schema).parquet(path)
    return reduce(
        DataFrame.unionByName,
        [quarantine_summary(stored.filter(F.col("table") == t).select(*SOURCE_SCHEMAS[t].names), rule_for(t)) for t in TABLES],
    )


def customer_id_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw customer ids that become the same five-character id, per extract."""
    c = read_sources(spark, source_dir).customers.filter(F.col("customer_id").isNotNull())
    return (
        c.groupBy("extract_date", fixed_string("customer_id", CUSTOMER_ID_WIDTH).alias("conformed"))
        .agg(
            F.count_distinct("customer_id").alias("raw_ids"),
            F.count(F.lit(1)).alias("rows"),
        )
        .filter(F.col("raw_ids") >= 2)
        .select("extract_date", F.col("conformed").alias("customer_id"), "raw_ids", "rows")
    )


def products_without_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid products whose category is null or missing from the same extract."""
    s = read_sources(spark, source_dir)
    p = valid_rows(s.products, rule_for("products")).select("extract_date", "product_id", "category_id")
    c = valid_rows(s.categories, rule_for("categories")).select(
        "extract_date", "category_id", F.lit(True).alias("__known")
    )
    j = p.join(c, ["extract_date", "category_id"], "left")
    return j.filter(F.col("__known").isNull()).select(
        "extract_date",
        "product_id",
        "category_id",
        F.when(F.col("category_id").isNull(), "null_category").otherwise("unknown_category").alias("reason"),
    )


_TEXT_COLUMNS = {
    "products": ("product_name",),
    "categories": ("category_name",),
    "customers": ("company_name", "city", "country"),
}


def truncated_text_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text values longer than 100 characters, which conforming cuts."""
    s = read_sources(spark, source_dir)
    parts = []
    for table, cols in _TEXT_COLUMNS.items():
        v = valid_rows(s.table(table), rule_for(table))
        for c in cols:
            parts.append(
                v.filter(F.length(c) > TEXT_BOUND).select(
                    F.lit(table).alias("table"), F.lit(c).alias("column"), F.col(c).alias("value"), "extract_date"
                )
            )
    return reduce(DataFrame.unionByName, parts).groupBy("table", "column", "value").agg(
        F.length(F.first("value")).cast("int").alias("length"),
        F.count_distinct("extract_date").alias("extracts"),
    )


def _next_extract(dates: list[dt.date]):
    """Maps each extract date to the next one (a literal map: one entry per extract)."""
    pairs = [x for a, b in zip(dates, dates[1:]) for x in (F.lit(a), F.lit(b))]
    return F.create_map(*pairs) if pairs else None


def order_key_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose customer or order date changed between consecutive extracts."""
    s = read_sources(spark, source_dir)
    dates = extract_dates(s.order_headers)
    h = valid_rows(s.order_headers, rule_for("order_headers")).select(
        "order_id", "extract_date", "customer_id", "order_date"
    )
    nxt = _next_extract(dates)
    if nxt is None:
        return h.limit(0).select(
            "order_id", "extract_date",
            F.col("customer_id").alias("old_customer_id"), F.col("customer_id").alias("new_customer_id"),
            F.col("order_date").alias("old_order_date"), F.col("order_date").alias("new_order_date"),
        )
    old = h.select(
        "order_id",
        F.element_at(nxt, F.col("extract_date")).alias("extract_date"),
        F.col("customer_id").alias("old_customer_id"),
        F.col("order_date").alias("old_order_date"),
    ).filter(F.col("extract_date").isNotNull())
    new = h.select(
        "order_id", "extract_date",
        F.col("customer_id").alias("new_customer_id"), F.col("order_date").alias("new_order_date"),
    )
    j = old.join(new, ["order_id", "extract_date"])
    changed = ~F.col("old_customer_id").eqNullSafe(F.col("new_customer_id")) | ~F.col(
        "old_order_date"
    ).eqNullSafe(F.col("new_order_date"))
    return j.filter(changed).select(
        "order_id", "extract_date", "old_customer_id", "new_customer_id", "old_order_date", "new_order_date"
    )


def late_arriving_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders first seen in an extract later than the first extract on or after their day.

    The extract dates are load metadata (one per day) and become a small lookup table: for
    every distinct order day, the first extract on or after it and its position.
    """
    s = read_sources(spark, source_dir)
    dates = extract_dates(s.order_headers)
    h = valid_rows(s.order_headers, rule_for("order_headers"))
    first = h.groupBy("order_id").agg(F.min(F.struct("extract_date", "order_date")).alias("f")).select(
        "order_id", F.col("f.extract_date").alias("first_seen"), F.col("f.order_date").alias("order_date")
    )
    first = first.filter(F.col("order_date").isNotNull() & (F.to_date("order_date") <= F.lit(dates[-1])))
    position = {d: i for i, d in enumerate(dates)}
    pos_map = F.create_map(*[x for d, i in position.items() for x in (F.lit(d), F.lit(i))])
    days = first.select(F.to_date("order_date").alias("day")).distinct()
    # due = the first extract date >= day; dates are few, so a small array search per day.
    arr = F.array(*[F.lit(d) for d in dates])
    due = days.select("day", F.element_at(F.filter(arr, lambda d: d >= F.col("day")), 1).alias("due"))
    out = first.withColumn("day", F.to_date("order_date")).join(due, "day")
    out = out.filter(F.col("first_seen") > F.col("due")).select(
        "order_id",
        "order_date",
        "due",
        "first_seen",
        (F.element_at(pos_map, F.col("first_seen")) - F.element_at(pos_map, F.col("due"))).cast("int").alias("extracts_late"),
    )
    return out


def orphan_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid order lines whose order or product is not in the same extract."""
    s = read_sources(spark, source_dir)
    d = valid_rows(s.order_details, rule_for("order_details")).select("extract_date", "order_id", "product_id")
    h = valid_rows(s.order_headers, rule_for("order_headers")).select(
        "extract_date", "order_id", F.lit(True).alias("__order")
    )
    p = valid_rows(s.products, rule_for("products")).select(
        "extract_date", "product_id", F.lit(True).alias("__product")
    )
    h, p = materialize(h, "orders-present"), materialize(p, "products-present")  # joins of plain tables can split frequent keys
    j = d.join(h, ["extract_date", "order_id"], "left").join(p, ["extract_date", "product_id"], "left")
    return j.select(
        "extract_date",
        "order_id",
        "product_id",
        F.col("__order").isNull().alias("missing_order"),
        F.col("__product").isNull().alias("missing_product"),
    ).filter(F.col("missing_order") | F.col("missing_product"))


def approx_distinct_keys_per_extract(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per table and extract: exact rows and an estimate (HyperLogLog++) of distinct keys.

    One pass with map-side partial sketches; the estimate never exceeds the row count.
    """
    s = read_sources(spark, source_dir)
    parts = []
    for t in TABLES:
        keys = TABLE_KEYS[t]
        key = F.col(keys[0]) if len(keys) == 1 else F.struct(*keys)
        present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        agg = s.table(t).groupBy("extract_date").agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct(F.when(present, key), rsd).alias("approx_keys"),
        )
        parts.append(
            agg.select(
                F.lit(t).alias("table"),
                "extract_date",
                "rows",
                F.least(F.col("approx_keys"), F.col("rows")).cast("bigint").alias("approx_keys"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def approx_key_churn(spark: SparkSession, source_dir: str, sketch_path: str | None = None) -> DataFrame:
    """Per table and extract: about how many business keys came, went and stayed since the extract before.

    The keys of each extract are kept as a small sketch under ``sketch_path`` (a new folder by default). With a
    folder of an earlier call, only extracts that arrived since are read.
    """
    sketch_path = sketch_path or new_work_dir(spark, "key-sketches")
    sources = read_sources(spark, source_dir)
    for t in TABLES:
        store_sketches(t, sources.table(t), TABLE_KEYS[t], sketch_path)
    return key_churn(stored_sketches(spark, sketch_path))


def _last_details(sources: Sources) -> DataFrame:
    last = extract_dates(sources.order_details)[-1]
    return sources.order_details.filter(F.col("extract_date") == F.lit(last))


def update_where(spark: SparkSession, source_dir: str, product_id: int = 17, quantity: int = 100) -> DataFrame:
    """The last order_details extract with ``quantity`` set on every line of ``product_id``."""
    d = _last_details(read_sources(spark, source_dir))
    return update_rows(d, F.col("product_id") == F.lit(product_id), {"quantity": F.lit(quantity)})


def delete_where(spark: SparkSession, source_dir: str, product_id: int = 17) -> DataFrame:
    """The last order_details extract without the lines of ``product_id``."""
    d = _last_details(read_sources(spark, source_dir))
    return delete_rows(d, F.col("product_id") == F.lit(product_id))
