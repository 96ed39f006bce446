"""Sales by the category a product had when the order line was entered, beside its category today.

Facts carry the latest key of a product, so re-filing a product moves its past sales with it. This report
shows how much revenue moved, and from where to where.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsync.operators.scd2 import current_rows
from starsync.operators.validity import lookup_version_on
from starsync.plans.runs import PRODUCT_LOADS, run_loads
from starsync.plans.star import PRODUCT_SPEC
from starsync.session import materialize
from starsync.sources.extracts import extract_dates, read_sources
from starsync.sources.validate import rule_for, valid_rows

MEASURES = ("lines", "quantity", "revenue")


def valid_lines(details: DataFrame) -> DataFrame:
    """The valid order lines of all extracts, dealt out by order: sums by line need not shuffle them again."""
    return valid_rows(details.filter("order_id IS NOT NULL").repartition("order_id"), rule_for("order_details"))


def entered_lines(lines: DataFrame, last: dt.date) -> DataFrame:
    """The order lines of extract ``last``, each with the first extract that held it.

    ``lines`` are the valid order lines of all extracts: one row per line and extract, so a sum over the
    rows of ``last`` is the value itself.
    """
    now = F.col("extract_date") == F.lit(last)
    revenue = (F.col("unit_price") * F.col("quantity")).cast("decimal(38,4)")
    return (
        lines.groupBy("order_id", "product_id")
        .agg(
            F.min("extract_date").alias("entered"),
            F.count(F.when(now, 1)).alias("lines"),
            F.coalesce(F.sum(F.when(now, F.col("quantity"))), F.lit(0)).alias("quantity"),
            F.coalesce(F.sum(F.when(now, revenue)), F.lit(0)).cast("decimal(38,4)").alias("revenue"),
        )
        .filter("lines > 0")
    )


def moved_sales(lines: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Lines, quantity and revenue by category when entered and category now.

    A category is null where the product was not in the warehouse on that day, or had an unnamed category.
    """
    totals = [F.sum(m).alias(m) for m in MEASURES]
    entered = F.date_format("entered", "yyyyMMdd").cast("int")
    by_day = materialize(lines.groupBy("product_id", "entered").agg(*totals), "sales-by-day-entered")  # read twice below
    keyed = lookup_version_on(by_day, dim_products, [("product_id", "product_id")], entered, PRODUCT_SPEC)
    by_version = keyed.groupBy("product_id", "product_key").agg(*totals)
    then = dim_products.select("product_key", F.col("product_category_name").alias("category_when_entered"))
    now = current_rows(dim_products).select("product_id", F.col("product_category_name").alias("category_now"))
    return (
        by_version.join(then, "product_key", "left")
        .join(now, "product_id", "left")
        .groupBy("category_when_entered", "category_now")
        .agg(*[t.cast("decimal(38,4)" if m == "revenue" else "bigint").alias(m) for t, m in zip(totals, MEASURES)])
    )


def sales_by_category_when_entered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales of the last extract by the category each product had when the line was entered, and has now."""
    sources = read_sources(spark, source_dir)
    dim = run_loads(spark, source_dir, "products", PRODUCT_LOADS, sources=sources).table("dim_products")
    lines = valid_lines(sources.order_details)
    return moved_sales(entered_lines(lines, extract_dates(sources.order_details)[-1]), dim)
