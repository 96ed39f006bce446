"""Staging: conform validated source rows to the shape of warehouse tables.

Input DataFrames are valid source rows (see ``starsync.sources.validate``) of any number of
extracts; outputs keep ``extract_date`` where the input spans several extracts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsync.functions.conform import bounded_string, fixed_string, money, whole_int
from starsync.functions.dates import date_key
from starsync.operators.keys import lookup_key, same_key
from starsync.plans.star import CALENDAR_END, CALENDAR_START, TEXT_BOUND
from starsync.sources.extracts import Sources
from starsync.sources.validate import CUSTOMER_ID_WIDTH, rule_for, valid_rows


def stage_products(valid_products: DataFrame, valid_categories: DataFrame) -> DataFrame:
    """Products with their category name, names bounded at 100 characters.

    Inner join on (extract_date, category_id): a product with a null or unknown category is left
    out, so the product load soft-deletes it. The category side is tiny and is broadcast by
    adaptive execution once its size is measured.
    """
    p = valid_products.select("extract_date", "product_id", "product_name", "category_id")
    c = valid_categories.select(F.col("extract_date").alias("c_date"), F.col("category_id").alias("c_id"), "category_name")
    return p.filter("category_id IS NOT NULL").join(c, same_key(["extract_date", "category_id"], ["c_date", "c_id"])).select(
        "extract_date",
        "product_id",
        bounded_string("product_name", TEXT_BOUND).alias("product_name"),
        F.col("category_id").alias("product_category_id"),
        bounded_string("category_name", TEXT_BOUND).alias("product_category_name"),
    )


def stage_customers(valid_customers: DataFrame) -> DataFrame:
    """Customers renamed to dimension columns; id fixed at 5 characters, text bounded at 100."""
    return valid_customers.select(
        "extract_date",
        fixed_string("customer_id", CUSTOMER_ID_WIDTH).alias("customer_id"),
        bounded_string("company_name", TEXT_BOUND).alias("customer_name"),
        bounded_string("city", TEXT_BOUND).alias("customer_city"),
        bounded_string("country", TEXT_BOUND).alias("customer_country"),
    )


def _ts_ntz(day: dt.date) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'")


def in_calendar(ts: Column | str, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    """True when the day of a timestamp is a calendar day; null dates are not.

    The calendar is contiguous, so membership is a range test on the raw timestamp, which
    Spark pushes down to the Parquet scan instead of joining the calendar table.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return c.isNotNull() & (c >= _ts_ntz(start)) & (c < _ts_ntz(end + dt.timedelta(days=1)))


def join_order_lines(valid_details: DataFrame, valid_headers: DataFrame) -> DataFrame:
    """Each order line with its order's raw customer id and order date (one shuffle on order_id)."""
    h = valid_headers.select("extract_date", "order_id", "customer_id", "order_date")
    return valid_details.join(h, ["extract_date", "order_id"], "inner").select(
        "extract_date", "order_id", "product_id", "customer_id", "order_date", "unit_price", "quantity"
    )


def order_date_keys(
    valid_headers: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """Orders with their calendar day key; orders outside the calendar or undated are dropped."""
    return valid_headers.filter(in_calendar("order_date", start, end)).select(
        "extract_date", "order_id", date_key("order_date").alias("order_date_key")
    )


def lookup_customer_keys(valid_headers: DataFrame, dim_customers: DataFrame, versions: str = "latest") -> DataFrame:
    """Orders with the surrogate key of their customer (the latest version by default).

    The header's id is conformed to 5 characters and compared exactly. The join key can be
    skewed (one customer may place a large share of orders); adaptive execution splits it.
    """
    h = valid_headers.select(
        "extract_date", "order_id", fixed_string("customer_id", CUSTOMER_ID_WIDTH).alias("customer_id")
    )
    return lookup_key(h, dim_customers, [("customer_id", "customer_id")], "customer_key", versions)


def lookup_product_keys(valid_details: DataFrame, dim_products: DataFrame, versions: str = "latest") -> DataFrame:
    """Order lines with the surrogate key of their product (the latest version by default)."""
    d = valid_details.select("extract_date", "order_id", "product_id")
    return lookup_key(d, dim_products, [("product_id", "product_id")], "product_key", versions)


def header_keys(
    valid_headers: DataFrame,
    dim_customers: DataFrame,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
    versions: str = "latest",
) -> DataFrame:
    """Per order: customer key and calendar day key; orders that are undated or outside the calendar and
    unknown customers dropped. Computed on headers, before lines are joined, so that the customer lookup
    shuffles the order headers and not the (much larger) order lines."""
    dated = valid_headers.filter(in_calendar("order_date", start, end)).select(
        "extract_date",
        "order_id",
        fixed_string("customer_id", CUSTOMER_ID_WIDTH).alias("customer_id"),
        date_key("order_date").alias("order_date_key"),
    )
    out = lookup_key(dated, dim_customers, [("customer_id", "customer_id")], "customer_key", versions)
    return out.select("extract_date", "order_id", "customer_key", "order_date_key")


def stage_fact_orders(
    valid_details: DataFrame,
    valid_headers: DataFrame,
    dim_customers: DataFrame,
    dim_products: DataFrame,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
    versions: str = "latest",
) -> DataFrame:
    """One fact row per order line: four keys and two measures (nulls kept).

    Plan: headers get customer and day keys first (shuffle of headers only); lines get their
    product key (adaptive skew handling for very popular products); one join on
    (extract_date, order_id) brings both together. ``versions="all"`` joins every version of a
    customer and product instead of the latest, one row per line and version pair.
    """
    hk = header_keys(valid_headers, dim_customers, start, end, versions)
    lines = lookup_key(
        valid_details.select("extract_date", "order_id", "product_id", "unit_price", "quantity"),
        dim_products,
        [("product_id", "product_id")],
        "product_key",
        versions,
    )
    return lines.join(hk, ["extract_date", "order_id"], "inner").select("extract_date", *_fact_columns())


def _fact_columns() -> list[Column | str]:
    return [
        "order_id",
        "customer_key",
        "order_date_key",
        "product_key",
        money("unit_price").alias("actual_order_unit_price"),
        whole_int("quantity").alias("actual_order_quantity"),
    ]


def keyed_headers(headers: DataFrame, dim_customers: DataFrame, partitions: int) -> DataFrame:
    """Orders as delivered, each with the latest key of its customer (null if unknown), dealt out by order."""
    member = fixed_string("customer_id", CUSTOMER_ID_WIDTH)
    keyed = lookup_key(headers, dim_customers.withColumnRenamed("customer_id", "member"), [(member, "member")], "customer_key", keep_unmatched=True)
    return keyed.repartition(partitions, "order_id")


def keyed_details(details: DataFrame, dim_products: DataFrame, partitions: int) -> DataFrame:
    """Order lines as delivered, each with the latest key of its product (null if unknown), dealt out by order."""
    keyed = lookup_key(details, dim_products, [("product_id", "product_id")], "product_key", keep_unmatched=True)
    return keyed.repartition(partitions, "order_id")


def keyed_fact_orders(
    valid_details: DataFrame, valid_headers: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """The fact rows of ``stage_fact_orders`` for one extract whose valid rows carry their keys already.

    Lines and orders that are dealt out by order stay where they are, and lines look their order up in a hash
    table, unsorted. Lines of orders outside the calendar are kept with ``in_calendar`` false, so that they can
    be counted.
    """
    orders = valid_headers.filter("customer_key IS NOT NULL AND order_date IS NOT NULL").select(
        "order_id", "customer_key", date_key("order_date").alias("order_date_key"), in_calendar("order_date", start, end).alias("in_calendar")
    )
    return valid_details.filter("product_key IS NOT NULL").join(orders.hint("shuffle_hash"), "order_id").select(*_fact_columns(), "in_calendar")


def register_staging_views(
    sources: Sources,
    dim_customers: DataFrame | None = None,
    dim_products: DataFrame | None = None,
) -> list[str]:
    """Register the staging transforms as temporary views for SQL users.

    Views: ``valid_<table>`` for every source table, ``stage_products``, ``stage_customers``
    and, when both dimensions are given, ``stage_fact_orders``. A view is evaluated on each use
    and registering it again replaces it. Returns the view names.
    """
    valid = {t: valid_rows(sources.table(t), rule_for(t)) for t in sources.names()}
    views = {f"valid_{t}": df for t, df in valid.items()}
    views["stage_products"] = stage_products(valid["products"], valid["categories"])
    views["stage_customers"] = stage_customers(valid["customers"])
    if dim_customers is not None and dim_products is not None:
        views["stage_fact_orders"] = stage_fact_orders(
            valid["order_details"], valid["order_headers"], dim_customers, dim_products
        )
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)
