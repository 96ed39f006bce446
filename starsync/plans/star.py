"""The star schema: table schemas, history specs and the calendar range."""

from __future__ import annotations

import datetime as dt

from starsync.schema import BIGINT, INT, MONEY, STRING, struct

from starsync.operators.merge import MergeSpec
from starsync.operators.scd2 import Scd2Spec
from starsync.sources.validate import fold_case_and_trailing_blanks

DIM_PRODUCTS = struct(
    ("product_key", BIGINT), ("product_id", BIGINT), ("product_name", STRING), ("product_category_id", BIGINT),
    ("product_category_name", STRING), ("start_date", INT), ("end_date", INT), ("is_current", INT),
)
DIM_CUSTOMERS = struct(
    ("customer_key", BIGINT), ("customer_id", STRING), ("customer_name", STRING), ("customer_city", STRING),
    ("customer_country", STRING), ("start_date", INT), ("end_date", INT), ("is_current", INT),
)
DIM_DATES = struct(
    ("date_key", INT), ("usa_date_name", STRING), ("month_key", INT), ("month_name", STRING),
    ("quarter_key", INT), ("quarter_name", STRING), ("year_key", INT), ("year_name", STRING),
)
FACT_ORDERS = struct(
    ("order_id", BIGINT), ("customer_key", BIGINT), ("order_date_key", INT), ("product_key", BIGINT),
    ("actual_order_unit_price", MONEY), ("actual_order_quantity", INT),
)
LOAD_REPORT = struct(
    ("load_date", INT), ("object", STRING), ("status", STRING), ("inserted", BIGINT), ("updated", BIGINT),
    ("deleted", BIGINT),
)
TABLE_SCHEMAS = {
    "dim_products": DIM_PRODUCTS,
    "dim_customers": DIM_CUSTOMERS,
    "dim_dates": DIM_DATES,
    "fact_orders": FACT_ORDERS,
}

PRODUCT_SPEC = Scd2Spec(
    business_keys=("product_id",),
    tracked=("product_name", "product_category_id", "product_category_name"),
    surrogate_key="product_key",
)
CUSTOMER_SPEC = Scd2Spec(
    business_keys=("customer_id",),
    tracked=("customer_name", "customer_city", "customer_country"),
    surrogate_key="customer_key",
)
# Customers compared as a case-insensitive database compares text: letter case and trailing
# blanks ignored, stored spelling kept.
CUSTOMER_SPEC_NOCASE = Scd2Spec(
    business_keys=("customer_id",),
    tracked=("customer_name", "customer_city", "customer_country"),
    surrogate_key="customer_key",
    normalize=fold_case_and_trailing_blanks,
    text_columns=frozenset({"customer_id", "customer_name", "customer_city", "customer_country"}),
)

FACT_KEYS = ("order_id", "customer_key", "order_date_key", "product_key")
FACT_MEASURES = ("actual_order_unit_price", "actual_order_quantity")
FACT_MERGE = MergeSpec(keys=FACT_KEYS, measures=FACT_MEASURES)

# The calendar the warehouse is built with: every day of the 1990s.
CALENDAR_START = dt.date(1990, 1, 1)
CALENDAR_END = dt.date(1999, 12, 31)

TEXT_BOUND = 100  # characters kept of names, cities and countries


def day_key(day: dt.date) -> int:
    """A date as the integer ``yyyymmdd``."""
    return day.year * 10000 + day.month * 100 + day.day


def key_day(key: int) -> dt.date:
    return dt.date(key // 10000, key // 100 % 100, key % 100)
