"""Sales per month and category, kept current from what each load changes.

A fact merge labels every row. Inserted rows add to the totals of their month, deleted rows take away,
and updated rows count with the difference. So after the merge only changed totals are touched, and no
report has to read all facts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starsync.operators.changes import DELETE, INSERT, UNCHANGED
from starsync.schema import BIGINT, INT, STRING, struct

SALES_SUMMARY = struct(
    ("month_key", INT), ("product_category_name", STRING), ("lines", BIGINT), ("quantity", BIGINT), ("revenue", DecimalType(38, 4)),
)
TOTALS = ("lines", "quantity", "revenue")


def sales_changes(merged: DataFrame) -> DataFrame:
    """What a merge (``merge_snapshot`` with old measures) changes per action, month and product key.

    ``rows`` counts the merged rows, unchanged ones too. A missing price or quantity counts as nothing.
    """
    action = F.col("action")
    price, quantity = F.col("actual_order_unit_price"), F.col("actual_order_quantity")
    old_price, old_quantity = F.col("old_actual_order_unit_price"), F.col("old_actual_order_quantity")
    gone, nothing = action == DELETE, F.lit(0)

    def change(new, old):
        return F.when(gone, nothing).otherwise(F.coalesce(new, nothing)) - F.coalesce(old, nothing)

    month = F.floor(F.col("order_date_key") / 100).cast("int").alias("month_key")
    return merged.groupBy("action", month, "product_key").agg(
        F.count("*").alias("rows"),
        F.sum(F.when(action == INSERT, 1).when(gone, -1).otherwise(0)).cast("bigint").alias("lines"),
        F.sum(change(quantity, old_quantity)).cast("bigint").alias("quantity"),
        F.sum(change(price * quantity, old_price * old_quantity)).cast("decimal(38,4)").alias("revenue"),
    )


def updated_sales(summary: DataFrame, changes: DataFrame, dim_products: DataFrame) -> DataFrame:
    """The summary after ``changes``; months and categories without lines left are gone."""
    named = changes.filter(F.col("action") != UNCHANGED).join(dim_products.select("product_key", "product_category_name"), "product_key")
    both = summary.unionByName(named.select(*summary.columns))
    totals = both.groupBy("month_key", "product_category_name").agg(*[F.sum(t).cast(SALES_SUMMARY[t].dataType).alias(t) for t in TOTALS])
    return totals.filter("lines > 0")
