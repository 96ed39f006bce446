"""How later loads change revenue that was already reported.

Every load date leaves a snapshot of the facts. All snapshots meet in one grouping by order line and
month, which puts the revenue of a line after each load side by side; what a load added, removed or
corrected is then a difference of neighbouring values. So a chain of any number of loads takes one
shuffle of its facts, not a join for each pair of snapshots.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsync.plans.runs import run_loads

AMOUNTS = ("revenue_before", "added", "removed", "corrected", "revenue_after")


def _step(load_date: int, before: Column, after: Column) -> Column:
    """What one load did to the revenue of a line in a month; null where the line is not there."""
    return F.struct(
        F.lit(load_date).alias("load_date"),
        before.alias("revenue_before"),
        F.when(before.isNull(), after).alias("added"),
        F.when(after.isNull(), before).alias("removed"),
        (after - before).alias("corrected"),
        after.alias("revenue_after"),
    )


def restated_revenue(snapshots: dict[int, DataFrame], dim_products: DataFrame) -> DataFrame:
    """Revenue per month before and after each load but the first, and what changed it.

    ``snapshots`` holds the facts after each load date, ascending. A line is an order and a product, whatever
    their surrogate keys; ``dim_products`` names the product of every key used. A line that changes its
    month is removed from one and added to the other. A missing price or quantity counts as no revenue.
    """
    dates = list(snapshots)
    value = F.coalesce(F.col("actual_order_unit_price") * F.col("actual_order_quantity"), F.lit(0)).cast("decimal(38,4)")
    rows = [
        facts.select("order_id", "product_key", F.floor(F.col("order_date_key") / 100).cast("int").alias("month_key"), F.lit(d).alias("loaded"), value.alias("revenue"))
        for d, facts in snapshots.items()
    ]
    lines = reduce(DataFrame.unionByName, rows).join(dim_products.select("product_key", "product_id"), "product_key")
    after = [F.sum(F.when(F.col("loaded") == d, F.col("revenue"))).cast("decimal(38,4)").alias(f"after_{d}") for d in dates]
    side_by_side = lines.groupBy("order_id", "product_id", "month_key").agg(*after)
    steps = [_step(d, F.col(f"after_{earlier}"), F.col(f"after_{d}")) for earlier, d in zip(dates, dates[1:], strict=False)]
    if not steps:
        steps = [_step(0, F.lit(None).cast("decimal(38,4)"), F.lit(None).cast("decimal(38,4)"))]
    changes = side_by_side.select("month_key", F.inline(F.array(*steps))).filter("revenue_before IS NOT NULL OR revenue_after IS NOT NULL")
    totals = [F.coalesce(F.sum(a), F.lit(0)).cast("decimal(38,4)").alias(a) for a in AMOUNTS]
    return changes.groupBy("load_date", "month_key").agg(*totals)


def revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each load of a full refresh changed the revenue already reported for past months."""
    loader = run_loads(spark, source_dir, "facts")
    loaded = sorted({c.load_date for c in loader.store.commits if c.table_name == "fact_orders"})
    return restated_revenue({d: loader.table("fact_orders", d) for d in loaded}, loader.table("dim_products"))
