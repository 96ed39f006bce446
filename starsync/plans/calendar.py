"""The calendar dimension: one row per day with its keys and names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starsync.functions.dates import (
    date_key,
    date_series,
    month_key,
    month_name,
    quarter_key,
    quarter_name,
    us_date_name,
    year_key,
    year_name,
)
from starsync.plans.star import CALENDAR_END, CALENDAR_START


def build_dim_dates(
    spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """Every day from ``start`` to ``end`` with its eight calendar columns.

    Generated in parallel from a range; no shuffle. 1990-01-01 to 1999-12-31 gives 3,652 rows.
    """
    d = date_series(spark, start, end, "day")
    return d.select(
        date_key("day").alias("date_key"),
        us_date_name("day").alias("usa_date_name"),
        month_key("day").alias("month_key"),
        month_name("day").alias("month_name"),
        quarter_key("day").alias("quarter_key"),
        quarter_name("day").alias("quarter_name"),
        year_key("day").alias("year_key"),
        year_name("day").alias("year_name"),
    )


def calendar_rows(start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> int:
    return max((end - start).days + 1, 0)
