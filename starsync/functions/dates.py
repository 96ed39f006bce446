"""Calendar attributes as column expressions, and a distributed day series.

For 1996-02-29 the attributes are: date key 19960229, US name ``Thursday, 02-29-1996``,
month key 199602, month name ``February - 1996``, quarter key 199601 (year, a zero, the
quarter), quarter name ``Q1 - 1996``, year key 1996 and year name ``1996``.
Spark formats dates with an English locale, so day and month names do not depend on the host.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _day(c: Column | str) -> Column:
    # Dates and timestamps (with or without zone) both reduce to their calendar day.
    return F.to_date(F.col(c) if isinstance(c, str) else c)


def date_key(c: Column | str) -> Column:
    """Day as an integer ``yyyymmdd``; the time of day is ignored."""
    d = _day(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def us_date_name(c: Column | str) -> Column:
    """Weekday name, a comma, and the day as ``MM-dd-yyyy``."""
    return F.date_format(_day(c), "EEEE, MM-dd-yyyy")


def month_key(c: Column | str) -> Column:
    """Year and month as an integer ``yyyymm``."""
    d = _day(c)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def month_name(c: Column | str) -> Column:
    """Full month name, a dash and the year."""
    return F.date_format(_day(c), "MMMM - yyyy")


def quarter_key(c: Column | str) -> Column:
    """Year, a literal zero and the quarter, as an integer: ``199601``."""
    d = _day(c)
    return (F.year(d) * 100 + F.quarter(d)).cast("int")


def quarter_name(c: Column | str) -> Column:
    """``Q`` and the quarter, a dash and the year."""
    d = _day(c)
    return F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit(" - "), F.year(d).cast("string"))


def year_key(c: Column | str) -> Column:
    return F.year(_day(c)).cast("int")


def year_name(c: Column | str) -> Column:
    return F.year(_day(c)).cast("string")


def date_series(spark: SparkSession, start: dt.date, end: dt.date, name: str = "day") -> DataFrame:
    """Every day from ``start`` to ``end``, both included; empty when start is after end.

    Built from ``spark.range`` so the days are generated in parallel without a shuffle.
    """
    days = max((end - start).days + 1, 0)
    return spark.range(days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(name)
    )
