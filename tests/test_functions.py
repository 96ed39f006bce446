import datetime as dt

from pyspark.sql import functions as F

from starsync.functions import (
    bounded_string,
    date_key,
    date_series,
    fixed_string,
    money,
    month_key,
    month_name,
    quarter_key,
    quarter_name,
    us_date_name,
    whole_int,
    year_key,
    year_name,
)
from starsync.plans.calendar import build_dim_dates


def test_calendar_attributes_of_known_days(spark):
    days = spark.createDataFrame(
        [(dt.date(1990, 1, 1),), (dt.date(1996, 2, 29),), (dt.date(1999, 12, 31),)], "d date"
    )
    got = days.select(
        date_key("d"), us_date_name("d"), month_key("d"), month_name("d"),
        quarter_key("d"), quarter_name("d"), year_key("d"), year_name("d"),
    ).collect()
    assert [tuple(r) for r in got] == [
        (19900101, "Monday, 01-01-1990", 199001, "January - 1990", 199001, "Q1 - 1990", 1990, "1990"),
        (19960229, "Thursday, 02-29-1996", 199602, "February - 1996", 199601, "Q1 - 1996", 1996, "1996"),
        (19991231, "Friday, 12-31-1999", 199912, "December - 1999", 199904, "Q4 - 1999", 1999, "1999"),
    ]


def test_date_key_ignores_time_of_day(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ '1999-12-31 23:59:59.999999' AS t, CAST(NULL AS TIMESTAMP_NTZ) AS n")
    assert df.select(date_key("t"), date_key("n")).first() == (19991231, None)


def test_date_series_bounds(spark):
    assert date_series(spark, dt.date(2000, 1, 1), dt.date(2000, 1, 3)).count() == 3
    assert date_series(spark, dt.date(2000, 1, 3), dt.date(2000, 1, 1)).count() == 0
    assert date_series(spark, dt.date(2000, 1, 1), dt.date(2000, 1, 1)).count() == 1


def test_default_calendar(spark):
    cal = build_dim_dates(spark)
    assert cal.count() == 3652
    assert cal.select(F.countDistinct("month_key")).first()[0] == 120
    assert cal.select(F.min("date_key"), F.max("date_key")).first() == (19900101, 19991231)


def test_text_casts(spark):
    long = "x" * 120
    df = spark.createDataFrame([("AB12", long, "é" * 101), ("ABCDEF", None, "a")], "a string, b string, c string")
    got = df.select(fixed_string("a", 5), bounded_string("b", 100), bounded_string("c", 100)).collect()
    assert got[0][0] == "AB12 " and got[1][0] == "ABCDE"
    assert len(got[0][1]) == 100 and got[1][1] is None
    assert got[0][2] == "é" * 100 and got[1][2] == "a"


def test_numeric_casts(spark):
    df = spark.createDataFrame([(2.7, "7.75"), (-2.7, None)], "x double, m string")
    got = df.select(whole_int("x"), money("m")).collect()
    assert [r[0] for r in got] == [2, -2]
    assert str(got[0][1]) == "7.7500" and got[1][1] is None
