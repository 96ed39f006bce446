"""Estimated churn of keys against exact sets, and extracts that are not read twice."""

import datetime as dt

from pyspark.sql import functions as F

from starsync.operators.key_sketches import LOG_SIZE, key_churn, store_sketches, stored_sketches
from starsync.plans.extract_checks import approx_key_churn
from starsync.session import new_work_dir
from starsync.sources.extracts import read_sources
from starsync.sources.validate import TABLE_KEYS

DAYS = [dt.date(2020, 1, n) for n in (1, 2, 3)]


def test_churn_of_the_source_tables(spark, odd):
    sources = read_sources(spark, odd)
    got = {(r["table"], r["extract_date"]): r for r in approx_key_churn(spark, odd).collect()}
    exact = 0
    for table, keys in TABLE_KEYS.items():
        held = {}
        for day, *key in sources.table(table).select("extract_date", *keys).collect():
            held.setdefault(day, set()).update([tuple(key)] if None not in key else [])
        days = sorted(d for d in held if d)
        for a, b in zip(days, days[1:]):
            want = (len(held[b] - held[a]), len(held[a] - held[b]), len(held[a] & held[b]))
            r = got.pop((table, b))
            assert r["previous_date"] == a
            both = len(held[a] | held[b])
            error = 0 if both <= 2**LOG_SIZE else 4 * both / 2 ** (LOG_SIZE / 2)  # smaller sets are counted exactly
            exact += not error
            assert all(abs(x - y) <= error for x, y in zip((r["approx_added"], r["approx_removed"], r["approx_kept"]), want))
    assert not got and exact


def test_large_extracts_stay_within_the_stated_error(spark):
    size, log_size = 200_000, 10
    shifted = [spark.range(n * 50_000, n * 50_000 + size).withColumn("extract_date", F.lit(d)) for n, d in enumerate(DAYS)]
    path = new_work_dir(spark, "sketches")
    store_sketches("t", shifted[0].union(shifted[1]).union(shifted[2]), ["id"], path, log_size)
    error = 4 * (size + 50_000) / 2 ** (log_size / 2)  # four standard errors
    rows = key_churn(stored_sketches(spark, path)).collect()
    assert len(rows) == 2
    for r in rows:
        assert abs(r["approx_added"] - 50_000) < error
        assert abs(r["approx_removed"] - 50_000) < error
        assert abs(r["approx_kept"] - 150_000) < error


def test_a_stored_extract_is_not_read_again(spark):
    path = new_work_dir(spark, "sketches")
    first = spark.createDataFrame([(1, DAYS[0]), (2, DAYS[0]), (None, DAYS[0])], "id INT, extract_date DATE")
    store_sketches("t", first, ["id"], path)
    unreadable = F.when(F.col("extract_date") == F.lit(DAYS[0]), F.raise_error(F.lit("read again"))).otherwise(F.col("id"))
    both = first.union(spark.createDataFrame([(2, DAYS[1]), (3, DAYS[1]), (4, DAYS[1])], first.schema))
    store_sketches("t", both.withColumn("id", unreadable.cast("int")), ["id"], path)
    assert [tuple(r) for r in key_churn(stored_sketches(spark, path)).collect()] == [("t", DAYS[0], DAYS[1], 2, 1, 1)]
