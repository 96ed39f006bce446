"""What joins and set-aside rows broadcast and shuffle, on small made-up tables."""

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from starsync.operators import lookup_key
from starsync.plans.category_moves import entered_lines, valid_lines
from starsync.plans.extract_checks import quarantine_source_rows
from starsync.plans.staging import keyed_details, keyed_fact_orders, keyed_headers
from starsync.session import apply_adaptive_settings
from starsync.sources.extracts import SOURCE_SCHEMAS
from starsync.sources.validate import Validation, quarantine_rows, rule_for


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_by_text_broadcasts_numbers_as_keys(spark):
    """A table broadcast by text takes 64 MB however few rows it has."""
    dim = spark.createDataFrame([("A", 1), ("A", 3), ("B ", 2), (None, 4)], "member string, member_key long")
    rows = spark.createDataFrame([("A", 1), ("B", 2), ("B ", 3), (None, 4), ("A", 5)], "name string, n int")
    found = lookup_key(rows, dim, [("name", "member")], "member_key")
    assert sorted(map(tuple, found.collect())) == [("A", 1, 3), ("A", 5, 3), ("B ", 3, 2)]
    keys = re.findall(r"HashedRelationBroadcastMode\(List\((.*)", _plan(found))
    assert keys and all(k.startswith("xxhash64(") for k in keys)


def test_many_versions_of_a_wide_dimension_are_not_broadcast(spark, tmp_path):
    keys = spark.range(50_000).select(F.xxhash64("id").alias("member"), F.xxhash64("id", F.lit(1)).alias("member_key"))
    keys.select("*", *[F.lit("x").alias(f"text_{i}") for i in range(60)]).coalesce(1).write.parquet(f"{tmp_path}/dim")
    dim = spark.read.parquet(f"{tmp_path}/dim")
    rows = keys.select(F.col("member").alias("wanted"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "200000")  # the keys take 800,000 bytes
    try:
        found = lookup_key(rows, dim, [("wanted", "member")], "member_key", versions="all")
        assert "BuildRight" not in _plan(found)
        assert found.count() == 50_000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_setting_rows_aside_does_not_shuffle_the_source(spark):
    day = dt.date(2018, 8, 1)
    rows = [(1, 1, Decimal(5), 1, day), (1, 1, Decimal(5), 2, day), (2, 1, Decimal(5), None, day), (2, 1, Decimal(5), None, day), (None, 1, None, 1, day)]
    df = spark.createDataFrame(rows, SOURCE_SCHEMAS["order_details"])
    aside = quarantine_rows(df, rule_for("order_details"))
    assert sorted((r["reason"], r["quantity"]) for r in aside.collect()) == [("conflicting_key", 1), ("conflicting_key", 2), ("null_key", 1)]
    assert "hashpartitioning" not in _plan(aside)


def test_lines_are_shuffled_once_to_be_validated_and_to_meet_their_order(spark):
    day, noon = dt.date(2018, 8, 1), dt.datetime(1998, 5, 5, 12)
    lines = [(1, 17, Decimal(5), 1, day), (1, 17, Decimal(5), 1, day), (1, 99, Decimal(5), 1, day), (2, 17, None, 2, day), (2, 17, None, 3, day), (3, 17, None, 4, day)]
    orders = [(1, "CUST1", noon, None, None, day), (2, "CUST1", noon, None, None, day), (3, None, noon, None, None, day)]
    details, headers = spark.createDataFrame(lines, SOURCE_SCHEMAS["order_details"]), spark.createDataFrame(orders, SOURCE_SCHEMAS["order_headers"])
    products = spark.createDataFrame([(17, 1), (17, 6)], "product_id long, product_key long")
    customers = spark.createDataFrame([("CUST1", 3)], "customer_id string, customer_key long")
    valid_lines = Validation(details, rule_for("order_details"), extended=keyed_details(details, products, 3)).valid()
    valid_orders = Validation(headers, rule_for("order_headers"), extended=keyed_headers(headers, customers, 3)).valid()
    facts = keyed_fact_orders(valid_lines, valid_orders)
    assert re.findall(r"Exchange hashpartitioning\((\w+)#\w+, (\d+)\)", _plan(facts)) == [("order_id", "3")] * 2
    assert [tuple(r) for r in facts.collect()] == [(1, 3, 19980505, 6, Decimal(5), 1, True)]
    assert "ShuffledHashJoin" in _plan(facts) and "SortMergeJoin" not in _plan(facts)


def test_small_cached_tables_have_few_partitions(spark):
    apply_adaptive_settings(spark)
    rows = [(i, 1, Decimal(5), 1, dt.date(2018, 8, 1)) for i in range(100)]
    checked = Validation(spark.createDataFrame(rows, SOURCE_SCHEMAS["order_details"]), rule_for("order_details"), cache=True)
    assert checked.valid().count() == 100
    assert checked.groups.select(F.spark_partition_id()).distinct().count() == 1
    checked.release()


def test_prices_are_compared_and_kept_as_short_decimals(spark):
    """Longer ones stay exact, and differ from each other, from short ones and from null."""
    day, long, longer = dt.date(2018, 8, 1), Decimal("123456789012345.6789"), Decimal("123456789012345.6788")
    prices = {1: [long, long], 2: [long, longer], 3: [long, None], 4: [long, Decimal(5)], 5: [Decimal("-5.5"), Decimal("-5.5")], 6: [None, None], 7: [Decimal(5), None]}
    rows = [(order, 1, price, 1, day) for order, both in prices.items() for price in both]
    checked = Validation(spark.createDataFrame(rows, SOURCE_SCHEMAS["order_details"]), rule_for("order_details"))
    assert checked.groups.schema["unit_price"].dataType.precision == 18
    valid = checked.valid()
    assert valid.schema["unit_price"].dataType == SOURCE_SCHEMAS["order_details"]["unit_price"].dataType
    assert {r["order_id"]: r["unit_price"] for r in valid.collect()} == {1: long, 5: Decimal("-5.5"), 6: None}


def test_lines_of_all_extracts_are_shuffled_once_to_be_validated_and_summed(spark):
    first, last = dt.date(2018, 8, 1), dt.date(2018, 8, 2)
    rows = [(1, 17, Decimal(5), 2, first), (1, 17, Decimal(5), 3, last), (2, 17, Decimal(1), 1, last), (2, 17, Decimal(1), 9, last), (None, 17, None, 1, last)]
    lines = entered_lines(valid_lines(spark.createDataFrame(rows, SOURCE_SCHEMAS["order_details"])), last)
    assert len(re.findall(r"Exchange hashpartitioning", _plan(lines))) == 1
    assert [tuple(r) for r in lines.collect()] == [(1, 17, first, 1, 3, Decimal(15))]


def test_set_aside_rows_are_counted_where_they_were_written(spark, tmp_path):
    day = dt.date(2018, 8, 1)
    lines = [(1, 1, None, 1, day), (1, 1, None, 2, day), (1, 1, None, 2, day), (2, 1, None, 1, None), (2, 1, None, 2, None), (3, 1, None, 1, day), (None, 1, None, 1, day)]
    for table, schema in SOURCE_SCHEMAS.items():
        spark.createDataFrame(lines if table == "order_details" else [], schema).write.parquet(f"{tmp_path}/{table}.parquet")
    counted = quarantine_source_rows(spark, str(tmp_path), f"{tmp_path}/aside")
    assert all("/aside/" in f for f in counted.inputFiles())
    found = {(r["extract_date"], r["row_key"], r["reason"], r["distinct_rows"], r["raw_rows"]) for r in counted.collect()}
    assert found == {(day, "1|1", "conflicting_key", 2, 3), (None, "2|1", "conflicting_key", 2, 2), (day, None, "null_key", 1, 1)}
