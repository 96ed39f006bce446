"""Merges leave out the ranges of orders whose checksums did not change, with the same result."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from starsync.operators.merge import merge_snapshot
from starsync.operators.ranges import MOST_RANGES, compared_ranges, range_bits, range_sums, rows_in_changed_ranges, widened
from starsync.plans import facts
from starsync.plans.refresh import LoadOptions
from starsync.plans.runs import run_loads
from starsync.plans.star import FACT_MERGE, FACT_ORDERS


def _rows(spark, rows):
    return spark.createDataFrame(rows, "id BIGINT, a INT, b INT")


def test_any_difference_changes_its_range_only(spark):
    before = _rows(spark, [(1, 1, None), (2, 5, 5), (9, 1, 2), (17, 1, 1), (40, 0, 0)])
    after = _rows(spark, [(2, 5, 5), (1, None, 1), (9, 1, 2), (17, 1, 2), (64, 0, 0)])
    got = {r["key_range"]: (r["rows"], r["changed"]) for r in compared_ranges(range_sums(before, "id", 3), range_sums(after, "id", 3)).collect()}
    assert got == {0: (2, True), 1: (1, False), 2: (1, True), 5: (0, True), 8: (1, True)}


def test_widened_sums_equal_sums_of_wider_ranges(spark):
    rows = spark.range(-50, 1000).select("id", (F.col("id") % 7).cast("int").alias("a"), F.lit(None).cast("int").alias("b"))
    assert sorted(widened(range_sums(rows, "id", 2), 3).collect()) == sorted(range_sums(rows, "id", 5).collect())


@pytest.mark.parametrize("lowest, highest", [(1, 1), (0, 65_535), (0, 65_536), (-5, 10**6), (3, 2**62)])
def test_number_of_ranges_is_bounded(lowest, highest):
    bits = range_bits(lowest, highest)
    assert (highest >> bits) - (lowest >> bits) <= MOST_RANGES
    assert bits == 0 or (highest - lowest) >> (bits - 1) >= MOST_RANGES


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_loads_report_the_same_with_and_without_skipping(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    skipping = run_loads(spark, source_dir, "facts")
    full = run_loads(spark, source_dir, "full-merge", LoadOptions(skip_unchanged=False))
    columns = ("load_date", "object", "inserted", "updated", "deleted", "unchanged", "total_rows")
    reports = [sorted(map(tuple, loader.stored_report().select(*columns).collect()), key=repr) for loader in (skipping, full)]
    assert reports[0] == reports[1]


def test_unchanged_ranges_are_not_joined_and_changed_ones_not_shuffled(spark, small):
    loader = run_loads(spark, small, "facts")
    compared = loader.compared_fact_ranges(20000105, 20000106)
    changed = {r["key_range"] for r in compared.filter("changed").collect()}
    store = loader.store
    seqs = sorted({c.seq for c in store.commits if c.table_name == "fact_orders"})[-2:]
    bits = int(store.folder_of("fact_ranges").rsplit("-", 1)[1])
    names = [store.folder_of("fact_orders", seq) for seq in seqs]
    with store.buckets("fact_orders", names[0], FACT_ORDERS) as stored, store.buckets("fact_orders", names[1], FACT_ORDERS) as staged:
        sides = [rows_in_changed_ranges(side, "order_id", bits, compared) for side in (stored, staged)]
        merged = merge_snapshot(*sides, replace(FACT_MERGE, stored_by="order_id"))
        joined = {r["order_id"] >> bits for r in merged.select("order_id").collect()}
        plan = merged._jdf.queryExecution().executedPlan().toString()
        facts_shuffled = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "order_id" in line]
        whole = merge_snapshot(stored, staged, FACT_MERGE)
        touched = {r["order_id"] >> bits for r in whole.filter("action <> 'unchanged'").select("order_id").collect()}
    assert joined == changed == touched
    assert not facts_shuffled, plan


def test_report_of_compared_ranges_covers_all_facts(spark, small):
    loader = run_loads(spark, small, "facts")
    for r in facts.fact_ranges_compared(spark, small).collect():
        assert r["facts"] == loader.table("fact_orders", r["load_date"]).count()
        assert 0 < r["facts_merged"] < r["facts"] and 0 < r["ranges_changed"] < r["ranges"]
