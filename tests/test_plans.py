"""Physical plans of the main jobs: no Python evaluation, no cartesian product, filters at the scan."""

import datetime as dt
from dataclasses import replace

from starsync.operators.merge import merge_snapshot
from starsync.plans import facts
from starsync.plans.facts import _staged_facts
from starsync.plans.history import staged_products
from starsync.plans.refresh import LoadOptions
from starsync.plans.runs import run_loads
from starsync.plans.star import FACT_MERGE, FACT_ORDERS, PRODUCT_SPEC
from starsync.operators.scd2 import classify_members
from starsync.sources.extracts import read_sources
from starsync.sources.store import buckets_of

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_staging_and_merge_plan(spark, small):
    src = read_sources(spark, small)
    loader = run_loads(spark, small, "facts", LoadOptions(), sources=src)
    staged = _staged_facts(src, dt.date(2000, 1, 6), loader)
    plan = _plan(merge_snapshot(loader.table("fact_orders", 20000105), staged, FACT_MERGE))
    assert not any(b in plan for b in BANNED), plan
    assert "SortMergeJoin" in plan and "FullOuter" in plan
    assert "PushedFilters: [IsNotNull(extract_date), EqualTo(extract_date,2000-01-06)" in plan


def test_history_classification_plan(spark, small):
    src = read_sources(spark, small)
    loader = run_loads(spark, small, "products", LoadOptions(loads=("products",)), sources=src)
    plan = _plan(classify_members(loader.table("dim_products"), staged_products(src).drop("extract_date"), PRODUCT_SPEC))
    assert not any(b in plan for b in BANNED), plan
    assert "FullOuter" in plan
    assert "PushedFilters: [IsNotNull(is_current), EqualTo(is_current,1)]" in plan


def test_snapshots_stored_by_order_merge_without_a_shuffle(spark, small):
    store = run_loads(spark, small, "facts").store
    seqs = sorted({c.seq for c in store.commits if c.table_name == "fact_orders"})
    before, after = (store.folder_of("fact_orders", seq) for seq in seqs[-2:])
    assert buckets_of(before, "order_id") == buckets_of(after, "order_id") > 1
    with store.buckets("fact_orders", before, FACT_ORDERS) as stored, store.buckets("fact_orders", after, FACT_ORDERS) as staged:
        merged = merge_snapshot(stored, staged, replace(FACT_MERGE, stored_by="order_id"))
        plan = _plan(merged)
        assert "FullOuter" in plan and "Exchange" not in plan, plan
        got = sorted(tuple(r) for r in merged.groupBy("action").count().collect())
    plain = merge_snapshot(*(store.read_uncommitted("fact_orders", f, FACT_ORDERS) for f in (before, after)), FACT_MERGE)
    assert got == sorted(tuple(r) for r in plain.groupBy("action").count().collect())
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("fact_orders")]


def test_the_last_merge_is_read_from_stored_facts_without_a_shuffle(spark, small, monkeypatch):
    plans = []

    def merge(*args):
        merged = merge_snapshot(*args)
        plans.append(_plan(merged))
        return merged

    monkeypatch.setattr(facts, "merge_snapshot", merge)
    assert facts.merge_delete(spark, small).count() > 0
    assert len(plans) == 1 and "FullOuter" in plans[0] and "Exchange" not in plans[0], plans


def test_a_first_merge_shuffles_nothing(spark, small):
    store = run_loads(spark, small, "facts").store
    first = merge_snapshot(store.empty(FACT_ORDERS), store.read("fact_orders", FACT_ORDERS), FACT_MERGE)
    assert {r["action"] for r in first.select("action").distinct().collect()} == {"insert"}
    assert "Exchange" not in _plan(first)
