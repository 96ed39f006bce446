"""A load taken back out leaves the warehouse of a run that never saw its extract."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starsync.plans import restatements, runs
from starsync.plans.refresh import LoadFailed, WarehouseLoader
from starsync.plans.runs import run_loads, source_dates
from starsync.session import new_work_dir
from starsync.sources.extracts import read_sources

TABLES = ("dim_products", "dim_customers", "dim_dates", "fact_orders")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_tables_equal_a_run_without_the_extract(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    sources = read_sources(spark, source_dir)
    dates = source_dates(sources)
    loader = run_loads(spark, source_dir, "withdrawn", sources=sources, reuse=False)
    faulty = loader.table("dim_products").filter("start_date = 20000105 OR end_date = 20000105")
    assert not faulty.isEmpty()
    report = loader.withdraw(sources, 20000105)
    never = run_loads(spark, source_dir, "never", dates=[dates[0], dates[1], dates[3]], sources=sources, reuse=False)
    again = WarehouseLoader(spark, loader.store.root)
    for table in TABLES:
        assert _rows(loader.table(table)) == _rows(again.table(table)) == _rows(never.table(table))
        assert _rows(loader.table(table, 20000105)) == _rows(never.table(table, 20000104))
    assert _rows(report) == _rows(never.report())
    assert _rows(loader.set_aside()) == _rows(never.set_aside())
    assert again.store.dates_left_out() == {20000105}


def test_the_last_load_can_be_withdrawn_and_its_repaired_extract_loaded(spark, small):
    sources = read_sources(spark, small)
    loader = run_loads(spark, small, "withdrawn", sources=sources, reuse=False)
    before = {t: _rows(loader.table(t)) for t in TABLES}
    loader.withdraw(sources, 20000106)
    assert loader.store.latest_load_date() == 20000105
    with pytest.raises(ValueError, match="not stored"):
        loader.withdraw(sources, 20000106)
    loader.run(sources, source_dates(sources)[-1:])
    assert loader.store.dates_left_out() == set()
    assert {t: _rows(loader.table(t)) for t in TABLES} == before


def test_a_repeated_load_that_fails_can_be_continued(spark, small, monkeypatch):
    sources = read_sources(spark, small)
    loader = run_loads(spark, small, "withdrawn", sources=sources, reuse=False)
    monkeypatch.setattr(loader, "_load_facts", lambda *args: 1 / 0)
    with pytest.raises(LoadFailed, match="ZeroDivisionError"):
        loader.withdraw(sources, 20000105)
    assert loader.store.latest_load_date() == 20000104
    resumed = WarehouseLoader(spark, loader.store.root)
    resumed.run(sources, source_dates(sources)[-1:])
    assert _rows(resumed.table("fact_orders")) == _rows(runs.withdraw_load(spark, small))


def test_restated_revenue_adds_up_and_continues(spark, odd):
    rows = {(r["load_date"], r["month_key"]): r for r in restatements.revenue_restatements(spark, odd).collect()}
    dates = sorted({d for d, _ in rows})
    assert dates == [20000104, 20000105, 20000106]
    for (date, month), r in rows.items():
        assert r["revenue_after"] == r["revenue_before"] + r["added"] - r["removed"] + r["corrected"]
        following = rows.get((date + 1, month))
        assert date == dates[-1] or (following["revenue_before"] if following else 0) == r["revenue_after"]


def test_a_line_that_changes_its_month_or_keys(spark):
    """Rows made up for the test: order 1 moves to another month, order 2 only gets a new product key."""
    schema = "order_id long, customer_key long, order_date_key int, product_key long, actual_order_unit_price decimal(19,4), actual_order_quantity int"
    first = spark.createDataFrame([(1, 1, 19990131, 1, None, 2), (1, 1, 19990131, 2, Decimal(5), 2), (2, 1, 19990201, 1, Decimal(3), 1)], schema)
    second = spark.createDataFrame([(1, 1, 19990201, 2, Decimal(5), 3), (2, 1, 19990201, 3, Decimal(4), 1)], schema)
    products = spark.createDataFrame([(1, 10), (2, 20), (3, 10)], "product_key long, product_id long")
    found = restatements.restated_revenue({1: first, 2: second}, products).select("month_key", *[F.col(a).cast("int") for a in restatements.AMOUNTS])
    assert _rows(found) == [(199901, 10, 0, 10, 0, 0), (199902, 3, 15, 0, 1, 19)]
    assert restatements.restated_revenue({1: first}, products).count() == 0
