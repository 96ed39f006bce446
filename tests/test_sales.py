"""The sales totals kept from changes equal a full recount after every load."""

import pytest
from pyspark.sql import functions as F

from starsync.operators.merge import MergeSpec
from starsync.plans import facts
from starsync.plans.refresh import LoadFailed, LoadOptions, WarehouseLoader
from starsync.plans.runs import run_loads, source_dates
from starsync.plans.star import FACT_KEYS, FACT_MEASURES
from starsync.sources.extracts import read_sources


def _recounted(loader, load_date):
    value = F.coalesce(F.col("actual_order_unit_price") * F.col("actual_order_quantity"), F.lit(0))
    rows = loader.table("fact_orders", load_date).join(loader.table("dim_products"), "product_key")
    totals = rows.groupBy(F.substring(F.col("order_date_key").cast("string"), 1, 6).cast("int").alias("month_key"), "product_category_name").agg(
        F.count("*"), F.coalesce(F.sum("actual_order_quantity"), F.lit(0)), F.sum(value).cast("decimal(38,4)")
    )
    return sorted(((load_date, *r) for r in totals.collect()), key=repr)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_totals_equal_a_recount_after_every_load(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    loader = run_loads(spark, source_dir, "facts")
    kept = [tuple(r) for r in facts.sales_kept_current(spark, source_dir).collect()]
    assert {r[0] for r in kept} == {20000103, 20000104, 20000105, 20000106}
    for load_date in sorted({r[0] for r in kept}):
        assert sorted((r for r in kept if r[0] == load_date), key=repr) == _recounted(loader, load_date)
    counts = loader.report()
    assert sorted(map(tuple, run_loads(spark, source_dir, "sales", LoadOptions(keep_sales=True)).report().collect())) == sorted(map(tuple, counts.collect()))


def test_partial_feeds_keep_no_totals(spark, small):
    options = LoadOptions(keep_sales=True, fact_merge=MergeSpec(FACT_KEYS, FACT_MEASURES, delete_missing=False))
    with pytest.raises(LoadFailed, match="mirrored facts only"):
        run_loads(spark, small, "partial", options, reuse=False)


def test_totals_begin_with_all_facts_when_they_were_not_kept_before(spark, small):
    sources = read_sources(spark, small)
    dates = source_dates(sources)
    root = run_loads(spark, small, "late", dates=dates[:2], sources=sources, reuse=False).store.root
    late = WarehouseLoader(spark, root, LoadOptions(keep_sales=True))
    late.run(sources, dates[2:])
    for load_date in (20000105, 20000106):
        assert sorted(((load_date, *r) for r in late.table("sales_summary", load_date).collect()), key=repr) == _recounted(late, load_date)
