"""History and merge behaviour on small made-up extracts, one scenario per test."""

import datetime as dt
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starsync.plans.refresh import (
    OBJECT_CUSTOMERS,
    OBJECT_FACTS,
    OBJECT_PRODUCTS,
    LoadFailed,
    LoadOptions,
    LoadRefused,
    WarehouseLoader,
)
from starsync.plans.star import FACT_MERGE
from starsync.sources.store import buckets_of
from tests.builders import day, seed_rows, sources, stacked


def _loader(spark, tmp_path, **opts):
    return WarehouseLoader(spark, str(tmp_path / "wh"), LoadOptions(**opts))


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _product_scenario():
    ext = [seed_rows(day(i)) for i in range(4)]
    ext[1]["products"].append((77, "Insert Test", 2, None, 0, day(1)))
    ext[2]["products"].append((77, "Update Test", 2, None, 0, day(2)))
    return stacked(*ext)


def test_product_insert_rename_delete(spark, tmp_path):
    wl = _loader(spark, tmp_path, loads=("products",))
    wl.run(sources(spark, **_product_scenario()))
    got = _rows(wl.table("dim_products"), "product_key", "product_id", "product_name", "product_category_name",
                "start_date", "end_date", "is_current")
    assert got == [
        (1, 75, "Hammer", "Tools", 20180801, None, 1),
        (2, 76, "Rake", "Garden", 20180801, None, 1),
        (3, 77, "Insert Test", "Garden", 20180802, 20180803, 0),
        (4, 77, "Update Test", "Garden", 20180803, 20180804, 0),
    ]


def test_restamp_history_moves_earlier_end_dates(spark, tmp_path):
    wl = _loader(spark, tmp_path, loads=("products",), restamp_history=True)
    wl.run(sources(spark, **_product_scenario()))
    got = dict(wl.table("dim_products").select("product_key", "end_date").collect())
    assert got[3] == 20180804 and got[4] == 20180804 and got[1] is None


def test_customer_scenario_pads_the_id(spark, tmp_path):
    ext = [seed_rows(day(i)) for i in range(4)]
    ext[1]["customers"].append(("a", "Insert Test", None, None, "d", "e", day(1)))
    ext[2]["customers"].append(("a", "Update Test", None, None, "d", "e", day(2)))
    wl = _loader(spark, tmp_path, loads=("customers",))
    wl.run(sources(spark, **stacked(*ext)))
    got = _rows(wl.table("dim_customers").filter(F.col("customer_id") == "a    "),
                "customer_key", "customer_name", "start_date", "end_date", "is_current")
    assert got == [(2, "Insert Test", 20180802, 20180803, 0), (3, "Update Test", 20180803, 20180804, 0)]


def test_fact_scenario_counts(spark, tmp_path):
    ext = [seed_rows(day(i)) for i in range(4)]
    ext[1]["order_details"].append((11077, 76, Decimal("15.00"), 2, day(1)))
    ext[2]["order_details"] = [
        (11076, 76, Decimal("18.0000"), 100, day(2)),
        (11077, 75, Decimal("7.7500"), 4, day(2)),
        (11077, 76, Decimal("15.00"), 100, day(2)),
    ]
    ext[3]["order_details"] = [(11077, 75, Decimal("7.7500"), 4, day(3))]
    wl = _loader(spark, tmp_path)
    wl.run(sources(spark, **stacked(*ext)))
    rep = wl.stored_report().filter(F.col("object") == OBJECT_FACTS)
    got = _rows(rep, "load_date", "inserted", "updated", "deleted", "total_rows")
    assert got == [
        (20180801, 2, 0, 0, 2),
        (20180802, 1, 0, 0, 3),
        (20180803, 0, 2, 0, 3),
        (20180804, 0, 0, 2, 1),
    ]
    assert _rows(wl.table("fact_orders"), "*") == [(11077, 1, 19980506, 1, Decimal("7.7500"), 4)]


def _products_over(spark, tmp_path, versions, **opts):
    """Load one product whose row changes as listed (None = absent) over successive days."""
    rows = []
    for i, v in enumerate(versions):
        rows += [(1, "Tools", None, day(i)), (2, "Garden", None, day(i))]
    prods = [(9, v[0], v[1], None, 0, day(i)) for i, v in enumerate(versions) if v is not None]
    prods += [(75, "Hammer", 1, None, 0, day(i)) for i in range(len(versions))]
    wl = _loader(spark, tmp_path, loads=("products",), **opts)
    wl.run(sources(spark, categories=rows, products=prods))
    return wl


def test_revert_gives_three_versions_without_overlap(spark, tmp_path):
    wl = _products_over(spark, tmp_path, [("A", 1), ("B", 1), ("A", 1)])
    got = _rows(wl.table("dim_products").filter("product_id = 9"), "product_name", "start_date", "end_date", "is_current")
    assert got == [("A", 20180801, 20180802, 0), ("A", 20180803, None, 1), ("B", 20180802, 20180803, 0)]


def test_delete_then_return_leaves_a_gap(spark, tmp_path):
    wl = _products_over(spark, tmp_path, [("A", 1), None, ("A", 1)])
    got = _rows(wl.table("dim_products").filter("product_id = 9"), "start_date", "end_date", "is_current")
    assert got == [(20180801, 20180802, 0), (20180803, None, 1)]


def test_null_attribute_is_stable_and_null_category_soft_deletes(spark, tmp_path):
    wl = _products_over(spark, tmp_path, [(None, 1), (None, 1), (None, None)])
    got = _rows(wl.table("dim_products").filter("product_id = 9"), "start_date", "end_date", "is_current")
    assert got == [(20180801, 20180803, 0)]


def test_change_past_character_100_is_invisible(spark, tmp_path):
    base = "n" * 100
    wl = _products_over(spark, tmp_path, [(base + "x", 1), (base + "y", 1)])
    assert wl.table("dim_products").filter("product_id = 9").count() == 1


def test_category_rename_versions_its_products(spark, tmp_path):
    cats = [(1, "Tools", None, day(0)), (1, "Hand Tools", None, day(1))]
    prods = [(75, "Hammer", 1, None, 0, day(0)), (75, "Hammer", 1, None, 0, day(1))]
    wl = _loader(spark, tmp_path, loads=("products",))
    wl.run(sources(spark, categories=cats, products=prods))
    assert _rows(wl.table("dim_products"), "product_category_name", "is_current") == [("Hand Tools", 1), ("Tools", 0)]


def test_case_insensitive_customers(spark, tmp_path):
    cust = [
        ("abcde", "Acme", None, None, "Lyon", "France", day(0)),
        ("ABCDE", "ACME ", None, None, "lyon", "France", day(1)),
    ]
    exact = _loader(spark, tmp_path / "exact", loads=("customers",))
    exact.run(sources(spark, customers=cust))
    assert exact.table("dim_customers").count() == 2
    nocase = _loader(spark, tmp_path / "nocase", loads=("customers",), customers_nocase=True)
    nocase.run(sources(spark, customers=cust))
    got = _rows(nocase.table("dim_customers"), "customer_id", "customer_name", "is_current")
    assert got == [("abcde", "Acme", 1)]


def test_duplicates_and_conflicts_are_set_aside(spark, tmp_path):
    prods = [
        (75, "Hammer", 1, None, 0, day(0)),
        (75, "Hammer", 1, None, 0, day(0)),
        (76, "Rake", 1, None, 0, day(0)),
        (76, "Rake v2", 1, None, 0, day(0)),
        (None, "Nameless", 1, None, 0, day(0)),
    ]
    wl = _loader(spark, tmp_path, loads=("products",))
    wl.run(sources(spark, categories=[(1, "Tools", None, day(0))], products=prods))
    assert _rows(wl.table("dim_products"), "product_id") == [(75,)]
    q = spark.read.parquet(str(tmp_path / "wh" / "quarantine" / wl.store.folder_of("quarantine")))
    assert _rows(q, "table", "reason", "row_key") == [
        ("products", "conflicting_key", "76"), ("products", "conflicting_key", "76"), ("products", "null_key", None)
    ]


def test_repeated_load_changes_nothing(spark, tmp_path):
    src = sources(spark, **stacked(seed_rows(day(0)), seed_rows(day(1))))
    wl = _loader(spark, tmp_path)
    wl.run(src)
    before = {t: _rows(wl.table(t), "*") for t in ("dim_products", "dim_customers", "fact_orders")}
    again = WarehouseLoader(spark, str(tmp_path / "wh"))
    rep = again.run(src, [day(1)])
    assert _rows(rep.filter(F.col("object") != "pETLFillDimDates"), "inserted", "updated", "deleted") == [(0, 0, 0)] * 3
    assert {t: _rows(again.table(t), "*") for t in before} == before


def test_partial_feeds_merge_into_facts_stored_by_order(spark, tmp_path):
    """The second extract lacks one line and changes the other; the third brings a new line."""
    ext = [seed_rows(day(i)) for i in range(3)]
    ext[1]["order_details"] = [(11077, 75, Decimal("8.0000"), 4, day(1))]
    ext[2]["order_details"] = [(11077, 76, Decimal("1.0000"), 1, day(2))]
    wl = _loader(spark, tmp_path, fact_merge=replace(FACT_MERGE, delete_missing=False))
    rep = wl.run(sources(spark, **stacked(*ext))).filter(F.col("object") == OBJECT_FACTS)
    assert _rows(rep, "load_date", "inserted", "updated", "deleted") == [(20180801, 2, 0, 0), (20180802, 0, 1, 0), (20180803, 1, 0, 0)]
    kept = [(11076, Decimal("18.0000")), (11077, Decimal("1.0000")), (11077, Decimal("8.0000"))]
    assert _rows(wl.table("fact_orders"), "order_id", "actual_order_unit_price") == kept
    assert buckets_of(wl.store.folder_of("fact_orders"), "order_id")


def test_earlier_load_date_is_refused(spark, tmp_path):
    src = sources(spark, **stacked(seed_rows(day(0)), seed_rows(day(1))))
    _loader(spark, tmp_path).run(src)
    with pytest.raises(LoadRefused):
        WarehouseLoader(spark, str(tmp_path / "wh")).run(src, [day(0)])


def test_missing_extract_fails_the_date_and_keeps_tables(spark, tmp_path):
    ext = [seed_rows(day(i)) for i in range(3)]
    del ext[1]["customers"]
    ext[1]["products"].append((77, "New", 2, None, 0, day(1)))
    wl = _loader(spark, tmp_path)
    with pytest.raises(LoadFailed, match="missing extract: customers"):
        wl.run(sources(spark, **stacked(*ext)))
    rep = wl.report()
    failed = _rows(rep.filter(F.col("status").contains("failed")), "load_date", "object")
    assert failed == [(20180802, OBJECT_CUSTOMERS), (20180802, OBJECT_FACTS)]
    assert _rows(wl.table("dim_products", 20180802), "product_id") == [(75,), (76,)]
    assert 20180802 not in {c.load_date for c in wl.store.commits}
    assert _rows(wl.table("dim_products").filter("is_current = 1"), "product_id") == [(75,), (76,)]
    ok = rep.filter((F.col("load_date") == 20180802) & (F.col("object") == OBJECT_PRODUCTS)).first()
    assert ok["status"].endswith("successful!")


def test_calendar_narrower_than_facts_fails(spark, tmp_path):
    src = sources(spark, **stacked(seed_rows(day(0)), seed_rows(day(1))))
    _loader(spark, tmp_path).run(src, [day(0)])
    narrow = WarehouseLoader(
        spark, str(tmp_path / "wh"), LoadOptions(calendar_start=dt.date(1999, 1, 1), calendar_end=dt.date(1999, 12, 31))
    )
    with pytest.raises(LoadFailed, match="outside the new calendar"):
        narrow.run(src, [day(1)])
    status = dict(_rows(narrow.report(), "object", "status"))
    assert status["pETLFillDimDates"] == "ETL to Fill DimDates table failed! Common Issues: Tables missing"
    assert status[OBJECT_FACTS].startswith("ETL to Sync tables failed!")
    assert narrow.store.latest_load_date() == 20180801
