"""Loads that fail once: nothing is lost, and a second try gives what an undisturbed run gives."""

import os

import pytest
from pyspark.sql import functions as F

from starsync.plans import extract_checks
from starsync.plans.refresh import LoadFailed, LoadOptions, WarehouseLoader
from starsync.plans.runs import run_loads, source_dates
from starsync.session import new_work_dir
from starsync.sources.extracts import SchemaMismatch, read_sources
from starsync.streaming.extract_stream import ExtractStream

PRODUCTS = LoadOptions(loads=("products",))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _fail_once(monkeypatch, method, stamp):
    """The next load of ``stamp`` by ``method`` raises after its work; later ones don't."""
    real, left = getattr(WarehouseLoader, method), [1]

    def load(self, *args, **kwargs):
        result = real(self, *args, **kwargs)
        if stamp in args and left:
            left.pop()
            raise OSError("disk gone")
        return result

    monkeypatch.setattr(WarehouseLoader, method, load)


@pytest.mark.parametrize("method", ["_load_customers", "_load_facts"])
def test_a_failed_date_can_be_loaded_again(spark, small, monkeypatch, method):
    sources = read_sources(spark, small)
    dates = source_dates(sources)
    _fail_once(monkeypatch, method, 20000105)
    loader = WarehouseLoader(spark, new_work_dir(spark, "retry"), fresh=True)
    with pytest.raises(LoadFailed, match="disk gone"):
        loader.run(sources, dates)
    assert loader.store.latest_load_date() == 20000104
    assert not os.listdir(f"{loader.store.root.removeprefix('file:')}/_scratch")
    failed = loader.report().filter("load_date = 20000105").filter(F.col("status").contains("failed")).count()
    assert failed == (2 if method == "_load_customers" else 1)
    loader.run(sources, dates[2:])
    undisturbed = run_loads(spark, small, "facts", sources=sources)
    for table in ("dim_products", "dim_customers", "dim_dates", "fact_orders"):
        assert _rows(loader.table(table)) == _rows(undisturbed.table(table))
    assert _rows(loader.report()) == _rows(undisturbed.report())
    assert {r["load_date"]: r["attempts"] for r in loader.store.attempts().collect()} == {20000103: 1, 20000104: 1, 20000105: 2, 20000106: 1}


def test_a_stream_retries_a_failed_extract_before_later_ones(spark, small, monkeypatch):
    _fail_once(monkeypatch, "_load_products", 20000104)
    stream = ExtractStream(spark, small, new_work_dir(spark, "stream"), PRODUCTS)
    with pytest.raises(LoadFailed):
        stream.run_available()
    assert stream.loader.store.latest_load_date() == 20000103
    loader = stream.run_available()
    assert [c.load_date for c in loader.store.commits if c.folder.endswith("current")] == [20000103, 20000104, 20000105, 20000106]
    assert _rows(loader.table("dim_products")) == _rows(run_loads(spark, small, "products", PRODUCTS).table("dim_products"))


def test_a_stream_goes_on_after_a_skipped_day(spark, small):
    folder = new_work_dir(spark, "undelivered")
    spark.read.parquet(f"{small}/products.parquet").write.parquet(f"{folder}/products.parquet")
    delivered = F.col("extract_date") != F.lit("2000-01-04").cast("date")
    spark.read.parquet(f"{small}/categories.parquet").filter(delivered).write.parquet(f"{folder}/categories.parquet")
    stream = ExtractStream(spark, folder, new_work_dir(spark, "stream"), PRODUCTS)
    for _ in range(2):  # the day blocks all later ones
        with pytest.raises(LoadFailed, match="missing extract: categories"):
            stream.run_available()
    stream.loader.skip(20000104, "categories were never delivered")
    loader = stream.run_available()
    days = [d for d in source_dates(read_sources(spark, small)) if d.day != 4]
    assert _rows(loader.table("dim_products")) == _rows(run_loads(spark, small, "skipped", PRODUCTS, days).table("dim_products"))
    report = {r["load_date"]: r["error"] for r in loader.stored_report().collect()}
    assert report == {20000103: None, 20000104: "skipped: categories were never delivered", 20000105: None, 20000106: None}
    assert ExtractStream(spark, folder, stream.root, PRODUCTS).load_completed(stream_ended=True) == []
    with pytest.raises(ValueError, match="withdraw it instead"):
        loader.skip(20000105, "too late")


def test_streams_read_folders_and_refuse_other_types(spark, small):
    folder = new_work_dir(spark, "folders")
    for table in ("products", "categories"):
        spark.read.parquet(f"{small}/{table}.parquet").repartition(3).write.parquet(f"{folder}/{table}.parquet")
    loader = ExtractStream(spark, folder, new_work_dir(spark, "stream"), PRODUCTS).run_available()
    assert _rows(loader.table("dim_products")) == _rows(run_loads(spark, small, "products", PRODUCTS).table("dim_products"))
    other = new_work_dir(spark, "other-types")
    for table in ("products", "categories"):
        df = spark.read.parquet(f"{small}/{table}.parquet")
        df.withColumn("category_id", F.col("category_id").cast("string")).write.parquet(f"{other}/{table}.parquet")
    with pytest.raises(SchemaMismatch):
        ExtractStream(spark, other, new_work_dir(spark, "stream"), PRODUCTS).run_available()
    with pytest.raises(SchemaMismatch):
        extract_checks.products_without_category(spark, other)


def test_compacted_history_reads_the_same(spark, small):
    loader = run_loads(spark, small, "compact", PRODUCTS, reuse=False)
    before = _rows(loader.table("dim_products"))
    loader.compact_history("dim_products")
    assert len(loader.store.folders_of("dim_products")) == 2
    assert _rows(loader.table("dim_products")) == before
    assert _rows(WarehouseLoader(spark, loader.store.root).table("dim_products")) == before


def test_set_aside_rows_and_report_are_written(spark, odd):
    report, rows = new_work_dir(spark, "report"), new_work_dir(spark, "rows")
    assert _rows(extract_checks.validate_extracts(spark, odd, report)) == _rows(spark.read.parquet(report))
    counted = extract_checks.quarantine_source_rows(spark, odd, rows).groupBy("table").agg(F.sum("raw_rows"))
    written = spark.read.parquet(rows)
    assert _rows(counted) == _rows(written.groupBy("table").count())
    source = read_sources(spark, odd).customers
    kept = written.filter("table = 'customers'").select(source.columns)
    assert kept.count() and kept.exceptAll(source).isEmpty()
