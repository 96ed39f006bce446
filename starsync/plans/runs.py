"""Whole warehouse runs: full refresh, first load, restart, and repeated load.

Each function reads the source extracts under ``source_dir`` and writes the warehouse to a fresh
folder under the session's checkpoint folder, so that the returned DataFrames read stored
snapshots rather than recompute the loads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsync.plans.refresh import LoadOptions, WarehouseLoader
from starsync.session import new_work_dir
from starsync.sources.extracts import SOURCE_SCHEMAS, Sources, extract_dates, read_sources

PRODUCT_LOADS = LoadOptions(loads=("products",))
CUSTOMER_LOADS = LoadOptions(loads=("customers",))


def source_dates(sources: Sources) -> list[dt.date]:
    """Extract dates present in any source table, ascending."""
    return extract_dates(*[sources.table(n) for n in sources.names()])


# Warehouses already built in this application, by source files and load options. Snapshots are
# immutable, so a query over the same sources and options can read an earlier build.
_BUILDS: dict[tuple, WarehouseLoader] = {}


def clear_builds() -> None:
    """Forget earlier builds, so the next query loads its warehouse from scratch."""
    _BUILDS.clear()


def source_files(spark: SparkSession, source_dir: str) -> tuple:
    """Number, size, last change and a checksum of the list of source files (contents unread)."""
    paths = [f"{source_dir.rstrip('/')}/{t}.parquet" for t in SOURCE_SCHEMAS]
    files = spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")
    return tuple(map(str, files.agg(F.count("*"), F.sum("length"), F.max("modificationTime"), F.bit_xor(F.xxhash64("*"))).first()))


def run_loads(
    spark: SparkSession,
    source_dir: str,
    label: str,
    options: LoadOptions = LoadOptions(),
    dates: list[dt.date] | None = None,
    sources: Sources | None = None,
    reuse: bool = True,
) -> WarehouseLoader:
    """Load the extracts of ``source_dir`` into a new warehouse folder.

    With ``reuse`` a warehouse that this application already built from the same, unchanged
    source files with the same options and dates is returned instead of loading again.
    """
    key = None
    if reuse:
        key = (spark.sparkContext.applicationId, source_dir.rstrip("/"), options, tuple(dates or ()),
               source_files(spark, source_dir))
        if key in _BUILDS:
            return _BUILDS[key]
    sources = sources if sources is not None else read_sources(spark, source_dir)
    loader = WarehouseLoader(spark, new_work_dir(spark, label), options, fresh=True)
    loader.run(sources, dates)
    if key is not None:
        _BUILDS[key] = loader
    return loader


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every extract in date order into an empty warehouse; one report row per load."""
    return run_loads(spark, source_dir, "refresh", reuse=False).report()


def initial_load_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first load of an empty warehouse, from the earliest extract only."""
    sources = read_sources(spark, source_dir)
    first = source_dates(sources)[:1]
    return run_loads(spark, source_dir, "initial", dates=first, sources=sources, reuse=False).report()


def resume_refresh(spark: SparkSession, source_dir: str, stop_after: int = 2) -> DataFrame:
    """Load the first ``stop_after`` extracts, end the run, and finish with a new run.

    The second run starts from the stored tables only (a new loader over the same folder), so
    surrogate keys continue after the stored maximum. Returns the second run's report rows.
    """
    sources = read_sources(spark, source_dir)
    dates = source_dates(sources)
    root = new_work_dir(spark, "resume")
    WarehouseLoader(spark, root, fresh=True).run(sources, dates[:stop_after])
    return WarehouseLoader(spark, root).run(sources, dates[stop_after:])


def reload_same_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """After a full refresh, load the last extract again on the same load date.

    A repeated load must change nothing; its report rows show zero changes.
    """
    sources = read_sources(spark, source_dir)
    dates = source_dates(sources)
    root = new_work_dir(spark, "reload")
    WarehouseLoader(spark, root, fresh=True).run(sources, dates)
    return WarehouseLoader(spark, root).run(sources, dates[-1:])


def withdraw_load(spark: SparkSession, source_dir: str, load_date: int = 20000105) -> DataFrame:
    """The fact table after a full refresh whose load of ``load_date`` proved faulty and was taken back out."""
    sources = read_sources(spark, source_dir)
    loader = run_loads(spark, source_dir, "withdrawn", sources=sources, reuse=False)
    loader.withdraw(sources, load_date)
    return loader.table("fact_orders")
