"""Load extracts as they land: Structured Streaming into a landing zone, then one load per
completed extract.

Each source table is read as a file stream and written by the exactly-once Parquet file sink
into a landing zone partitioned by ``extract_date`` (the stream's checkpoint remembers which
files were taken, so a restart neither re-lands nor skips a file). Rows arrive in extract-date
order, so an extract is complete once a later one has started in that table, or once the stream
has ended. Every date that is complete in all tables a load reads is then loaded, in order, by
the same ``WarehouseLoader`` the batch refresh uses; its commit log makes each extract load
exactly once across restarts (committed dates are skipped).
"""

from __future__ import annotations

import datetime as dt
import logging
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starsync.plans.refresh import SOURCES_OF, LoadFailed, LoadOptions, WarehouseLoader, present_extracts
from starsync.plans.star import day_key
from starsync.session import new_work_dir
from starsync.sources.extracts import SOURCE_SCHEMAS, Sources, check_schema

log = logging.getLogger(__name__)


class ExtractStream:
    """Streams the source tables of ``source_dir`` into the warehouse under ``root``."""

    def __init__(self, spark: SparkSession, source_dir: str, root: str, options: LoadOptions = LoadOptions()):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.root = root.rstrip("/")
        self.options = options
        self.tables = sorted({t for load in options.loads for t in SOURCES_OF[load]})
        self.loader = WarehouseLoader(spark, f"{self.root}/warehouse", options)
        self._queries = []

    # -- landing ----------------------------------------------------------------------------------
    def _source(self, table: str) -> DataFrame:
        # One file or folder per table (<table>.parquet) or many landed ones (<table>-*.parquet).
        files = f"{self.source_dir}/{table}{{.parquet,-*.parquet}}"
        try:
            check_schema(self.spark.read.parquet(files), table)
        except AnalysisException as e:  # nothing has landed yet
            if "PATH_NOT_FOUND" not in str(e):
                raise
        return self.spark.readStream.schema(SOURCE_SCHEMAS[table]).parquet(files)

    def _writer(self, table: str):
        return (
            self._source(table)
            .writeStream.format("parquet")
            .option("checkpointLocation", f"{self.root}/_streams/{table}")
            .option("path", f"{self.root}/landing/{table}")
            .partitionBy("extract_date")
        )

    def land_available(self) -> None:
        """Land every file available now, in all tables, and stop."""
        for t in self.tables:
            self._writer(t).trigger(availableNow=True).start().awaitTermination()

    def landed(self) -> Sources:
        """The landed rows of every table (empty for a table nothing has landed in yet)."""
        tables = {}
        for t in SOURCE_SCHEMAS:
            try:
                df = self.spark.read.schema(SOURCE_SCHEMAS[t]).parquet(f"{self.root}/landing/{t}")
            except AnalysisException:
                df = self.spark.createDataFrame([], SOURCE_SCHEMAS[t])
            tables[t] = check_schema(df, t)
        return Sources(**tables)

    # -- loading ------------------------------------------------------------------------------------
    def load_completed(self, stream_ended: bool) -> list[int]:
        """Load every landed extract that is complete and not yet committed, in date order.

        Raises ``LoadFailed`` at the first one that fails; the next call begins with it. If a table will never
        deliver that day, ``loader.skip`` lets the later ones load.
        """
        landed = self.landed()
        present = present_extracts(landed, list(self.tables))
        committed = self.loader.store.latest_load_date()

        def complete(d: dt.date) -> bool:
            # Finished in every table: the stream ended, or a later extract has started.
            return stream_ended or all(present[t] and d < max(present[t]) for t in self.tables)

        seen = set().union(*present.values()) if present else set()
        left_out = self.loader.store.dates_left_out()
        ready = sorted(d for d in seen if complete(d) and (committed is None or day_key(d) > committed) and day_key(d) not in left_out)
        for d in ready:
            self.loader.load(landed, d, day_key(d), present)
        return [day_key(d) for d in ready]

    def run_available(self) -> WarehouseLoader:
        """Land what is available, treat the stream as ended, and load every extract."""
        self.land_available()
        self.load_completed(stream_ended=True)
        return self.loader

    def run_continuously(self, poll_seconds: float = 60.0, polls: int | None = None) -> WarehouseLoader:
        """Keep landing with a processing-time trigger and load extracts as they complete.

        An extract whose load fails is tried again at the next poll, before any later one.
        """
        queries = [self._writer(t).trigger(processingTime=f"{poll_seconds} seconds").start() for t in self.tables]
        try:
            n = 0
            while polls is None or n < polls:
                time.sleep(poll_seconds)
                try:
                    self.load_completed(stream_ended=False)
                except LoadFailed as e:
                    log.warning("%s; trying again in %s seconds", e, poll_seconds)
                n += 1
        finally:
            for q in queries:
                q.stop()
        return self.loader


def _stream(spark: SparkSession, source_dir: str, label: str, options: LoadOptions) -> WarehouseLoader:
    return ExtractStream(spark, source_dir, new_work_dir(spark, label), options).run_available()


def stream_refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole warehouse load, fed by streams of landing extracts; every load's report row."""
    return _stream(spark, source_dir, "stream-refresh", LoadOptions()).report(run_only=False)


def stream_load_dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product history kept current as product and category extracts land."""
    return _stream(spark, source_dir, "stream-products", LoadOptions(loads=("products",))).table("dim_products")


def stream_load_dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer history kept current as customer extracts land."""
    return _stream(spark, source_dir, "stream-customers", LoadOptions(loads=("customers",))).table("dim_customers")


def stream_sync_fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact mirror kept current as extracts land, after both dimensions of each extract."""
    return _stream(spark, source_dir, "stream-facts", LoadOptions()).table("fact_orders")


__all__ = [
    "ExtractStream",
    "stream_load_dim_customers",
    "stream_load_dim_products",
    "stream_refresh_warehouse",
    "stream_sync_fact_orders",
]
