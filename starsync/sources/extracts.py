"""Source extracts: declared schemas, schema checks and reading.

Every source table is a stack of full daily extracts; ``extract_date`` tells which extract a row
belongs to. Reading never infers or widens types: a file whose columns or types differ from the
declared schema is refused, because a silently cast column would change what the loads compare.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsync.schema import BIGINT, DATE, INT, MONEY, STRING, TIMESTAMP_NTZ, struct

SOURCE_SCHEMAS: dict[str, StructType] = {
    "categories": struct(
        ("category_id", BIGINT), ("category_name", STRING), ("description", STRING), ("extract_date", DATE)
    ),
    "products": struct(
        ("product_id", BIGINT), ("product_name", STRING), ("category_id", BIGINT), ("unit_price", MONEY),
        ("discontinued", INT), ("extract_date", DATE),
    ),
    "customers": struct(
        ("customer_id", STRING), ("company_name", STRING), ("contact_name", STRING), ("address", STRING),
        ("city", STRING), ("country", STRING), ("extract_date", DATE),
    ),
    "order_headers": struct(
        ("order_id", BIGINT), ("customer_id", STRING), ("order_date", TIMESTAMP_NTZ),
        ("shipped_date", TIMESTAMP_NTZ), ("ship_country", STRING), ("extract_date", DATE),
    ),
    "order_details": struct(
        ("order_id", BIGINT), ("product_id", BIGINT), ("unit_price", MONEY), ("quantity", INT),
        ("extract_date", DATE),
    ),
}


class SchemaMismatch(ValueError):
    """A source's columns or types differ from its declared schema."""


def check_schema(df: DataFrame, table: str) -> DataFrame:
    """Return ``df`` with the declared column order, or raise ``SchemaMismatch``.

    Names and types must match exactly; nullability is not compared.
    """
    declared = SOURCE_SCHEMAS[table]
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in actual:
            problems.append(f"missing column {f.name}")
        elif actual[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {actual[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )
    extra = sorted(set(actual) - set(declared.fieldNames()))
    if extra:
        problems.append("unexpected columns " + ", ".join(extra))
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*declared.fieldNames())


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read ``<source_dir>/<table>.parquet`` and check it against the declared schema.

    Only Parquet footers are read here; filters on ``extract_date`` applied later are pushed
    down to the scan.
    """
    return check_schema(spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet"), table)


@dataclass(frozen=True)
class Sources:
    """The five source tables as DataFrames (any number of extracts each)."""

    categories: DataFrame
    products: DataFrame
    customers: DataFrame
    order_headers: DataFrame
    order_details: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def names(self) -> list[str]:
        return [f.name for f in fields(self)]

    def extract(self, day: dt.date) -> Sources:
        """Only the rows of one extract in every table."""
        return Sources(
            **{n: self.table(n).filter(F.col("extract_date") == F.lit(day)) for n in self.names()}
        )

    def replace(self, **tables: DataFrame) -> Sources:
        return replace(self, **tables)

    def checked(self) -> Sources:
        """The same tables, each checked against its declared schema."""
        return Sources(**{n: check_schema(self.table(n), n) for n in self.names()})


def read_sources(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(**{n: read_source(spark, source_dir, n) for n in SOURCE_SCHEMAS})


def extract_dates(*tables: DataFrame) -> list[dt.date]:
    """The distinct extract dates of the given tables, ascending.

    This is load metadata: one value per daily extract, so it is small whatever the data size.
    The aggregation runs on the executors and only the dates reach the driver.
    """
    out: set[dt.date] = set()
    for t in tables:
        out.update(r[0] for r in t.select("extract_date").distinct().collect() if r[0] is not None)
    return sorted(out)
