"""Row-level rewrites of a table, as pure functions from one table state to the next.

Parquet files are immutable, so an update or delete produces the next state of the table, which
the caller writes to a new location.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on every row where ``predicate`` is true.

    All assignments see the row as it was; rows where the predicate is false or unknown keep
    their values. Column order and row count are unchanged.
    """
    return df.withColumns(
        {
            c: F.when(predicate, e.cast(df.schema[c].dataType)).otherwise(F.col(c))
            for c, e in assignments.items()
        }
    )


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove the rows where ``predicate`` is true; rows where it is unknown stay."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def append_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows to a table, binding columns by name and casting to the target's types."""
    return target.unionByName(
        rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.schema.fields])
    )
