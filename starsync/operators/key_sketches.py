"""Small stored summaries of key sets, to compare extracts that are no longer at hand.

A theta sketch keeps the keys with the smallest hashes. Sketches of two key sets can be intersected and
subtracted, so the keys that came and went between two extracts are estimated without reading either
again. A set of fewer keys than a sketch holds is counted exactly; beyond that the standard error of an
estimate is the number of keys in both sets together, divided by the root of the sketch size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SKETCH = "table STRING, extract_date DATE, keys BINARY"
LOG_SIZE = 14  # 16,384 hashes, 128 kB: a standard error of 0.8 % of the keys of both extracts


def stored_sketches(spark: SparkSession, path: str) -> DataFrame:
    """The sketches stored under ``path``; none if the folder does not exist yet."""
    try:
        return spark.read.schema(SKETCH).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.createDataFrame([], SKETCH)


def store_sketches(table: str, rows: DataFrame, keys: Sequence[str], path: str, log_size: int = LOG_SIZE) -> None:
    """Add a sketch of the distinct ``keys`` of every extract of ``table`` that ``path`` has none of yet.

    Extracts already sketched are filtered out at the scan. Rows with a null in their key are left out; an
    extract with no other rows gets the sketch of an empty set. All sketches of a folder need the same ``log_size``.
    """
    known = stored_sketches(rows.sparkSession, path).filter(F.col("table") == table).select("extract_date").distinct()
    done = [r[0] for r in known.collect()]  # one date per extract
    new = rows.filter(F.col("extract_date").isNotNull() & ~F.col("extract_date").isin(done)) if done else rows.filter("extract_date IS NOT NULL")
    complete = F.lit(True)
    for k in keys:
        complete &= F.col(k).isNotNull()
    sketch = F.theta_sketch_agg(F.when(complete, F.xxhash64(*keys)), log_size)
    new.groupBy("extract_date").agg(sketch.alias("keys")).select(F.lit(table).alias("table"), "extract_date", "keys").write.mode("append").parquet(path)


def key_churn(sketches: DataFrame) -> DataFrame:
    """Estimated keys added, removed and kept between each extract of a table and the one before it."""
    by_date = Window.partitionBy("table").orderBy("extract_date")  # one row per extract
    pairs = sketches.withColumn("earlier", F.lag("keys").over(by_date)).withColumn("previous_date", F.lag("extract_date").over(by_date))
    return pairs.filter("earlier IS NOT NULL").select(
        "table",
        "previous_date",
        "extract_date",
        F.theta_sketch_estimate(F.theta_difference("keys", "earlier")).alias("approx_added"),
        F.theta_sketch_estimate(F.theta_difference("earlier", "keys")).alias("approx_removed"),
        F.theta_sketch_estimate(F.theta_intersection("keys", "earlier")).alias("approx_kept"),
    )
