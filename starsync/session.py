"""Session helpers: where intermediate state is written, and job-level settings.

Intermediate results that must not be recomputed differently (surrogate key numbering) are cut
from their lineage with ``DataFrame.checkpoint``, which writes to the shared folder the cluster
names in ``spark.checkpoint.dir``. The setting is read from the session; only a local session
without it gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Job-level settings the loads rely on: adaptive execution re-plans joins from runtime sizes
# (broadcasting only sides measured small) and splits skewed join partitions, such as the lines
# of one very popular product. Cached tables, too, get no more partitions than their size asks for.
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def apply_adaptive_settings(spark: SparkSession) -> None:
    for k, v in ADAPTIVE_SETTINGS.items():
        spark.conf.set(k, v)


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session, making sure checkpoints can be written."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; on a cluster it must name a shared folder"
            )
        configured = tempfile.mkdtemp(prefix="starsync-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint folder for tables written by one run."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/starsync-{label}-{uuid.uuid4().hex[:12]}"


def remove_work(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself wrote in this run and nothing reads any more."""
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new folder under ``spark.checkpoint.dir`` and read it back.

    Later jobs read the stored rows: the work before is done once, survives lost executors, and
    numbers given to rows can't change when a task runs again. A join of stored tables can also
    split a very frequent key, which Spark does not do behind an aggregation.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
