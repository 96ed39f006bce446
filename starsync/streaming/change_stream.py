"""Keep a history dimension current from a stream of single changes.

Each micro-batch is merged into the latest committed history and stored as its next snapshot. The commit
log numbers snapshots by batch, so a batch that is delivered again after a restart is recognised and
left out. Every batch with changes writes the dimension once; the trigger decides how often that is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsync.operators.change_log import merge_changes
from starsync.operators.scd2 import Scd2Spec
from starsync.schema import BIGINT, BOOLEAN, INT, struct
from starsync.session import materialize
from starsync.sources.store import WarehouseStore


def change_schema(dimension: StructType, spec: Scd2Spec) -> StructType:
    """The columns of a change: those of a member, the day, the order within the day, and whether it was deleted."""
    columns = [(c, dimension[c].dataType) for c in (*spec.business_keys, *spec.tracked)]
    return struct(*columns, ("changed_on", INT), ("change_no", BIGINT), ("deleted", BOOLEAN))


class ChangeStream:
    """Merges changes into ``table`` of the warehouse folder ``root``; ``schema`` and ``spec`` describe the dimension."""

    def __init__(self, spark: SparkSession, root: str, table: str, schema: StructType, spec: Scd2Spec):
        self.spark, self.root, self.table, self.schema, self.spec = spark, root.rstrip("/"), table, schema, spec

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch, unless that was done before."""
        store = WarehouseStore(batch.sparkSession, self.root)
        seq = batch_id + 1
        if seq <= (store.last_seq(self.table) or 0):
            return
        changes = materialize(batch, "changes")
        last_day = changes.agg(F.max("changed_on")).first()[0]
        if last_day is None:
            return
        merged = merge_changes(store.read(self.table, self.schema), changes, self.spec)
        store.commit(seq, last_day, {self.table: store.write(self.table, merged, f"changes-{batch_id}")})

    def run_available(self, changes: DataFrame) -> DataFrame:
        """Merge all changes that the streaming ``changes`` has now, and return the history."""
        writer = changes.writeStream.foreachBatch(self.merge_batch).option("checkpointLocation", f"{self.root}/_streams/{self.table}")
        writer.trigger(availableNow=True).start().awaitTermination()
        return self.history()

    def history(self) -> DataFrame:
        """The latest committed history."""
        return WarehouseStore(self.spark, self.root).read(self.table, self.schema)
