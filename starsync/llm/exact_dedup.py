"""Exact duplicates by sorting documents on their content.

Spark samples splitters and range-partitions the texts, sorts each range on disk where needed, and
equal texts end up next to each other, where neighbours are compared in full. Splitters hold the first
characters of a text and a hash, so they stay small for long texts; the hash alone decides nothing.

The copies of one text can be more than a task should sort. Such groups are measured first and dealt out
into shares by document id; the winner of each share then meets the others in a second, small sort.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsync.llm.common import materialize

SHARE_BYTES = 16 << 20  # text of one group that a task sorts
ROW_BYTES = 64  # what a row weighs without its text


def content_hash(body: Column) -> Column:
    return F.xxhash64(body)


class _ContentSort:
    """Rows held as one struct, so that columns of any name pass through, with their text sorted by content."""

    def __init__(self, docs: DataFrame, normalise: Callable[[Column], Column], share_bytes: int):
        self.body = normalise(F.coalesce(F.col("row.text"), F.lit("")))
        rows = docs.select(F.struct("*").alias("row"))
        keyed = rows.select("row", F.left(self.body, F.lit(32)).alias("head"), content_hash(self.body).alias("hash"))
        sizes = keyed.groupBy("hash").agg(F.sum(F.octet_length(self.body) + ROW_BYTES).alias("bytes")).filter(F.col("bytes") > share_bytes)
        shares = F.ceil(F.col("bytes") / share_bytes).alias("shares")
        large = materialize(sizes.select("hash", shares), "large-groups")
        self.whole = keyed.join(large, "hash", "left_anti")
        self.dealt = keyed.join(large, "hash").withColumn("share", F.pmod(F.xxhash64("row.doc_id"), "shares")).drop("shares")

    def compared(self, rows: DataFrame) -> DataFrame:
        """Each row with the largest ``doc_id`` among its equal neighbours, and its place from there."""
        keys = [k for k in ("head", "hash", "share") if k in rows.columns]
        equal = Window.partitionBy(*keys, self.body).orderBy(F.desc("row.doc_id"))
        return rows.repartitionByRange(*keys).withColumns({"nth": F.row_number().over(equal), "best": F.first("row.doc_id").over(equal)})


def find_copies(docs: DataFrame, normalise: Callable[[Column], Column] = lambda text: text, share_bytes: int = SHARE_BYTES) -> DataFrame:
    """The group of equal texts each document belongs to, and whether it stays.

    Texts are equal when they are identical after ``normalise``; a missing text counts as empty.
    The row with the largest ``doc_id`` stays; of repeated rows with that id, one. Returns a row
    for each row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.
    """
    sort = _ContentSort(docs.select("doc_id", "text"), normalise, share_bytes)
    shown = [F.col("row.doc_id").alias("doc_id"), "best", "nth", F.sha2(sort.body, 256).alias("text_sha256")]
    whole = sort.compared(sort.whole).select(*shown, F.col("best").alias("keep_id"))
    winner = F.when(F.col("nth") == 1, F.struct("row", "head", "hash")).alias("winner")
    dealt = materialize(sort.compared(sort.dealt).select(*shown, winner), "dealt-copies")
    winners = dealt.filter(F.col("winner").isNotNull()).select("winner.*", F.col("best").alias("won"))
    final = materialize(sort.compared(winners).select("won", F.sha2(sort.body, 256).alias("text_sha256"), F.col("best").alias("keep_id")), "winners")
    settled = dealt.join(final, (dealt["best"] == final["won"]) & (dealt["text_sha256"] == final["text_sha256"])).select(
        "doc_id", "best", "nth", dealt["text_sha256"], "keep_id"
    )
    rows = materialize(whole.unionByName(settled).drop("best"), "copies")
    groups = materialize(rows.groupBy("text_sha256", "keep_id").agg(F.count("*").alias("group_size")).filter("group_size > 1"), "copy-groups")
    return rows.join(groups, ["text_sha256", "keep_id"], "left").select(
        "doc_id",
        "keep_id",
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        ((F.col("doc_id") == F.col("keep_id")) & (F.col("nth") == 1)).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, normalise: Callable[[Column], Column] = lambda text: text, share_bytes: int = SHARE_BYTES) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; rules as in ``find_copies``."""
    sort = _ContentSort(docs, normalise, share_bytes)
    winners = materialize(sort.compared(sort.dealt).filter("nth = 1").select("row", "head", "hash"), "share-winners")
    stay = sort.compared(sort.whole).filter("nth = 1").select("row")
    return stay.unionByName(sort.compared(winners).filter("nth = 1").select("row")).select("row.*")
