"""Connected components of links between numbers, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsync.llm.common import materialize


def _follow(labels: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each label by its parent, if it has one."""
    parents = parents.select(F.col("node").alias("_node"), F.col("label").alias("_parent"))
    return labels.join(parents, F.col("label") == F.col("_node"), "left").select("node", F.coalesce("_parent", "label").alias("label"))


def components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) to (node, label): nodes that links connect, and no others, share a label.

    In each round every node takes the smallest of its neighbours and itself as its parent, parents
    are followed twice, and links move to them; links within one parent are gone. A node with very
    many links is summed up before the shuffle, and rounds are stored, so joins can split its rows.
    """
    links = materialize(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    labels = None
    while not links.isEmpty():
        ends = links.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")), F.struct(F.col("b").alias("node"), F.col("b").alias("other")))))
        parents = materialize(ends.groupBy("node").agg(F.min("other").alias("label")), "parents")
        for _ in range(2):
            parents = materialize(_follow(parents, parents), "parents")
        labels = parents if labels is None else materialize(_follow(labels, parents), "labels")
        moved = links.join(parents.select(F.col("node").alias("a"), F.col("label").alias("_a")), "a").select("_a", "b")
        moved = moved.join(parents.select(F.col("node").alias("b"), F.col("label").alias("_b")), "b").filter("_a <> _b")
        links = materialize(moved.select(F.greatest("_a", "_b").alias("a"), F.least("_a", "_b").alias("b")).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("label")) if labels is None else labels
