"""Mix sources to target weights without sorting documents.

Every document has a ticket, a hash of its id. A source's budget becomes a ticket threshold: words
are summed by the leading bits of the tickets, the sums show in which bucket the budget runs out,
and only that bucket is summed again by further bits, until one document is left in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsync.llm.common import SPACE_CHARS, materialize, whole_text

TICKET_BITS, STEP = 60, 12


def word_count(text: Column) -> Column:
    return F.size(F.array_remove(F.split(text, SPACE_CHARS), "")).cast("long")


def ticket(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - TICKET_BITS)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: int) -> DataFrame:
    """Words to take from each source: all words shared by weight, at most ``most`` times a source's own.

    Sources get the weights in code point order, null last, repeating. What a full source can't
    take is shared again among the others: all of them end at the same number of words for each
    unit of weight, which is found from the sources in the order in which they fill up.
    """
    everywhere = Window.partitionBy()  # one row for each source
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    filling = Window.orderBy("_full_at", F.asc_nulls_last("source"))
    later, before = filling.rowsBetween(0, Window.unboundedFollowing), filling.rowsBetween(Window.unboundedPreceding, -1)
    each_weight = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("_weight", F.get(each_weight, ((F.row_number().over(by_name) - 1) % len(weights)).cast("int")))
        .withColumn("_full_at", most * F.col("source_size") / F.col("_weight"))
        .withColumn("_left", F.sum("source_size").over(everywhere) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
        .withColumn("_level", F.col("_left") / F.sum("_weight").over(later))
        .withColumn("_level", F.min(F.when(F.col("_level") < F.col("_full_at"), F.struct("_full_at", F.col("source").isNull(), "source", "_level"))).over(everywhere)["_level"])
        .withColumn("target", F.least(most * F.col("source_size").cast("double"), F.coalesce(F.col("_level") * F.col("_weight"), F.lit(0.0))))
        .select("source", "source_size", "target")
    )


def thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source: how often all its documents are taken, and below which ticket once more."""
    times = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    open_ = targets.withColumn("times", times.cast("long"))
    open_ = materialize(open_.withColumns({"left": F.col("target") - F.col("times") * F.col("source_size"), "bucket": F.lit(0).cast("long")}), "mix-budgets")
    keep, done = ["source", "source_size", "target", "times"], None
    for bits in range(STEP, TICKET_BITS + 1, STEP):
        edge = open_.select(F.col("source").alias("_source"), F.col("bucket").alias("_bucket"), "left")
        inside = sizes.join(edge, F.col("source").eqNullSafe(F.col("_source")) & (F.shiftright("ticket", TICKET_BITS - bits + STEP) == F.col("_bucket")))
        sums = inside.groupBy("source", F.shiftright("ticket", TICKET_BITS - bits).alias("bucket")).agg(F.sum("size").alias("words"), F.count("*").alias("docs"), F.first("left").alias("left"))
        before = F.sum("words").over(Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)) - F.col("words")
        last = sums.withColumn("left", F.col("left") - before).filter("left >= 0 and left < words")
        last = last.withColumnRenamed("source", "_source")
        found = materialize(open_.select(*keep).join(last, F.col("source").eqNullSafe(F.col("_source")), "left"), "mix-edges")
        alone = F.coalesce(F.col("docs"), F.lit(0)) <= 1 if bits < TICKET_BITS else F.lit(True)
        include = F.when(F.col("left") * 2 > F.col("words"), 1).otherwise(0)  # the nearer of the two ends
        below = F.coalesce(F.shiftleft(F.col("bucket") + include, TICKET_BITS - bits), F.lit(0))
        ended = found.filter(alone).select(*keep, below.cast("long").alias("below"))
        done = ended if done is None else done.unionByName(ended)
        open_ = found.filter(~alone).select(*keep, "left", "bucket")
        if open_.isEmpty():
            break
    return done


def mixed_sizes(docs: DataFrame, weights: tuple[float, ...], most: int, seed: int) -> tuple[DataFrame, DataFrame]:
    sizes = materialize(docs.select("doc_id", "source", word_count(whole_text()).alias("size"), ticket(seed).alias("ticket")), "mix-sizes")
    return sizes, materialize(thresholds(sizes, source_targets(sizes, weights, most)), "mix-thresholds")


def copies_taken() -> Column:
    return F.col("times") + (F.col("ticket") < F.col("below")).cast("long")


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3, seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes.

    The size of a document is its number of words between ASCII white space; a missing text has
    none. Returns a row for each row of ``docs``: doc_id, size, source_size, target (words wanted
    from its source), taken (its size times the copies taken, 0 to ``most``). The words taken
    from a source differ from its target by less than one document; rows that share a doc_id are
    taken together. The same ids give the same mix in every run.
    """
    sizes, limits = mixed_sizes(docs, weights, most, seed)
    limits = limits.withColumnRenamed("source", "_source")
    joined = sizes.join(limits, F.col("source").eqNullSafe(F.col("_source")))
    return joined.select("doc_id", "size", "source_size", "target", (F.col("size") * copies_taken()).alias("taken"))


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3, seed: int = 17) -> DataFrame:
    """The mixed corpus: each document as many times as ``plan_mix`` takes it, all columns kept."""
    _, limits = mixed_sizes(docs, weights, most, seed)
    rows = docs.select(F.struct("*").alias("_row"), "source", ticket(seed).alias("ticket"))
    joined = rows.join(limits.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    repeated = joined.select("_row", F.explode(F.array_repeat(F.lit(0), copies_taken().cast("int"))))
    return repeated.select("_row.*")
