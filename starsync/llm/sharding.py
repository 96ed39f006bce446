"""Split a corpus into shards of bounded size by extendible hashing.

A document's shard is given by the leading bits of its hash. A shard that is too large splits on
one more bit, the others stay as they are. The directory lists, for each prefix, the shard that
holds it; it is made page by page, and only prefixes still too large get a page of further bits. The
first page is as wide as the corpus needs shards, so the directory grows with them, not with the documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsync.llm.common import materialize, whole_text

HASH_BITS, PAGE_BITS = 60, 10
SPARE_BITS = 3  # a slot of the first page is this many halvings smaller than a full shard


def shard_documents(docs: DataFrame, max_bytes: int = 4 << 20) -> DataFrame:
    """The shard of each document; no shard of several documents exceeds ``max_bytes`` of UTF-8 text.

    Returns a row for each row of ``docs``: doc_id, n_bytes, shard (its hash bits, "" if there is
    one shard), depth (how many), shard_bytes, shard_docs, over_limit. A document larger than the
    limit gets a shard of its own. Rows equal in id and text can't be told apart by a hash and
    share a shard; only such shards are over the limit. A missing text counts as empty.
    """
    code = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)
    left = materialize(docs.select("doc_id", F.octet_length(whole_text()).cast("long").alias("n_bytes"), code.alias("code")), "shard-sizes")
    total = left.agg(F.sum("n_bytes")).first()[0] or 0
    bits = min(HASH_BITS, max(PAGE_BITS, (total // max(max_bytes, 1)).bit_length() + SPARE_BITS))
    placed, top = [], 0
    while top < HASH_BITS:
        page = HASH_BITS - top - bits
        slots = left.groupBy(F.shiftright("code", page).alias("slot")).agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("docs"))
        slots = materialize(slots, "shard-slots")
        nodes = slots.select("*", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("up"))
        nodes = nodes.groupBy("up", F.expr("shiftright(slot, up)").alias("prefix")).agg(F.sum("bytes").alias("shard_bytes"), F.sum("docs").alias("shard_docs"))
        fits = nodes.filter((F.col("shard_bytes") <= max_bytes) | (F.col("shard_docs") == 1) | F.lit(page == 0) & (F.col("up") == 0))
        # The shard of a slot is the shortest of its prefixes that fits.
        directory = (
            slots.select("slot", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("up"))
            .withColumn("prefix", F.expr("shiftright(slot, up)"))
            .join(fits, ["up", "prefix"])
            .groupBy("slot")
            .agg(F.max(F.struct("up", "prefix", "shard_bytes", "shard_docs")).alias("shard"))
        )
        directory = materialize(directory, "shard-directory")
        rows = left.withColumn("slot", F.shiftright("code", page))
        depth = top + bits - F.col("shard.up")
        placed.append(
            rows.join(directory, "slot").select(
                "doc_id",
                "n_bytes",
                F.when(depth == 0, "").otherwise(F.lpad(F.bin("shard.prefix"), depth, F.lit("0"))).alias("shard"),
                depth.alias("depth"),
                "shard.shard_bytes",
                "shard.shard_docs",
                (F.col("shard.shard_bytes") > max_bytes).alias("over_limit"),
            )
        )
        left = materialize(rows.join(directory, "slot", "left_anti").drop("slot"), "shard-rest")
        if left.isEmpty():
            break
        top, bits = top + bits, min(PAGE_BITS, page)
    return reduce(DataFrame.unionByName, placed)
