"""The corpus operators applied to the tables of a source folder, one row per document (or span)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsync.llm import (
    clustering,
    exact_dedup,
    mixing,
    near_dedup,
    packing,
    quality,
    ranked_search,
    sentence_pieces,
    sharding,
    simhash,
    token_counts,
    token_files,
    toxicity,
)
from starsync.llm.common import materialize, new_work_dir, read_documents, tokenizer_path


def _fold(parts: int) -> Column:
    """A part of the documents that stays the same when others are added."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the labels of a quarter set apart."""
    docs, held_out = read_documents(spark, source_dir), _fold(4) == 2
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").filter(~held_out)
    model = toxicity.fit_toxicity(docs.filter(~held_out), labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learned without the labels of a third set apart."""
    docs, held_out = read_documents(spark, source_dir), _fold(3) == 1
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").filter(~held_out)
    model = quality.fit_quality(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def packed_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens."""
    return packing.pack_documents(read_documents(spark, source_dir), tokenizer_path("word_bpe_49k.json"))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts, to see which documents exceed a context of 1024 tokens."""
    return token_counts.count_tokens(read_documents(spark, source_dir), tokenizer_path("byte_bpe_50k.json"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard of each document, with shards of at most 4 MB of text."""
    return sharding.shard_documents(read_documents(spark, source_dir))


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents with identical texts and the one that stays of each."""
    return exact_dedup.find_copies(read_documents(spark, source_dir))


def stored_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corpus written as token files and read back: where each document's ids lie, and their checksum."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(read_documents(spark, source_dir), path, tokenizer_path("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words taken from each document for a mix of all sources by weight."""
    return mixing.plan_mix(read_documents(spark, source_dir))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints are at most two bits apart."""
    return near_dedup.group_near_copies(read_documents(spark, source_dir))


def piece_round_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded with a SentencePiece vocabulary and decoded again, as digests of both."""
    coded = sentence_pieces.encode_pieces(read_documents(spark, source_dir), tokenizer_path("piece_bpe_32k.model"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cluster of every embedding, with how tight the clusters are and a digest of each centroid."""
    assigned, centroids = clustering.cluster_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    assigned = materialize(assigned, "assigned")
    tightness = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(centroids, "cluster")
    inertia = F.lit(assigned.agg(F.sum("distance")).first()[0]).cast("long")
    digest = F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    return assigned.join(tightness.select("cluster", "cluster_inertia", digest), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", inertia.alias("inertia"), "centroid_sha256"
    )


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search_documents(read_documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def similar_documents(spark: SparkSession, source_dir: str, radius: int = 3) -> DataFrame:
    """For every twentieth document the other fingerprints at most ``radius`` bits from its own.

    A fingerprint stands for all documents that have it; ``match_id`` is the smallest of their ids.
    """
    prints = materialize(simhash.fingerprints(read_documents(spark, source_dir).select("doc_id", "text")), "fingerprints")
    asked = prints.filter("doc_id % 20 = 0")
    found = materialize(simhash.within_radius(asked, prints, radius), "matches")
    owners = prints.groupBy(F.col("fingerprint").alias("match")).agg(F.min("doc_id").alias("match_id"))
    pairs = found.join(owners, "match")
    return asked.join(pairs, "fingerprint").select("doc_id", "match_id", simhash.as_text(F.col("match")).alias("match_fingerprint"), "distance")
