"""From raw documents to packed training sequences.

Each stage takes the session, the documents the stage before it kept, and the folder of the source
tables, and returns the documents it keeps with all their columns; the last one returns the spans
of documents in training sequences. Stages are stored in between, so a lost executor repeats one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsync.llm.common import materialize, read_documents, tokenizer_path
from starsync.llm.exact_dedup import drop_copies
from starsync.llm.mixing import mix_documents
from starsync.llm.near_dedup import drop_near_copies
from starsync.llm.packing import pack_documents
from starsync.llm.toxicity import drop_toxic

REMEMBERED_PIECES = 250_000  # the Python workers still hold the tables of earlier stages


def remove_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return drop_toxic(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def remove_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), remembered=REMEMBERED_PIECES)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_copies),
    ("near dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a source folder."""
    docs = read_documents(spark, source_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir), f"stage-{name.replace(' ', '-')}")
    return docs
