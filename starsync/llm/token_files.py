"""Token ids of a corpus in succinct shard files, in ascending order of the documents.

A shard is one wavelet matrix with the documents it holds. Spark writes shards as rows of Parquet
files, so they can lie in any store, compressed, and are read in parallel. A single shard answers
which token stands where, how often a token occurs and where, without being unpacked.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsync.llm.common import whole_text
from starsync.llm.pieces import library_table, small_batches
from starsync.llm.wavelet import WaveletMatrix

SHARD = "part long, shard long, start long, n_tokens long, doc_ids binary, doc_tokens binary, matrix binary"
SHARD_COLUMNS = [x.split()[0] for x in SHARD.split(", ")]
DOCUMENT = "part long, doc_id long, local_start long, n_tokens long, ids_crc32 long"
DOCUMENT_COLUMNS = [x.split()[0] for x in DOCUMENT.split(", ")]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2, shard_tokens: int = 1 << 20) -> None:
    """Encode all documents and write their ids as shards of about ``shard_tokens`` ids to ``path``.

    Every document ends with ``end_id``; a missing or empty text is that id alone. Documents are
    never cut: a long one makes a larger shard. Rows that share a ``doc_id`` are all written, in
    the order of their text's hash.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part, shard, start = library_table(tokenizer_file), TaskContext.get().partitionId(), 0, 0
        held: list[np.ndarray] = []
        names: list[int] = []
        sizes: list[int] = []

        def close() -> pa.RecordBatch:
            ids = np.concatenate(held)
            row = [part, shard, start, len(ids), np.array(names, "<i8").tobytes(), np.array(sizes, "<i8").tobytes(), WaveletMatrix.build(ids).to_bytes()]
            return pa.RecordBatch.from_arrays([pa.array([x]) for x in row], names=SHARD_COLUMNS)

        for batch in batches:
            docs, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for s in small_batches(texts):
                ids, lengths = table.ids(texts[s])
                held.append(np.insert(ids, np.cumsum(lengths), end_id))
                names += docs[s]
                sizes += (lengths + 1).tolist()
                if sum(map(len, held)) >= shard_tokens:
                    yield close()
                    shard, start = shard + 1, start + sum(map(len, held))
                    held, names, sizes = [], [], []
        if names:
            yield close()

    order = [F.col("doc_id"), F.xxhash64("text")]
    (
        docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("doc_id", "text")
        .mapInArrow(encode, SHARD)
        .write.option("compression", "zstd")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the shards under ``path``: place in the whole id stream, length and checksum."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                names, sizes = np.frombuffer(row["doc_ids"], "<i8"), np.frombuffer(row["doc_tokens"], "<i8")
                ids, ends = WaveletMatrix.from_bytes(row["matrix"]).values().astype("<u4"), np.cumsum(sizes)
                crc = [zlib.crc32(ids[a:b]) for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]
                columns = [np.full(len(names), row["part"]), names, row["start"] + ends - sizes, sizes, crc]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=DOCUMENT_COLUMNS)

    shards = spark.read.schema(SHARD).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each writing task
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("held"))
    parts = parts.select("part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("ahead"))
    return (
        shards.select(*SHARD_COLUMNS)
        .mapInArrow(decode, DOCUMENT)
        .join(parts, "part")
        .select("doc_id", (F.col("ahead") + F.col("local_start")).alias("start"), "n_tokens", "ids_crc32")
    )
