"""Planted documents through all stages: toxic ones and copies go, unrelated ones stay and are packed."""

import corpus_pipeline
import numpy as np
from pyspark.sql import functions as F

from starsync.llm.common import materialize
from starsync.session import new_work_dir

PLAIN = [f"plain{i}" for i in range(400)]
TOXIC = [f"nasty{i}" for i in range(8)]  # made up for the test


def test_planted_documents(spark):
    rng = np.random.default_rng(2)
    texts = {i: " ".join(rng.choice(PLAIN, 80)) for i in range(700)}
    toxic = range(600, 700)
    for i in toxic:
        texts[i] += " " + " ".join(rng.choice(TOXIC, 12))
    long = " ".join(rng.choice(PLAIN, 6000))
    texts |= {1000 + i: texts[7] for i in range(30)}  # exact copies
    texts |= {2000: long, 2001: long.replace(long[:8], "changed", 1)}  # a near copy
    texts |= {3000: None, 3001: ""}
    folder = new_work_dir(spark, "planted")
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in [*range(300), *range(600, 660)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder), "stage")
        kept[name] = {r["doc_id"] for r in docs.select("doc_id").distinct().collect()}
        assert name == "packing" or docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    clean = set(range(600)) - {7}
    assert len(kept["toxicity"] & set(toxic)) <= 5 and len(clean - kept["toxicity"]) <= 15
    assert kept["toxicity"] - kept["exact dedup"] == {7, *range(1000, 1029), 3000}
    gone = kept["exact dedup"] - kept["near dedup"]
    assert 2001 in gone and len(gone) <= 2
    assert kept["packing"] == kept["mixing"] <= kept["near dedup"]
    assert docs.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 2048").isEmpty()
