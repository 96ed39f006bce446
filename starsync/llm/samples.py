"""Bounded samples of documents for fitting classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsync.llm.common import whole_text


def sample_ids(ids: DataFrame, most: int, seed: int = 5) -> DataFrame:
    """At most ``most`` rows of ``ids``, chosen by a hash of ``doc_id``: the same in every run."""
    return ids.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(most)


def texts_of(docs: DataFrame, ids: DataFrame) -> pd.DataFrame:
    """The whole texts of a bounded number of documents, with the other columns of ``ids``, in the driver."""
    texts = docs.select("doc_id", whole_text().alias("text"))
    return texts.join(F.broadcast(ids), "doc_id").toPandas().sort_values(["doc_id", "text"], ignore_index=True)
