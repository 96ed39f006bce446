"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsync.session import materialize, new_work_dir

__all__ = ["materialize", "new_work_dir", "read_documents", "tokenizer_path", "whole_text"]

SPACE_CHARS = r"[\x20\x09-\x0D]+"


def read_documents(spark, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def whole_text(column: str = "text") -> Column:
    """The text of a document; a missing text counts as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
