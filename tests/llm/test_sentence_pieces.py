"""Ids and texts of the vectorised encoder equal those of the sentencepiece library."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starsync.llm.common import tokenizer_path
from starsync.llm.sentence_pieces import encode_pieces, piece_merger, text_of_pieces, word_table

# Made up for the test: repeated letters, signs that look like special pieces, and characters without a piece.
ODD = ["", " ", "  ", "▁", " ▁a", "a" * 4000, "ab" * 999, "\0", "漢字" * 700, "<s> </s> <0x0A>", "é ́ ﬁ 😀😀 \t\n x  "]


@pytest.fixture(scope="module")
def model():
    return tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=model)


def _some_texts(library):
    rng, pieces = random.Random(4), [library.id_to_piece(i) for i in range(3, library.get_piece_size())]
    joined = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 12))).replace("▁", rng.choice([" ", "▁", ""])) for _ in range(3000)]
    return [*ODD, *joined, *("".join(rng.choice("abeinst  .\n▁é漢😀") for _ in range(rng.randint(1, 40))) for _ in range(3000))]


def test_ids_and_texts_equal_the_library(model, library):
    texts = _some_texts(library)
    expected = library.encode(texts)
    ids, lengths = word_table(model).ids(texts)
    assert lengths.tolist() == [len(x) for x in expected]
    assert ids.tolist() == [i for x in expected for i in x]
    assert piece_merger(model).decode(ids.astype(np.int64), lengths) == library.decode(expected)


def test_any_ids_decode_as_in_the_library(model, library):
    rng = random.Random(5)
    ids = [[rng.choice([0, 1, 2, rng.randrange(3, 259), 28705, rng.randrange(32000)]) for _ in range(rng.randint(1, 8))] for _ in range(5000)]
    got = piece_merger(model).decode(np.array([i for x in ids for i in x]), np.array([len(x) for x in ids]))
    assert got == [library.decode(x) for x in ids]


def test_documents_keep_their_rows(spark, model, library):
    rows = [(i, t, 1, "x") for i, t in enumerate([None, *ODD, *ODD])] + [(0, None, 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int, decoded string")
    got = sorted((r["doc_id"], r["ids"], r["decoded"]) for r in encode_pieces(docs, model).collect())
    assert got == sorted((i, library.encode(t or ""), library.decode(library.encode(t or ""))) for i, t, _, _ in rows)
    assert encode_pieces(docs.limit(0), model).count() == 0


def test_missing_ids(spark, model):
    ids = spark.createDataFrame([(None,), ([],), ([None, 264],)], "ids array<int>")
    assert [r[0] for r in ids.select(text_of_pieces(F.col("ids"), model)).collect()] == [None, "", "a"]
