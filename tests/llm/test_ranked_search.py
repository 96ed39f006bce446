"""Search results equal a plain scoring of every document, and the reference SQL."""

import math
import re
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pytest

from starsync.llm import queries, ranked_search
from starsync.llm.ranked_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def _plain_search(docs, items, most):
    held = [(i, Counter(_terms(t))) for i, t in docs if _terms(t)]
    total = sum(sum(c.values()) for _, c in held)
    holders = Counter(t for _, c in held for t in c)
    out = []
    for item in {i for i, _ in items}:
        wanted = {t for i, text in items if i == item for t in _terms(text)}
        scores = []
        for doc, c in held:
            m = 10 + 90 * sum(c.values()) * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted & c.keys())
            if score:
                scores.append((-score, doc))
        out += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:most])]
    return sorted(out, key=str)


def _rows():
    rng = np.random.default_rng(8)
    words = [f"w{i}" for i in range(60)] + ["Élan", "ÉLAN", "Word", "WORD", "漢字", "1999"]
    weights = 1 / np.arange(1, len(words) + 1)
    texts = [" ".join(rng.choice(words, int(n), p=weights / weights.sum())) for n in rng.integers(1, 200, 400)]
    texts += [None, "", " .,-", "only-these_words", texts[3], texts[3], " ".join(["w5"] * 5000)]
    docs = list(enumerate(texts)) + [(3, texts[3])]
    items = [(i, " ".join(rng.choice(words, 6))) for i in range(12)] + [(50, None), (51, "absent"), (None, "w1 w2"), (0, "w3 w4"), (0, "w3 w4"), (52, texts[3])]
    return docs, items


@pytest.mark.parametrize(("most", "terms_at_once", "bounds_at_once"), [(10, 200_000, 8_000_000), (1, 7, 100), (1000, 200_000, 1)])
def test_results_equal_a_plain_scoring(spark, monkeypatch, most, terms_at_once, bounds_at_once):
    monkeypatch.setattr(ranked_search, "BOUNDS_AT_ONCE", bounds_at_once)
    docs, items = _rows()
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, rank int, length int").repartition(4)
    found = search_documents(table, spark.createDataFrame(items, "item_id long, text string"), most, terms_at_once)
    assert sorted((tuple(r) for r in found.collect()), key=str) == _plain_search(docs, items, most)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in search_documents(docs, items).collect()] == [(1, 1, 1)]


def test_documents_of_a_folder_equal_the_sql(spark, odd):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{odd}/{name}.parquet'")
    sql = Path(ranked_search.__file__).with_suffix(".sql").read_text()
    assert sorted(tuple(r) for r in queries.ranked_documents(spark, odd).collect()) == sorted(con.execute(sql).fetchall())
