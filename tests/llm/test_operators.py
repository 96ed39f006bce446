"""The corpus operators on small rows made up here, against brute force, round trips and exact laws."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starsync.llm import exact_dedup, mixing, near_dedup, packing, quality, sharding, simhash, token_counts, token_files, toxicity
from starsync.llm.common import tokenizer_path
from starsync.llm.components import components
from starsync.llm.gray_index import linked_groups
from starsync.llm.wavelet import WaveletMatrix
from starsync.session import new_work_dir

SCHEMA = "doc_id long, text string, source string, size string, shard string, ticket string"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()


def _texts():
    rng = np.random.default_rng(3)
    some = [" ".join(rng.choice(WORDS, int(n))) for n in rng.integers(1, 120, 60)]
    odd = [None, "", " \t\n", "one", "two words", "Ünï çödé 漢字 😀", "a" * 3000, "x <|endoftext|> y", "  two  spaces\n\n here ", "é" * 700 + " end"]
    return some + odd + some[:12] + [some[0]] * 20 + [" ".join(rng.choice(WORDS, 30_000))]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd and repeated texts, a hot and a missing source, and columns named like those the operators add."""
    rows = [(i * 3, t, None if i % 9 == 0 else "hot" if i % 2 else f"s{i % 5}", "x", "y", None) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(df):
    return {r["doc_id"]: r.asDict() for r in df.collect()}


def _library(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_path(name))


def test_token_counts_equal_the_library(docs, empty):
    library, got = _library("byte_bpe_50k.json"), _by_id(token_counts.count_tokens(docs, tokenizer_path("byte_bpe_50k.json")))
    for i, t in enumerate(_texts()):
        n = len(library.encode(t or "", add_special_tokens=False).ids)
        assert got[i * 3] == {"doc_id": i * 3, "n_bytes": len((t or "").encode()), "n_tokens": n, "over_limit": n > 1024}
    assert token_counts.count_tokens(empty, tokenizer_path("byte_bpe_50k.json")).count() == 0


def test_packed_spans_hold_every_id_once(docs, empty):
    library = _library("word_bpe_49k.json")
    rows = packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), capacity=256).collect()
    for i, t in enumerate(_texts()):
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((r for r in rows if r["doc_id"] == i * 3), key=lambda r: r["start"])
        assert [r["start"] for r in own] == [*np.cumsum([0, *(r["length"] for r in own)])[:-1]]
        assert sum(r["length"] for r in own) == len(ids) == own[0]["doc_tokens"]
        assert all(r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes()) for r in own)
    sequences = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert sequences.get(r["sequence_id"], 0) == r["offset"]
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 256 and sum(sequences.values()) > 0.85 * 256 * len(sequences)
    assert packing.pack_documents(empty, tokenizer_path("word_bpe_49k.json")).count() == 0


def test_patterns_meet_the_demand_near_the_bound():
    sizes, demand = np.array([3, 7, 11, 20, 31]), np.array([400.0, 31, 77, 250, 90])
    plan = packing.plan_patterns(sizes, demand, 32)
    assert (sum(p * n for p, n in plan) == demand).all() and all(p @ sizes <= 32 for p, _ in plan)
    assert sum(n for _, n in plan) <= 90 + 250 + 5  # each of the two largest sizes needs a sequence of its own


def test_wavelet_matrix_answers_from_its_bytes():
    values = np.random.default_rng(1).integers(0, 300, 3000).astype(np.uint32)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(values).to_bytes())
    assert (matrix.values() == values).all()
    for at in (0, 511, 512, 2999):
        assert matrix.access(at) == values[at]
    for v in (0, 17, 299, 5000):
        assert matrix.count(v, 100, 2000) == (values[100:2000] == v).sum()
        where = np.flatnonzero(values == v)
        assert [matrix.find(v, k) for k in range(len(where) + 1)] == [*where, -1]


def test_token_files_round_trip(spark, docs, empty):
    library, path = _library("byte_bpe_50k.json"), new_work_dir(spark, "tokens")
    token_files.write_token_files(docs, path, tokenizer_path("byte_bpe_50k.json"), shard_tokens=500)
    got, start = _by_id(token_files.read_token_files(spark, path)), 0
    for i, t in enumerate(_texts()):
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        assert got[i * 3] == {"doc_id": i * 3, "start": start, "n_tokens": len(ids), "ids_crc32": zlib.crc32(ids.tobytes())}
        start += len(ids)
    path = new_work_dir(spark, "tokens")
    token_files.write_token_files(empty, path, tokenizer_path("byte_bpe_50k.json"))
    assert token_files.read_token_files(spark, path).count() == 0


def test_exact_copies(spark, docs, empty):
    got, groups = _by_id(exact_dedup.find_copies(docs)), {}
    for i, t in enumerate(_texts()):
        groups.setdefault(t or "", []).append(i * 3)
    for text, ids in groups.items():
        for i in ids:
            assert got[i] == {"doc_id": i, "keep_id": max(ids), "group_size": len(ids), "kept": i == max(ids), "text_sha256": hashlib.sha256(text.encode()).hexdigest()}
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(max(ids) for ids in groups.values())
    twice = docs.filter("doc_id < 30").union(docs.filter("doc_id < 30"))
    assert exact_dedup.drop_copies(twice).count() == exact_dedup.find_copies(twice).filter("kept").count() == 10
    assert exact_dedup.find_copies(empty).count() == exact_dedup.drop_copies(empty).count() == 0


@pytest.mark.parametrize("share_bytes", [1 << 20, 300])
def test_copies_are_compared_in_full_and_columns_of_any_name_stay(spark, monkeypatch, share_bytes):
    """All texts get the same hash and begin alike; groups of copies are split into shares or not."""
    monkeypatch.setattr(exact_dedup, "content_hash", lambda body: F.length(body) * 0)
    start = "the same thirty-two characters here"
    rows = [(i, f"{start} {i % 7}" if i % 3 else start, i, i, i, i, i, i) for i in range(60)] + [(59, f"{start} {59 % 7}", *[59] * 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hash int, head int, share int, row int, nth int, best int").repartition(3)
    last = {text: max(r[0] for r in rows if r[1] == text) for text in {r[1] for r in rows}}
    kept = exact_dedup.drop_copies(docs, share_bytes=share_bytes)
    assert kept.columns == docs.columns
    assert sorted((r["text"], r["doc_id"], r["row"], r["best"]) for r in kept.collect()) == sorted((t, i, i, i) for t, i in last.items())
    got = exact_dedup.find_copies(docs, share_bytes=share_bytes).collect()
    texts = {r[0]: r[1] for r in rows}
    sizes = {t: sum(r[1] == t for r in rows) for t in last}
    assert len(got) == len(rows) and sum(r["kept"] for r in got) == len(last)
    assert all((r["keep_id"], r["group_size"]) == (last[texts[r["doc_id"]]], sizes[texts[r["doc_id"]]]) for r in got)


def test_near_copies_match_brute_force(docs, empty):
    got, prints = _by_id(near_dedup.group_near_copies(docs)), []
    for t in _texts():
        words = (t or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    for i, p in enumerate(prints):
        assert got[i * 3] == {"doc_id": i * 3, "fingerprint": f"{p:016x}", "component_id": group[i] * 3}
    assert near_dedup.drop_near_copies(docs).count() == len(set(group))
    assert near_dedup.group_near_copies(empty).count() == 0


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark):
    a, b = " ".join(WORDS), "nothing at all in common with that"
    docs = spark.createDataFrame([(1, a, "gone"), (5, a, "x"), (5, b, "x")], "doc_id long, text string, gone string")
    kept = near_dedup.drop_near_copies(docs)
    assert kept.columns == docs.columns and sorted((r["doc_id"], r["text"]) for r in kept.collect()) == [(1, a), (5, b)]


@pytest.mark.parametrize(("radius", "large_block", "at_once"), [(2, 10**6, 50), (2, 20, 10**6), (3, 10**6, 10**6), (3, 100, 50), (0, 1, 1)])
def test_links_connect_all_fingerprints_in_the_radius(spark, monkeypatch, radius, large_block, at_once):
    monkeypatch.setattr(near_dedup, "CODES_AT_ONCE", at_once)
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 6, dtype=np.uint64)
    flips = [np.bitwise_xor.reduce(np.uint64(1) << rng.integers(0, 64, (60, k)).astype(np.uint64), axis=1) for k in (1, 2, 3)]
    codes = np.unique(np.concatenate([c ^ f for c in centres for f in flips]))
    near = np.bitwise_count(codes[:, None] ^ codes[None]) <= radius
    group = np.arange(len(codes))
    while not np.array_equal(lower := np.where(near, group[None], len(codes)).min(axis=1), group):
        group = lower
    a, _ = linked_groups(codes, np.zeros(len(codes), np.int64), radius)
    assert len(codes) - len(a) == len(set(group))
    classes = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "fingerprint long")
    labels = {r["node"]: r["label"] for r in components(near_dedup.link_fingerprints(classes, radius, large_block)).collect()}
    pairs = {(int(g), labels.get(int(c), int(c))) for g, c in zip(group, codes.view(np.int64), strict=True)}
    assert len(pairs) == len({g for g, _ in pairs}) == len({x for _, x in pairs})


def _plain_simhash(spark, text):
    words = [w for w in re.split(r"[ \t-\r]+", text.lower()) if w]
    terms = list(zip(words, words[1:], strict=False)) or [(w, None) for w in words]
    if not terms:
        return 0
    hashes = [r[0] for r in spark.createDataFrame([(t,) for t in terms], "t struct<a:string,b:string>").select(F.xxhash64("t")).collect()]
    weights = [min(31, len(a) + len(b or "")) for a, b in terms]
    votes = [sum(w if h >> i & 1 else -w for h, w in zip(hashes, weights, strict=True)) for i in range(64)]
    bits = sum(1 << i for i, v in enumerate(votes) if v > 0 or (v == 0 and i % 2))
    return bits - (1 << 64) if bits >> 63 else bits


def test_fingerprints_and_their_search(spark, docs, empty):
    prints = simhash.fingerprints(docs.select("doc_id", "text"))
    got = {r["doc_id"]: r["fingerprint"] for r in prints.collect()}
    texts = _texts()
    assert len(got) == len(texts) and all(got[i * 3] == got[texts.index(t) * 3] for i, t in enumerate(texts))
    assert got == {i * 3: _plain_simhash(spark, t or "") for i, t in enumerate(texts[:75])} | {i: f for i, f in got.items() if i >= 225}
    pairs = spark.createDataFrame([(0, 0, 1.0), (0, got[0], 0.0), (got[0], got[0], 1.0)], "a long, b long, expected double")
    assert pairs.filter(simhash.likeness(F.col("a"), F.col("b")) != F.col("expected")).isEmpty()
    codes = np.array([0, 1, 7, 15, -1, -2, 1 << 40, (1 << 40) + 3, -(1 << 63)], np.int64)
    table = spark.createDataFrame([(int(c),) for c in codes], "fingerprint long")
    found = {(r["fingerprint"], r["match"]) for r in simhash.within_radius(table, table, 3).collect()}
    bits = codes.view(np.uint64)
    assert found == {(int(a), int(b)) for a, x in zip(codes, bits, strict=True) for b, y in zip(codes, bits, strict=True) if a != b and (int(x) ^ int(y)).bit_count() <= 3}
    assert simhash.fingerprints(empty.select("doc_id", "text")).count() == 0


def test_mix_meets_its_targets(docs, empty):
    rows = mixing.plan_mix(docs).collect()
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    sizes = {i * 3: len((t or "").encode().split()) for i, t in enumerate(_texts())}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    own, taken, target = {}, {}, {}
    for r in rows:
        s = source[r["doc_id"]]
        own[s], taken[s] = own.get(s, 0) + r["size"], taken.get(s, 0) + r["taken"]
        target[s] = r["target"]
        assert r["taken"] in [k * r["size"] for k in range(4)]
    # The same shares, by giving out the rest again and again.
    names = sorted(own, key=lambda s: (s is None, s or ""))
    weight, want, left = {s: i % 3 + 1 for i, s in enumerate(names)}, dict.fromkeys(names, 0.0), float(sum(own.values()))
    while left > 1e-6:
        open_ = [s for s in names if want[s] < 3 * own[s] - 1e-9]
        share = left / sum(weight[s] for s in open_)
        for s in open_:
            more = min(share * weight[s], 3 * own[s] - want[s])
            want[s], left = want[s] + more, left - more
    largest = {s: max(sizes[d] for d in sizes if source[d] == s) for s in names}
    for s in names:
        assert target[s] == pytest.approx(want[s]) and abs(taken[s] - want[s]) <= largest[s]
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() >= sum(r["taken"] // r["size"] for r in rows if r["size"])
    assert mixing.plan_mix(empty).count() == mixing.mix_documents(empty).count() == 0


def test_shards_fit_their_limit(docs, empty):
    rows = sharding.shard_documents(docs, 2000).collect()
    assert len(rows) == docs.count()
    shards = {}
    for r in rows:
        shards.setdefault(r["shard"], []).append(r)
        assert r["depth"] == len(r["shard"])
    for name, own in shards.items():
        assert {r["shard_bytes"] for r in own} == {sum(r["n_bytes"] for r in own)}
        assert own[0]["shard_bytes"] <= 2000 or len(own) == 1
        assert not any(other != name and other.startswith(name) for other in shards)
    assert {r["shard"] for r in sharding.shard_documents(docs, 10**9).collect()} == {""}
    assert sharding.shard_documents(empty).count() == 0


def test_the_shard_directory_grows_with_the_shards(spark, monkeypatch):
    """Many short documents in more shards than one page of ten bits can name."""
    stored, keep = [], sharding.materialize
    monkeypatch.setattr(sharding, "materialize", lambda df, label: stored.append((label, keep(df, label))) or stored[-1][1])
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 100).alias("text"))
    placed = sharding.shard_documents(docs, 2000)
    assert placed.count() == 40_000 and placed.filter("over_limit").isEmpty()
    directories = [df.count() for label, df in stored if label in ("shard-slots", "shard-directory")]
    assert max(directories) < 20_000


def _labelled(spark):
    """Made-up sentences: rude ones hold an invented swear word, bad ones are full of symbols."""
    rng = np.random.default_rng(8)
    rows = []
    for i in range(600):
        words = list(rng.choice(WORDS, 40))
        toxic, bad = i % 5 == 0, i % 4 == 1
        if toxic:
            words[7] = "grumbfl" + rng.choice(["a", "ok", "en"])
        rows.append((i, " ".join(w + "%%%" if bad else w for w in words), int(toxic), int(not bad)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")


def test_classifiers_on_texts_they_have_not_seen(spark, docs, empty):
    labelled = _labelled(spark)
    train, rest = labelled.filter("doc_id < 400"), labelled.filter("doc_id >= 400")
    toxic, good = toxicity.fit_toxicity(train, train), quality.fit_quality(train, train)
    scored = rest.select("*", toxic.score(F.col("text")).alias("t"), good.score(F.col("text")).alias("q")).collect()
    assert np.mean([(r["t"] >= 0.3) == bool(r["toxic"]) for r in scored]) > 0.97
    assert np.mean([(r["q"] >= 0.5) == bool(r["quality"]) for r in scored]) > 0.97
    odd = docs.select(toxic.score(F.col("text")).alias("t"), good.score(F.col("text")).alias("q")).collect()
    assert all(0 <= r["t"] <= 1 and 0 <= r["q"] <= 1 for r in odd)
    none = labelled.limit(0)
    assert toxicity.drop_toxic(docs, none).count() == docs.count() and toxicity.drop_toxic(empty, train).count() == 0
    assert docs.select(quality.fit_quality(docs, none).score(F.col("text")).alias("q")).filter("q = 0.5").count() == docs.count()


def test_the_vocabulary_folder_is_a_setting():
    assert tokenizer_path("a.json") == os.path.join(os.environ["TOKENIZER_DIR"], "a.json") and tokenizer_path("a.json", "/v") == "/v/a.json"
