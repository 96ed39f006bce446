"""Laws the warehouse runs must obey, and brute-force references for queries without SQL."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starsync.plans import extract_checks, facts, history, runs
from starsync.plans.facts import _staged_facts
from starsync.plans.refresh import OBJECT_FACTS, OBJECT_PRODUCTS
from starsync.plans.runs import run_loads, source_dates
from starsync.sources.extracts import read_sources
from starsync.streaming import extract_stream


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_refresh_report_and_classification_agree(spark, small):
    rep = runs.refresh_warehouse(spark, small)
    rows = rep.collect()
    assert len(rows) == 16 and all(r["status"].endswith("successful!") for r in rows)
    counts = defaultdict(int)
    for r in history.classify_product_changes(spark, small).collect():
        counts[(r["load_date"], r["action"])] += 1
    for r in rep.filter(F.col("object") == OBJECT_PRODUCTS).collect():
        assert (r["inserted"], r["updated"], r["deleted"]) == (
            counts[(r["load_date"], "insert")], counts[(r["load_date"], "update")], counts[(r["load_date"], "delete")]
        )


def test_initial_load_numbers_every_member_from_one(spark, small):
    rep = {r["object"]: r for r in runs.initial_load_warehouse(spark, small).collect()}
    assert rep["pETLFillDimDates"]["inserted"] == 3652
    assert all(r["updated"] == 0 and r["deleted"] == 0 for r in rep.values())
    first = source_dates(read_sources(spark, small))[0]
    staged = history.stage_products_all(spark, small).filter(F.col("extract_date") == F.lit(first))
    assert rep["pETLSyncDimProducts"]["inserted"] == staged.count()


def test_reload_changes_nothing(spark, small):
    rows = runs.reload_same_extract(spark, small).collect()
    assert len(rows) == 4
    for r in rows:
        expected = (3652, 0, 0) if r["object"] == "pETLFillDimDates" else (0, 0, 0)
        assert (r["inserted"], r["updated"], r["deleted"]) == expected


def test_resume_matches_uninterrupted_run(spark, small):
    resumed = _rows(runs.resume_refresh(spark, small))
    full = runs.refresh_warehouse(spark, small)
    last_two = sorted({r[0] for r in resumed})
    assert len(last_two) == 2
    assert resumed == _rows(full.filter(F.col("load_date").isin(*last_two)))


def test_resumed_tables_equal_uninterrupted_tables(spark, small):
    sources = read_sources(spark, small)
    dates = source_dates(sources)
    full = run_loads(spark, small, "full", sources=sources, reuse=False)
    from starsync.plans.refresh import WarehouseLoader
    from starsync.session import new_work_dir

    root = new_work_dir(spark, "resume-test")
    WarehouseLoader(spark, root, fresh=True).run(sources, dates[:2])
    second = WarehouseLoader(spark, root)
    second.run(sources, dates[2:])
    for t in ("dim_products", "dim_customers", "dim_dates", "fact_orders"):
        assert _rows(second.table(t)) == _rows(full.table(t)), t


def test_streams_equal_batch(spark, small):
    assert _rows(extract_stream.stream_load_dim_products(spark, small)) == _rows(history.load_dim_products(spark, small))
    assert _rows(extract_stream.stream_load_dim_customers(spark, small)) == _rows(history.load_dim_customers(spark, small))
    assert _rows(extract_stream.stream_sync_fact_orders(spark, small)) == _rows(facts.sync_fact_orders(spark, small))
    assert _rows(extract_stream.stream_refresh_warehouse(spark, small)) == _rows(runs.refresh_warehouse(spark, small))


def test_stream_restart_loads_nothing_twice(spark, small, tmp_path):
    s1 = extract_stream.ExtractStream(spark, small, str(tmp_path / "s"))
    s1.run_available()
    s2 = extract_stream.ExtractStream(spark, small, str(tmp_path / "s"))
    s2.land_available()
    assert s2.load_completed(stream_ended=True) == []
    assert s2.loader.report(run_only=False).count() == 16


@pytest.mark.parametrize("data", ["small", "odd"])
def test_history_checks_are_clean(spark, request, data):
    d = request.getfixturevalue(data)
    rows = history.dim_history_checks(spark, d).collect()
    assert len(rows) == 12 and all(r["violations"] == 0 for r in rows), rows


def test_dim_change_count_laws(spark, small):
    rows = history.dim_change_counts(spark, small).orderBy("dimension", "load_date").collect()
    by_dim = defaultdict(list)
    for r in rows:
        by_dim[r["dimension"]].append(r)
    for seq in by_dim.values():
        prev_total = prev_current = 0
        for r in seq:
            assert r["total_rows"] == prev_total + r["inserted"] + r["updated"]
            assert r["current_rows"] == prev_current + r["inserted"] - r["deleted"]
            prev_total, prev_current = r["total_rows"], r["current_rows"]


def test_fact_change_count_laws(spark, small):
    rows = facts.fact_change_counts(spark, small).orderBy("load_date").collect()
    rep = {r["load_date"]: r for r in runs.refresh_warehouse(spark, small).filter(F.col("object") == OBJECT_FACTS).collect()}
    prev = 0
    for r in rows:
        assert r["rows_after"] == prev + r["inserted"] - r["deleted"]
        assert (r["inserted"], r["updated"], r["deleted"]) == (
            rep[r["load_date"]]["inserted"], rep[r["load_date"]]["updated"], rep[r["load_date"]]["deleted"]
        )
        prev = r["rows_after"]


def test_approx_keys_within_five_percent(spark, odd):
    s = read_sources(spark, odd)
    approx = {(r["table"], r["extract_date"]): r for r in extract_checks.approx_distinct_keys_per_extract(spark, odd).collect()}
    keys = {"categories": ["category_id"], "products": ["product_id"], "customers": ["customer_id"],
            "order_headers": ["order_id"], "order_details": ["order_id", "product_id"]}
    for t, ks in keys.items():
        exact = s.table(t).dropna(subset=ks).select("extract_date", *ks).distinct().groupBy("extract_date").count()
        for r in exact.collect():
            a = approx[(t, r["extract_date"])]
            assert abs(a["approx_keys"] - r["count"]) <= 0.05 * r["count"]
            assert a["approx_keys"] <= a["rows"]


def test_validation_counts_add_up(spark, odd):
    rep = {(r["table"], r["extract_date"]): r for r in extract_checks.validate_extracts(spark, odd).collect()}
    q = defaultdict(int)
    for r in extract_checks.quarantine_source_rows(spark, odd).collect():
        q[(r["table"], r["extract_date"])] += r["distinct_rows"]
    for k, r in rep.items():
        assert r["null_key_rows"] + r["conflicting_key_rows"] == q[k]
        assert r["rows"] >= r["valid_rows"] + r["duplicate_rows"]


# -- brute-force references ----------------------------------------------------------------
def _simulate_history(staged_by_day, key, tracked, norm=lambda v: v):
    """A direct, one-member-at-a-time type 2 history: the specification, in plain Python."""
    rows, current, next_key = [], {}, 1
    for stamp, staged in staged_by_day:
        by_key = {norm(r[key]): r for r in staged}
        for k in sorted(set(current) - set(by_key)):
            rows[current.pop(k)].update(end_date=stamp, is_current=0)
        opened = []
        for k in sorted(by_key):
            r = by_key[k]
            if k in current:
                old = rows[current[k]]
                if all(norm(old[c]) == norm(r[c]) for c in tracked):
                    continue
                old.update(end_date=stamp, is_current=0)
            opened.append(k)
        for k in opened:
            r = by_key[k]
            rows.append({"key": next_key, key: r[key], **{c: r[c] for c in tracked},
                         "start_date": stamp, "end_date": None, "is_current": 1})
            current[k] = len(rows) - 1
            next_key += 1
    return sorted((r["key"], r[key], *[r[c] for c in tracked], r["start_date"], r["end_date"], r["is_current"]) for r in rows)


def test_nocase_history_matches_brute_force(spark, odd):
    s = read_sources(spark, odd)
    staged = history.staged_customers(s, nocase=True).collect()
    days = sorted({r["extract_date"] for r in staged})
    by_day = [(d.year * 10000 + d.month * 100 + d.day, [r.asDict() for r in staged if r["extract_date"] == d]) for d in days]

    def fold(v):
        return v.rstrip(" ").lower() if isinstance(v, str) else v

    expected = _simulate_history(by_day, "customer_id", ["customer_name", "customer_city", "customer_country"], fold)
    got = sorted(tuple(r) for r in history.load_dim_customers_nocase(spark, odd).collect())
    assert got == expected


def test_exact_history_matches_brute_force(spark, odd):
    s = read_sources(spark, odd)
    staged = history.staged_products(s).collect()
    days = sorted({r["extract_date"] for r in staged})
    by_day = [(d.year * 10000 + d.month * 100 + d.day, [r.asDict() for r in staged if r["extract_date"] == d]) for d in days]
    expected = _simulate_history(by_day, "product_id", ["product_name", "product_category_id", "product_category_name"])
    got = sorted(tuple(r) for r in history.load_dim_products(spark, odd).collect())
    assert got == expected


def _fact_stages(spark, data):
    sources = read_sources(spark, data)
    loader = run_loads(spark, data, "facts", sources=sources)
    out = []
    for d in source_dates(sources):
        stamp = d.year * 10000 + d.month * 100 + d.day
        out.append([tuple(r) for r in _staged_facts(sources, d, loader, stamp).collect()])
    return out


def test_keep_missing_and_null_blind_match_brute_force(spark, odd):
    stages = _fact_stages(spark, odd)
    keep, blind = {}, {}
    for stage in stages:
        src = {r[:4]: r[4:] for r in stage}
        for k, m in src.items():
            keep[k] = m
        for k in list(blind):
            if k not in src:
                del blind[k]
        for k, m in src.items():
            if k not in blind:
                blind[k] = m
            else:
                old = blind[k]
                if any(a is not None and b is not None and a != b for a, b in zip(old, m)):
                    blind[k] = m
    got_keep = {tuple(r)[:4]: tuple(r)[4:] for r in facts.sync_fact_orders_keep_missing(spark, odd).collect()}
    got_blind = {tuple(r)[:4]: tuple(r)[4:] for r in facts.sync_fact_orders_null_blind(spark, odd).collect()}
    assert got_keep == keep
    assert got_blind == blind
