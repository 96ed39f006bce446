from pyspark.sql import Window
from pyspark.sql import functions as F

from starsync.operators import (
    MergeSpec,
    assign_keys,
    classify_changes,
    delete_where,
    differs,
    fk_violations,
    lookup_key,
    merge_snapshot,
    merged_rows,
    rows_not_in,
    update_where,
)


def test_differs_null_rules(spark):
    df = spark.createDataFrame(
        [(1, 1, None, None), (1, 2, None, None), (5, 5, 1, None), (None, None, None, None)],
        "a int, b int, c int, d int",
    )
    safe = [r[0] for r in df.select(differs([F.col("a"), F.col("c")], [F.col("b"), F.col("d")])).collect()]
    blind = [r[0] for r in df.select(differs([F.col("a"), F.col("c")], [F.col("b"), F.col("d")], null_safe=False)).collect()]
    assert safe == [False, True, True, False]
    assert blind == [False, True, False, False]


def test_update_and_delete_keep_unknown_rows(spark):
    df = spark.createDataFrame([(17, 5), (None, 6), (3, 7), (17, None)], "product_id bigint, quantity int")
    up = update_where(df, F.col("product_id") == 17, {"quantity": F.lit(100)})
    assert sorted(up.collect(), key=str) == sorted(
        [(17, 100), (None, 6), (3, 7), (17, 100)], key=str
    )
    assert up.schema == df.schema
    de = delete_where(df, F.col("product_id") == 17)
    assert sorted(de.collect(), key=str) == sorted([(None, 6), (3, 7)], key=str)


def test_assign_keys_matches_row_number(spark):
    rows = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("bk"), F.lit("x").alias("v"))
    for parts in (1, 3, 7):
        keyed = assign_keys(rows.repartition(parts), ["bk"], "k", 41)
        expected = rows.select("bk", (F.row_number().over(Window.orderBy("bk")) + 41).alias("k"))
        assert keyed.select("bk", "k").exceptAll(expected).count() == 0
        assert keyed.count() == 5000


def test_assign_keys_on_empty_input(spark):
    empty = spark.createDataFrame([], "bk int")
    assert assign_keys(empty, ["bk"], "k", 10).count() == 0


def test_classify_changes_labels(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "k int, v string")
    s = spark.createDataFrame([(2, "B"), (3, None), (4, "d")], "k int, v string")
    got = {r["k"]: r["action"] for r in classify_changes(t, s, ["k"], ["v"]).collect()}
    assert got == {1: "delete", 2: "update", 3: "unchanged", 4: "insert"}


def test_rows_not_in_treats_nulls_as_equal(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    b = spark.createDataFrame([(1, None)], "k int, v string")
    assert rows_not_in(a, b, ["k", "v"]).collect() == [(2, "x")]


def test_merge_snapshot_rules(spark):
    target = spark.createDataFrame(
        [(1, 10, 5), (2, 20, 5), (3, 30, None), (4, 40, 1)], "k int, price int, qty int"
    )
    source = spark.createDataFrame(
        [(1, 10, 5), (2, 21, 5), (3, 30, 7), (5, 50, 2), (4, 40, None)], "k int, price int, qty int"
    )
    spec = MergeSpec(("k",), ("price", "qty"))
    got = {r["k"]: (r["action"], r["price"], r["qty"]) for r in merge_snapshot(target, source, spec).collect()}
    assert got == {
        1: ("unchanged", 10, 5),
        2: ("update", 21, 5),
        3: ("update", 30, 7),
        4: ("update", 40, None),
        5: ("insert", 50, 2),
    }
    blind = MergeSpec(("k",), ("price", "qty"), null_safe=False)
    got = {r["k"]: (r["action"], r["price"], r["qty"]) for r in merge_snapshot(target, source, blind).collect()}
    assert got[3] == ("unchanged", 30, None) and got[4] == ("unchanged", 40, 1)
    keep = MergeSpec(("k",), ("price", "qty"), delete_missing=False)
    t2 = target.union(spark.createDataFrame([(9, 90, 9)], "k int, price int, qty int"))
    kept = merged_rows(merge_snapshot(t2, source, keep), keep)
    assert kept.filter("k = 9").count() == 1
    mirror = merged_rows(merge_snapshot(t2, source, spec), spec)
    assert mirror.exceptAll(source).count() == 0 and source.exceptAll(mirror).count() == 0


def test_lookup_key_latest_and_all(spark):
    dim = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "key long, id string")
    facts = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "id string, n int")
    latest = {r["n"]: r["key"] for r in lookup_key(facts, dim, [("id", "id")], "key").collect()}
    assert latest == {1: 2, 2: 3}
    assert lookup_key(facts, dim, [("id", "id")], "key", versions="all").count() == 3


def test_fk_violations(spark):
    child = spark.createDataFrame([(1, 19980101), (2, None), (3, 19970101)], "id int, d int")
    parent = spark.createDataFrame([(19980101,)], "date_key int")
    assert [r["id"] for r in fk_violations(child, parent, "d", "date_key").collect()] == [3]


def test_staging_views_for_sql(spark, small):
    from starsync.plans.staging import register_staging_views
    from starsync.sources.extracts import read_sources

    names = register_staging_views(read_sources(spark, small))
    assert "stage_products" in names and "valid_order_details" in names
    n = spark.sql("SELECT count(*) FROM stage_products WHERE product_name IS NOT NULL").first()[0]
    assert n > 0
