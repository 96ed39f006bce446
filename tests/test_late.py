"""A snapshot that arrives late gives the history that loading in date order gives."""

from itertools import product

import pytest

from starsync.operators.keys import latest_keys
from starsync.operators.late import insert_late_snapshot
from starsync.operators.scd2 import Scd2Spec, scd2_sync
from starsync.plans import history

SPEC = Scd2Spec(("id",), ("name", "place"), "key")
DIM = "key BIGINT, id INT, name STRING, place STRING, start_date INT, end_date INT, is_current INT"
STATES = (None, ("a", None), (None, "a"))  # missing, and two states that differ only in where the null is
DAYS = (1, 2, 3, 4)
MEMBERS = list(enumerate(product(STATES, repeat=len(DAYS))))  # every course four days can take


def _snapshot(spark, day):
    return spark.createDataFrame([(i, *course[day - 1]) for i, course in MEMBERS if course[day - 1]], "id INT, name STRING, place STRING")


def _loaded(spark, days):
    dim = spark.createDataFrame([], DIM)
    for day in days:
        dim = scd2_sync(dim, _snapshot(spark, day), SPEC, day).dimension.drop("action").checkpoint()
    return dim


def _without_keys(dim, key="key"):
    return sorted(map(tuple, dim.drop(key).collect()), key=repr)


@pytest.mark.parametrize("late", [1, 2, 3])
def test_every_course_of_a_member(spark, late):
    before = _loaded(spark, [d for d in DAYS if d != late])
    after = insert_late_snapshot(before, _snapshot(spark, late), SPEC, late, late + 1).checkpoint()
    assert _without_keys(after) == _without_keys(_loaded(spark, DAYS))
    assert after.select("key").distinct().count() == after.count()
    kept = {r["id"]: r["key"] for r in latest_keys(before, ["id"], "key").collect()}
    latest = {}
    for r in sorted(after.collect(), key=lambda r: r["start_date"]):
        latest[r["id"]] = r["key"]
    assert latest == {r["id"]: r["key"] for r in latest_keys(after, ["id"], "key").collect()}
    assert all(latest[i] == key for i, key in kept.items() if MEMBERS[i][1][-1])


def test_a_day_after_the_next_load_is_refused(spark):
    with pytest.raises(ValueError, match="not earlier"):
        insert_late_snapshot(spark.createDataFrame([], DIM), _snapshot(spark, 1), SPEC, 3, 3)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_late_extracts_of_products_and_customers(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    assert _without_keys(history.late_product_extract(spark, source_dir), "product_key") == _without_keys(
        history.load_dim_products(spark, source_dir), "product_key"
    )
    assert _without_keys(history.late_customer_extract(spark, source_dir), "customer_key") == _without_keys(
        history.load_dim_customers(spark, source_dir), "customer_key"
    )
