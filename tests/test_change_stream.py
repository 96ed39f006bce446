"""Histories kept from single changes equal those loaded from full snapshots."""

from itertools import pairwise, product

from starsync.operators.change_log import merge_changes
from starsync.operators.scd2 import Scd2Spec, scd2_sync
from starsync.schema import BIGINT, INT, STRING, struct
from starsync.session import new_work_dir
from starsync.streaming.change_stream import ChangeStream, change_schema

SPEC = Scd2Spec(("id",), ("name", "place"), "key")
DIM = struct(("key", BIGINT), ("id", INT), ("name", STRING), ("place", STRING), ("start_date", INT), ("end_date", INT), ("is_current", INT))
CHANGES = change_schema(DIM, SPEC)
STATES = (None, ("a", None), (None, "a"))  # missing, and two states that differ only in where the null is
DAYS = (1, 2, 3, 4)
MEMBERS = list(enumerate(product(STATES, repeat=len(DAYS))))  # every course four days can take


def _changes(day):
    """What changed on a day, as rows of the change stream."""
    found = []
    for i, course in MEMBERS:
        before, after = ((None, *course)[day - 1], course[day - 1])
        if before != after:
            found.append((i, *(after or (None, None)), day, 1, after is None))
    return found


def _from_snapshots(spark):
    dim = spark.createDataFrame([], DIM)
    for day in DAYS:
        rows = [(i, *course[day - 1]) for i, course in MEMBERS if course[day - 1]]
        dim = scd2_sync(dim, spark.createDataFrame(rows, "id INT, name STRING, place STRING"), SPEC, day).dimension.drop("action").checkpoint()
    return _rows(dim)


def _rows(dim):
    return sorted(map(tuple, dim.collect()), key=repr)


def test_streamed_changes_give_the_history_of_snapshots(spark):
    root, landing = new_work_dir(spark, "changes"), new_work_dir(spark, "landing")
    stream = ChangeStream(spark, root, "dim", DIM, SPEC)
    for days in pairwise((0, 1, 3, 4)):  # the second batch holds two days
        rows = [r for day in range(days[0] + 1, days[1] + 1) for r in _changes(day)]
        spark.createDataFrame(rows, CHANGES).write.mode("append").parquet(landing)
        stream.run_available(spark.readStream.schema(CHANGES).parquet(landing))
    want = _from_snapshots(spark)
    assert _rows(stream.history()) == want
    stream.merge_batch(spark.createDataFrame(_changes(1), CHANGES), 0)  # delivered again after a restart
    assert _rows(stream.history()) == want
    again = merge_changes(stream.history(), spark.createDataFrame(_changes(4) + _changes(4), CHANGES), SPEC)
    assert _rows(again) == want


def test_last_change_of_a_day_counts(spark):
    rows = [(1, "b", None, 5, 2, False), (1, "a", None, 5, 1, False), (2, "x", None, 5, 1, False), (2, None, None, 5, 2, True)]
    rows += [(None, "x", None, 5, 1, False), (3, "x", None, None, 1, False)]
    dim = merge_changes(spark.createDataFrame([], DIM), spark.createDataFrame(rows, CHANGES), SPEC)
    assert _rows(dim) == [(1, 1, "b", None, 5, None, 1)]
    corrected = merge_changes(dim.checkpoint(), spark.createDataFrame([(1, "c", None, 5, 1, False)], CHANGES), SPEC)
    assert _rows(corrected) == [(1, 1, "c", None, 5, None, 1)]
