"""The version valid on a day, against a comparison of every row with every version."""

import random

from starsync.operators.scd2 import Scd2Spec
from starsync.operators.validity import lookup_version_on

SPEC = Scd2Spec(("id",), ("name",), "key")


def _history(rng, members):
    """Versions with gaps, versions that begin where another ends, and ones that end on their first day."""
    rows = []
    for member in range(members):
        day = rng.randint(1, 5)
        for _ in range(rng.randint(0, 6)):
            end = day + rng.choice([0, 0, 1, 2, 7])
            rows.append((len(rows) + 1, member, "x", day, end, 0))
            day = end + rng.choice([0, 0, 3])
        if rng.random() < 0.5:
            rows.append((len(rows) + 1, member, "x", day, None, 1))
    return rows


def test_matches_every_row_with_every_version(spark):
    rng = random.Random(5)
    versions = _history(rng, 40)
    hot = [(7, rng.randint(0, 40)) for _ in range(3000)]  # one member has most rows
    asked = hot + [(rng.randint(0, 45), rng.randint(0, 40)) for _ in range(1500)] + [(None, 3), (4, None), (None, None)]
    dim = spark.createDataFrame(versions, "key BIGINT, id INT, name STRING, start_date INT, end_date INT, is_current INT")
    rows = spark.createDataFrame([(n, *a) for n, a in enumerate(asked)], "n INT, member INT, day INT")

    def valid(member, day):
        if member is None or day is None:
            return None
        found = [k for k, i, _, s, e, _ in versions if i == member and s <= day and (e is None or day < e)]
        assert len(found) <= 1
        return found[0] if found else None

    got = lookup_version_on(rows, dim, [("member", "id")], "day", SPEC)
    assert got.columns == ["n", "member", "day", "key"]
    want = [(n, m, d, valid(m, d)) for n, (m, d) in enumerate(asked)]
    assert sorted(map(tuple, got.collect())) == want
    assert {k is None for *_, k in want} == {True, False}
