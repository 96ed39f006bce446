"""Property test: random snapshot sequences give the same history as a direct simulation."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starsync.operators.scd2 import current_rows
from starsync.plans.refresh import LoadFailed, LoadOptions, WarehouseLoader
from tests.builders import day, sources
from tests.test_laws import _simulate_history

NAMES = st.sampled_from(["Hammer", "hammer", "Hammer ", None, "Saw"])
SNAPSHOT = st.dictionaries(st.integers(1, 6), st.tuples(NAMES, st.sampled_from([1, 2, None])), max_size=6)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(SNAPSHOT, min_size=1, max_size=3))
def test_history_matches_simulation(spark, tmp_path_factory, snapshots):
    cats = [(c, n, None, day(i)) for i in range(len(snapshots)) for c, n in ((1, "Tools"), (2, "Garden"))]
    prods = [(k, v[0], v[1], None, 0, day(i)) for i, snap in enumerate(snapshots) for k, v in snap.items()]
    loader = WarehouseLoader(spark, str(tmp_path_factory.mktemp("wh")), LoadOptions(loads=("products",)), fresh=True)
    extracts = sources(spark, categories=cats, products=prods)
    for i, snap in enumerate(snapshots):
        if snap:
            loader.run(extracts, [day(i)])
        else:
            with pytest.raises(LoadFailed):
                loader.run(extracts, [day(i)])
    staged_by_day = []
    for i, snap in enumerate(snapshots):
        if not snap:
            continue  # a day without any product rows is a missing extract: its load fails
        names = {1: "Tools", 2: "Garden"}
        rows = [
            {"product_id": k, "product_name": v[0], "product_category_id": v[1], "product_category_name": names[v[1]]}
            for k, v in snap.items()
            if v[1] is not None
        ]
        staged_by_day.append((int(day(i).strftime("%Y%m%d")), rows))
    expected = _simulate_history(
        staged_by_day, "product_id", ["product_name", "product_category_id", "product_category_name"]
    )
    dim = loader.table("dim_products")
    assert sorted(tuple(r) for r in dim.collect()) == expected
    # current rows equal the last loaded snapshot's stage, one per product
    cur = [r["product_id"] for r in current_rows(dim).collect()]
    assert len(cur) == len(set(cur)) == (len(staged_by_day[-1][1]) if staged_by_day else 0)
