"""Small source extracts built in the tests (made-up rows, not real data)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from starsync.sources.extracts import SOURCE_SCHEMAS, Sources

SEED_DAY = dt.date(2018, 8, 1)


def day(n: int) -> dt.date:
    """The n-th extract day of a scenario (0 is the seed)."""
    return SEED_DAY + dt.timedelta(days=n)


def sources(spark, **tables: list[tuple]) -> Sources:
    """Sources from row lists; tables not given are empty. Rows carry their extract date last."""
    return Sources(
        **{t: spark.createDataFrame(tables.get(t, []), SOURCE_SCHEMAS[t]) for t in SOURCE_SCHEMAS}
    )


def seed_rows(d: dt.date) -> dict[str, list[tuple]]:
    """The seed extract: two categories, two products, one customer, two orders with a line each."""
    return {
        "categories": [(1, "Tools", None, d), (2, "Garden", None, d)],
        "products": [(75, "Hammer", 1, None, 0, d), (76, "Rake", 2, None, 0, d)],
        "customers": [("CUST1", "Acme", None, None, "Lyon", "France", d)],
        "order_headers": [
            (11076, "CUST1", dt.datetime(1998, 5, 5), None, None, d),
            (11077, "CUST1", dt.datetime(1998, 5, 6), None, None, d),
        ],
        "order_details": [(11076, 76, Decimal("18.0000"), 5, d), (11077, 75, Decimal("7.7500"), 4, d)],
    }


def stacked(*extracts: dict[str, list[tuple]]) -> dict[str, list[tuple]]:
    out: dict[str, list[tuple]] = {t: [] for t in SOURCE_SCHEMAS}
    for e in extracts:
        for t, rows in e.items():
            out[t].extend(rows)
    return out
