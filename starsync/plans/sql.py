"""Reference SQL kept beside the queries, as independent statements of what they return.

Each ``<query>.sql`` file in this folder is plain SQL over the source tables (registered as
views under their names). The tests run them with an embedded SQL engine and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL, for every ``.sql`` file beside the queries."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
