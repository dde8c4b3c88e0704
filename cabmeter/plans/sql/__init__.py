"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``NAME.sql`` file computes the result of the query ``NAME`` from the
delivered tables registered as views under their names (``yellow_trips``,
``yellow_trips_2023``, ``pipeline_events``). They are independent statements
of the semantics, used to test the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name -> complete statement (shared CTEs of ``_common.sql`` followed by the query)."""
    common = (_HERE / "_common.sql").read_text().rstrip()
    out = {}
    for p in sorted(_HERE.glob("*.sql")):
        if p.name.startswith("_"):
            continue
        out[p.stem] = f"{common}\n{p.read_text()}"
    return out
