"""Reference SQL of the reports and jobs, for checking them against an independent engine.

Each ``<query>.sql`` file beside the plan modules states, in DuckDB SQL over
the feed tables registered as views under their names, what one query
returns. Tests run the SQL and compare its rows with the Spark result.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name to reference SQL text, for every SQL file shipped with the plans."""
    folder = resources.files("cadence.plans")
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return out
