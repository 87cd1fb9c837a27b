"""Independent DuckDB SQL stating what each query returns, for testing the Spark plans.

Each `<query>.sql` file is one SELECT over views named country, city,
countrylanguage and indicator_revision, written from the query's definition rather
than from the Spark plan, so that the two can be compared.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Map of query name to its DuckDB SQL text."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
