"""Reference SQL for queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes the same result as the Spark job of that
name, written independently over the captured tables registered as views
under their table names.  Tests run it on DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text."""
    folder = resources.files("tickvault.plans") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
