"""DuckDB SQL that states what a query returns, one ``<query>.sql`` file each.

The tables are registered as views under their names, and ``common.sql`` defines what several queries build
on.  Tests compare each query with its SQL on small tables.
"""

from __future__ import annotations

from importlib import resources


def reference_queries() -> dict[str, str]:
    """Query name to whole SQL text, for every query in this package."""
    texts = {f.name[:-4]: f.read_text(encoding="utf-8") for f in resources.files(__package__).iterdir() if f.name.endswith(".sql")}
    common = texts.pop("common")
    # In a subquery, so that a query may define a table of its own under one of the common names.
    return {name: f"{common}SELECT * FROM (\n{texts[name]}\n)" for name in sorted(texts)}
