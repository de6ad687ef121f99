"""DuckDB SQL stating the results of some jobs over the same input tables, as independent checks.

Each ``<job>.sql`` reads the input tables as views named after them and returns the job's rows.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file of this package."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
