"""DuckDB SQL stating the exact result of a query, one ``<query>.sql`` file per query.

These are reference statements used to test the Spark plans; each file reads the raw
tables by name (``person_lines``, ``quote_lines``, ...).
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The SQL text of query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load_all() -> dict[str, str]:
    """Every SQL file in this folder, keyed by query name."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
