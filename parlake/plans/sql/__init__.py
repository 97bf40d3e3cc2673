"""DuckDB statements of what some jobs return, used to check them.

Each ``.sql`` file in this folder is named for the job it states and reads the landed tables as
views under their table names.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file here."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out
