"""Reference SQL: what a query returns, stated in plain SQL over the source tables.

Each ``<query>.sql`` file beside a module's code states the result of one
query with the source tables as views under their own names; ``{{other}}``
stands for the statement of another query. The tests run them on DuckDB and
compare with the Spark result.
"""

from __future__ import annotations

import re
from importlib import resources

_FOLDERS = ("operators", "plans")


def reference_sql() -> dict[str, str]:
    """All reference SQL of the package, by query name."""
    out: dict[str, str] = {}
    for folder in _FOLDERS:
        for entry in resources.files(f"ledgerflow.{folder}").iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return {name: re.sub(r"\{\{(\w+)\}\}", lambda other: out[other[1]], sql) for name, sql in out.items()}
