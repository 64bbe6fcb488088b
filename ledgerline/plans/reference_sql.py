"""Reference SQL for queries whose result plain SQL can state.

Each ``sql/NAME.sql`` file computes, over the raw tables registered under their own
names, what query ``NAME`` returns. The test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files("ledgerline.plans").joinpath("sql").iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    """Reference SQL of one query."""
    return resources.files("ledgerline.plans").joinpath("sql", f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    """All reference SQL, by query name."""
    return {name: load(name) for name in available()}
