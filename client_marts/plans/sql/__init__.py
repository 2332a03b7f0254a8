"""Result SQL (DuckDB dialect) stating what a query returns.

Each ``<query>.sql`` file computes one query's result over the input tables
registered as views under their own names.  The test suite runs the file with
DuckDB and compares it with the Spark job on small data.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have result SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The result SQL text of query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
