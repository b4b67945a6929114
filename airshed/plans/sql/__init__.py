"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file reads the raw tables as views named after them and
restates the query independently of the Spark code; the test suite compares
the two.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
