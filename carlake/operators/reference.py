"""Reference SQL of the reports, for checking them against another engine.

Each ``<name>.sql`` file beside the operator modules states in plain DuckDB
SQL what one report returns, over the tables registered as views under
their own names (``car_listings``, ``listing_store``, ``car_makes``).  The
test suite runs them in DuckDB and compares the results with the Spark
jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of report ``name``."""
    return resources.files("carlake.operators").joinpath(f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Names of all reports that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files("carlake.operators").iterdir()
                  if p.name.endswith(".sql"))
