"""Reference SQL for the named jobs, one ``<job>.sql`` file each.

Each file states in plain SQL what its job returns over the tables
``trips``, ``taxi_zones`` and ``trip_csv_lines``. The tests run them in
DuckDB and compare the Spark results with them.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL text of job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
