"""Query plans, one module per family of queries.

Beside the modules, each `<query>.sql` file is an independent statement of a query's result over
the stored tables, registered as views under their table names. The tests run
it in DuckDB and compare it with the Spark plan's output.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
