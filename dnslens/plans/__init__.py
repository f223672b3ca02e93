"""Ready-to-run jobs: each reads the named tables of a data folder and runs
one operator (or a pipeline of them) with its documented defaults.

Beside the jobs lie ``<job>.sql`` files: the same result stated in plain SQL
over the input tables (registered as views under their table names) at the
job's default parameters, used to check the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql(name: str) -> str:
    """The SQL statement of a job's result at its default parameters."""
    return (_HERE / f"{name}.sql").read_text()


def sql_names() -> list[str]:
    """Jobs that have a SQL statement of their result."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
