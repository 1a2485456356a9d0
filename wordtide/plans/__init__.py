"""Whole jobs over a folder of input tables.

Every job takes a SparkSession and the folder holding the input tables, reads
what it needs with declared schemas, and returns a DataFrame. Reference SQL
for DuckDB, where a job's result can be stated in SQL, sits beside the jobs
in ``sql/`` under the job's name.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL that states what job ``name`` returns."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
