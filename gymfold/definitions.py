"""Reference SQL queries, in DuckDB's dialect, that define the expected output of the jobs.

The queries live in each package's ``sql`` directory and are written for clarity, not for scale.
Tests compare job output against them.
"""

from __future__ import annotations

from importlib.resources import files


def read_sql_definition(package: str, name: str) -> str:
    return (files("gymfold") / package / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
