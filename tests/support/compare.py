"""Helpers for comparing results regardless of row order."""

from __future__ import annotations

from collections.abc import Callable
from configparser import ConfigParser
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

_RESULT_SCHEMAS = ConfigParser()
_RESULT_SCHEMAS.read(Path(__file__).with_name("result_columns.ini"))


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_values(df: DataFrame, column: str, order_by: str = "seq") -> list:
    return [
        row[column] for row in sorted(collect_rows(df), key=lambda row: row[order_by])
    ]


def to_summable_value(value: object) -> int | Decimal:
    """Convert a value to the number it contributes to a column total."""
    if isinstance(value, date):
        return (value - type(value)(1970, 1, 1)) // value.resolution
    return len(value.encode()) if isinstance(value, str) else value


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan once ``df`` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_duckdb(folder: Path, query: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in folder.glob("*.parquet"):
            if path.stem in query:
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        cursor = connection.execute(query)
        columns = [column[0] for column in cursor.description]
        return [dict(zip(columns, row)) for row in cursor.fetchall()]


def assert_columns(df: DataFrame, job: Callable) -> None:
    """Assert that ``df`` has exactly the column names and types expected for ``job``."""
    actual = ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
    assert actual.split() == _RESULT_SCHEMAS["columns"][job.__name__].split()


def assert_rows(df: DataFrame, expected: list[dict]) -> None:
    """Assert that ``df`` matches ``expected``, ignoring row order and extra expected columns."""
    actual_rows = _project_and_sort(collect_rows(df), df.columns)
    expected_rows = _project_and_sort(expected, df.columns)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == {
            name: _approx_if_float(value) for name, value in expected_row.items()
        }


def _approx_if_float(value: object) -> object:
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value


def _project_and_sort(rows: list[dict], columns: list[str]) -> list[dict]:
    def sort_key(row: dict) -> list[tuple]:
        return [
            (value is None, value)
            for value in row.values()
            if not isinstance(value, float)
        ]

    return sorted(({name: row[name] for name in columns} for row in rows), key=sort_key)
