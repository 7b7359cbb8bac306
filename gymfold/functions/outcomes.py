"""Outcome codes. Invalid rows are tagged with a code instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, when

OK = "OK"
IGNORED = "IGNORED"

REPEATED = "REPEATED"
BAD_TEXT = "BAD_TEXT"
TOO_LONG = "TOO_LONG"
NULL_VALUE = "NULL_VALUE"
CHECK = "CHECK"
DUPLICATE = "DUPLICATE"
FOREIGN_KEY = "FOREIGN_KEY"
UNKNOWN_PLAN = "UNKNOWN_PLAN"
FULL = "FULL"
NOT_FOUND = "NOT_FOUND"
NOT_OWNER = "NOT_OWNER"
STARTED = "STARTED"
TOO_LATE = "TOO_LATE"
NO_MEMBERSHIP = "NO_MEMBERSHIP"


def first_failure(*rule_sets: dict[str, Column]) -> Column:
    """Return the code of the first true failure condition, or ``OK``. Null conditions pass."""
    codes = (
        when(failed, code) for rules in rule_sets for code, failed in rules.items()
    )
    return coalesce(*codes, lit(OK))


def is_ok() -> Column:
    return col("outcome") == OK


def format_message(template: str, *columns: str) -> Column:
    """Replace each ``%s`` in the template with a column value, rendering nulls as ``<NULL>``."""
    # ``concat`` is several times faster than ``format_string``, which parses its template per row.
    prefix, *literals = template.split("%s")
    parts = [lit(prefix)]
    for name, literal in zip(columns, literals, strict=True):
        parts += [coalesce(col(name).cast("string"), lit("<NULL>")), lit(literal)]
    return concat(*parts)
