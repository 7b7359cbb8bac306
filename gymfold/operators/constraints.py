"""Validate a batch of new rows against a table's declared constraints."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    length,
    lit,
    rtrim,
    substring,
    when,
)

from gymfold.functions import outcomes
from gymfold.operators.joins import lookup, salted_lookup, union_all
from gymfold.schema import Field, Table
from gymfold.sources.database import Database

# The ``seq`` of the request that inserted a row in this run. Earlier requests can't see the row.
CREATED_BY = "_created_by"
_MIN_SEQ = -(2**63)


def created_by(table: DataFrame) -> Column:
    """Return the ``seq`` at which each row becomes visible. Stored rows precede every request."""
    seq_columns = [CREATED_BY] if CREATED_BY in table.columns else []
    return coalesce(*seq_columns, lit(_MIN_SEQ)).alias(CREATED_BY)


def is_new() -> Column:
    """Return whether the current run inserts the row. Requires the ``created_by`` column."""
    return col(CREATED_BY) > _MIN_SEQ


def exists_as_of(order: str) -> Column:
    """Return whether a match exists as of ``order``, after a left join to rows with ``created_by``."""
    return (col(CREATED_BY) <= col(order)).eqNullSafe(True)


def flag_missing_parent(
    rows: DataFrame, foreign_key: str, parent: DataFrame, order: str, name: str
) -> DataFrame:
    """Add the flag ``name``, true where a non-null ``foreign_key`` matches no ``parent`` id."""
    parent_ids = parent.select(col("id").alias(foreign_key), created_by(parent))
    is_orphan = col(foreign_key).isNotNull() & ~exists_as_of(order)
    return (
        lookup(rows, parent_ids, foreign_key)
        .withColumn(name, is_orphan)
        .drop(CREATED_BY)
    )


def stored_length(field: Field) -> Column:
    """Count code points for the length limit. Trailing spaces are truncated, not rejected."""
    return length(rtrim(field.name))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def validate_rows(
    db: Database,
    table: Table,
    rows: DataFrame,
    order: str,
    *,
    stored: DataFrame | None = None,
    keys: DataFrame | None = None,
    first: dict[str, Column] | None = None,
    last: dict[str, Column] | None = None,
) -> DataFrame:
    """Add the ``outcome`` each row would get if the rows were inserted sequentially by ``order``.

    Checks apply in this order: those in ``first``, ``TOO_LONG``, ``NULL_VALUE``, ``CHECK``,
    ``DUPLICATE``, ``FOREIGN_KEY``, those in ``last``. A unique key belongs to a row in ``stored``
    or to the first new row that passes all other checks. Strings are truncated to their length
    limits if only trailing spaces exceed them. ``keys`` is an optional, cheaper DataFrame with the
    rows' unique keys, used for hot key detection.
    """
    keys = rows if keys is None else keys
    fk_flags = {field: f"_unknown_{field.name}" for field in table.foreign_keys}
    parents = {field: db.near(field.parent, rows, id=field.name) for field in fk_flags}
    for field, flag in fk_flags.items():
        rows = flag_missing_parent(rows, field.name, parents[field], order, flag)
    varchar_fields = [field for field in table.fields if field.max_length]
    rows = rows.withColumns(
        {field.name: _trim_excess_spaces(field) for field in varchar_fields}
    )

    row_checks = {
        outcomes.TOO_LONG: any_of(
            length(field.name) > field.max_length for field in varchar_fields
        ),
        outcomes.NULL_VALUE: any_of(isnull(f.name) for f in table.fields if f.required),
        outcomes.CHECK: any_of(~expr(check) for check in table.checks),
    }
    early_checks = [first or {}, row_checks]
    late_checks = [
        {outcomes.FOREIGN_KEY: any_of(map(col, fk_flags.values()))},
        last or {},
    ]
    if table.unique:
        is_valid = outcomes.first_failure(*early_checks, *late_checks) == outcomes.OK
        owners = _find_key_owners(table, rows, is_valid, order, stored)
        rows = salted_lookup(
            rows, owners, *table.unique, spread_by=[order], shaped_like=keys
        )
        early_checks.append({outcomes.DUPLICATE: col("_key_owner") < col(order)})
    validated = rows.withColumn(
        "outcome", outcomes.first_failure(*early_checks, *late_checks)
    )
    return validated.drop("_key_owner", *fk_flags.values())


def _trim_excess_spaces(field: Field) -> Column:
    fits = stored_length(field) <= field.max_length
    return when(fits, substring(field.name, 1, field.max_length)).otherwise(
        col(field.name)
    )


def _find_key_owners(
    table: Table,
    rows: DataFrame,
    is_valid: Column,
    order: str,
    stored: DataFrame | None,
) -> DataFrame:
    """Return the owning row's ``order`` value for each unique key that a later row duplicates."""
    candidates = rows.select(
        *table.unique, order, when(is_valid, col(order)).alias("claim")
    )
    if stored is not None:
        existing_keys = stored.select(*table.unique, created_by(stored).alias("claim"))
        candidates = union_all([candidates, existing_keys])
    return (
        candidates.groupBy(*table.unique)
        .agg(F.min("claim").alias("_key_owner"), F.max(order).alias("last"))
        .where("_key_owner < last")
        .drop("last")
    )
