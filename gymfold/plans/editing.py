"""Insert, update and delete rows in any table, enforcing its declared constraints.

Intended for administrative bulk changes. As with a bulk load, capacity limits and the maintenance
rule don't apply.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, left, lit, struct, when

from gymfold.functions import outcomes
from gymfold.functions.outcomes import first_failure, is_ok
from gymfold.functions.parsing import parse_value
from gymfold.operators.constraints import any_of, validate_rows
from gymfold.operators.joins import union_all
from gymfold.plans.workflow import Decision, append_accepted, with_new_ids
from gymfold.schema import TEXT, Field, Table, references_to
from gymfold.sources.database import Database
from gymfold.sources.scratch import stage
from gymfold.sources.store import Change

_SECONDS_PER_DAY = 24 * 3600


def plan_insert(db: Database, table: Table, df: DataFrame, now: datetime) -> Decision:
    """Plan an append of the rows in ``df``, ordered by their unique ``seq``.

    Missing columns are set to null, or to ``now`` if they default to the current time.
    """
    now_ts = lit(now.isoformat()).cast("timestamp_ntz")
    defaults = {
        field.name: (now_ts if field.defaults_to_clock else lit(None)).cast(field.type)
        for field in table.fields
        if field.name not in df.columns
    }
    typed = _cast_to_schema(table, df.withColumns(defaults), "seq")
    numbered = with_new_ids(db, table, _validate_typed_rows(db, table, typed, "seq"))
    log = numbered.select("seq", "outcome", *table.columns)
    return Decision(log, append_accepted(table, numbered))


def plan_update(
    db: Database, table: Table, where: str, assignments: dict[str, str]
) -> Decision:
    """Set columns to SQL expressions in rows matching ``where``. Rejected rows are left unchanged.

    Uniqueness is checked against the pre-update table, so a key still conflicts even if this update
    gives its current row a different key.
    """
    if "id" in assignments:
        raise ValueError("A row's id can't be changed.")
    key = struct("id", *table.unique)
    matched = db[table.name].where(where).distinct().withColumn("_old_key", key)
    updated = matched.withColumns(
        {name: F.expr(expr) for name, expr in assignments.items()}
    )
    typed = _cast_to_schema(table, updated, "id", "_old_key")
    key_unchanged = key.eqNullSafe(col("_old_key"))
    validated = stage(
        _validate_typed_rows(
            db, replace(table, unique=()), typed.where(key_unchanged), "id"
        )
        .unionByName(_validate_typed_rows(db, table, typed.where(~key_unchanged), "id"))
        .select(*table.columns, "outcome")
    )
    return Decision(
        validated, {table.name: Change(upsert=validated.where(is_ok()).drop("outcome"))}
    )


def plan_delete(db: Database, table: Table, ids: DataFrame) -> Decision:
    """Plan a delete by ``id``. Deletes don't cascade, so deleting a referenced row is rejected."""
    df = ids.select(col("id").cast("long")).distinct()
    existing = db.near(table.name, df, id="id").select("id", lit(True).alias("found"))
    failures = {outcomes.NOT_FOUND: isnull("found")}
    references = [
        db.near(child, df, **{column: "id"}).selectExpr(
            f"{column} AS id", "true AS in_use"
        )
        for child, column in references_to(table.name)
    ]
    df = df.join(existing.distinct(), "id", "left")
    if references:
        df = df.join(union_all(references).distinct(), "id", "left")
        failures[outcomes.FOREIGN_KEY] = col("in_use")
    validated = stage(df.select("id", first_failure(failures).alias("outcome")))
    return Decision(
        validated, {table.name: Change(remove=validated.where(is_ok()).select("id"))}
    )


def _cast_to_schema(table: Table, df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Cast each column to its declared type, flagging failed conversions in ``bad_value``."""
    field_names = [field.name for field in table.fields]
    if unknown_cols := sorted(set(df.columns) - {*field_names, *passthrough_cols}):
        raise ValueError(
            f"{table.name} takes no column named {', '.join(unknown_cols)}."
        )

    def cast_field(field: Field) -> Column:
        if df.schema[field.name].dataType == TEXT:
            return parse_value(col(field.name), field)
        value = col(field.name).try_cast(field.type)
        return (
            when(value.between(0, _SECONDS_PER_DAY - 1), value)
            if field.time_of_day
            else value
        )

    casts = {field.name: cast_field(field) for field in table.fields}
    cast_failed = any_of(
        isnotnull(name) & value.isNull() for name, value in casts.items()
    )
    return df.withColumns({**casts, "bad_value": cast_failed})


def _validate_typed_rows(
    db: Database, table: Table, typed: DataFrame, order_col: str
) -> DataFrame:
    cast_failures = {outcomes.BAD_TEXT: col("bad_value")}
    existing = db.near(
        table.name,
        typed,
        **{key: _truncate_to_max_length(table[key]) for key in table.unique},
    )
    return validate_rows(
        db, table, typed, order_col, stored=existing, first=cast_failures
    )


def _truncate_to_max_length(field: Field) -> Column:
    return (
        left(field.name, lit(field.max_length)) if field.max_length else col(field.name)
    )
