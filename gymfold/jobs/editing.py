"""Administrative bulk inserts, updates and deletes on any table.

Each edit has a caller-supplied ``label`` that acts as an idempotency key. Outcomes are stored in
the table ``edicion_<label>``, and the edit is skipped if that table already exists.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gymfold.plans.editing import plan_delete, plan_insert, plan_update
from gymfold.plans.workflow import Decision
from gymfold.schema import ALL_TABLES
from gymfold.sources.database import Database, Source
from gymfold.sources.scratch import staging_scope
from gymfold.sources.store import Change, Output, Store

RowSource = DataFrame | str | os.PathLike


def insert_rows(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    label: str,
    table: str,
    rows: RowSource,
    now: datetime | None = None,
) -> DataFrame:
    """Append typed or string-valued rows in ``seq`` order; return the outcomes and new ids."""
    new_rows = _read_rows(spark, rows)
    timestamp = now or datetime.now()
    store = Store(spark, source, output)
    return _apply_edit(
        store, label, lambda db: plan_insert(db, ALL_TABLES[table], new_rows, timestamp)
    )


def update_rows(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    label: str,
    table: str,
    where: str,
    values: dict[str, str],
) -> DataFrame:
    """Set columns to SQL expressions in rows matching ``where``; return an outcome per match."""
    store = Store(spark, source, output)
    return _apply_edit(
        store, label, lambda db: plan_update(db, ALL_TABLES[table], where, values)
    )


def delete_rows(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    label: str,
    table: str,
    ids: RowSource,
) -> DataFrame:
    """Delete rows by id unless a foreign key references them; return an outcome per id."""
    keys = _read_rows(spark, ids)
    store = Store(spark, source, output)
    return _apply_edit(
        store, label, lambda db: plan_delete(db, ALL_TABLES[table], keys)
    )


def compact_table(spark: SparkSession, source: Source, *, table: str) -> DataFrame:
    """Compact a job's output table into a single Parquet directory after many small changes."""
    store = Store(
        spark, source, source.folder if isinstance(source, Database) else source
    )
    db = store.current()
    files = db.version.tables[table]
    if len(files.rows) > 1 or files.patches:
        db = store.publish(db, {table: Change(replace=db[table], key=files.key)})
    return db[table]


def _apply_edit(
    store: Store, label: str, plan_edit: Callable[[Database], Decision]
) -> DataFrame:
    log_table = f"edicion_{label}"
    if not (log_table.isascii() and log_table.isidentifier()):
        raise ValueError("A label consists of letters, digits and underscores.")
    db = store.current()
    if log_table not in db:
        with staging_scope(store.spark):
            outcomes, changes = plan_edit(db)
            db = store.publish(db, {log_table: Change(append=outcomes), **changes})
    return db[log_table]


def _read_rows(spark: SparkSession, rows: RowSource) -> DataFrame:
    return rows if isinstance(rows, DataFrame) else spark.read.parquet(os.fspath(rows))
