"""Job that validates and loads a raw export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gymfold.plans.loading import SUMMARY, plan_load
from gymfold.schema import TABLES, Table
from gymfold.session import run_concurrently
from gymfold.sources.database import Database, Source
from gymfold.sources.layout import KEY_HASH
from gymfold.sources.scratch import staging_scope
from gymfold.sources.store import Output, Store


class SchemaMismatchError(ValueError):
    """Raised when a table's files do not match its declared columns and types."""


def load_database(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Load all tables, quarantining rows that violate the declared constraints.

    Returns the row count and id range per table and outcome. An ``output`` that is already loaded
    is left unchanged, so a rerun never overwrites changes made by later jobs.
    """
    store = Store(spark, source, output)
    db = store.current()
    if db.version.number and SUMMARY in db:
        return db[SUMMARY]
    run_concurrently(
        spark, lambda table: validate_declared_schema(db, table), TABLES.values()
    )
    with staging_scope(spark):
        return store.publish(db, plan_load(db))[SUMMARY]


def validate_declared_schema(db: Database, table: Table) -> None:
    """Raise on a schema mismatch, since Spark would silently read missing columns as nulls."""
    if not (paths := db.version.tables[table.name].paths):
        return
    df = db.spark.read.parquet(*paths, mergeSchema=True).drop(KEY_HASH)
    expected_types = {
        column.name: column.dataType.simpleString() for column in table.schema
    }
    if dict(df.dtypes) != expected_types:
        raise SchemaMismatchError(
            f"{table.name} should have {expected_types} but has {dict(df.dtypes)}"
        )
