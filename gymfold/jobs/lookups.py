"""Jobs that store staff roles and machine states as lookup tables, editable like any other table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from gymfold.operators.joins import union_all
from gymfold.schema import ALL_TABLES, LOOKUPS, references_to
from gymfold.sources.database import Database, Source, open_database
from gymfold.sources.store import Change, Output, Store


def store_lookup_tables(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Publish the built-in roles and states if not already stored, and return their usage counts."""
    store = Store(spark, source, output)
    db = store.current()
    if plan := {
        n: Change(replace=db[n]) for n in LOOKUPS if n not in db.version.tables
    }:
        db = store.publish(db, plan)
    return lookup_usage(spark, db)


def lookup_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Count staff per role and machines per state. Codes with no lookup entry have a null name."""
    db = open_database(spark, source)
    return (
        union_all(_lookup_entries_and_references(db, name) for name in LOOKUPS)
        .where(isnotnull("id"))
        .groupBy("table_name", "id")
        .agg(
            F.max("nombre").alias("nombre"),
            coalesce(F.sum("count"), lit(0)).alias("usos"),
        )
    )


def _lookup_entries_and_references(db: Database, name: str) -> DataFrame:
    entries = db[name].select(
        "id", col(ALL_TABLES[name].fields[0].name).alias("nombre")
    )
    usage_counts = (
        db[child].groupBy(col(c).alias("id")).count()
        for child, c in references_to(name)
    )
    return union_all([entries, *usage_counts]).withColumn("table_name", lit(name))
