"""Load raw tables, enforcing declared constraints but not capacity limits or maintenance."""

from __future__ import annotations

from dataclasses import replace
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    lit,
    rtrim,
    xxhash64,
)

from gymfold.functions import outcomes
from gymfold.functions.outcomes import is_ok
from gymfold.operators.constraints import validate_rows
from gymfold.operators.joins import lookup, salted_lookup, union_all
from gymfold.quality.checks import check_primary_key
from gymfold.schema import ALL_TABLES, LOOKUPS, TEXT, Table
from gymfold.session import run_concurrently, group_limit
from gymfold.sources.database import Database
from gymfold.sources.scratch import get_size_bound, stage_with_metrics, sized, stage
from gymfold.sources.store import Change, Plan

SUMMARY = "resumen_carga"


def quarantine_table_name(table: str) -> str:
    """Return the name of the table of rejected rows, with ``outcome`` and row count ``filas``."""
    return f"cuarentena_{table}"


def plan_load(raw: Database) -> Plan:
    """Plan to overwrite each table with its valid rows, quarantine the rest and write a summary."""
    plan = {name: Change(replace=raw[name]) for name in LOOKUPS}
    results = []
    for name, validated in validate_tables(raw).items():
        duplicates = validated.where("filas > 1").withColumns(
            {"outcome": lit(outcomes.REPEATED), "filas": col("filas") - 1}
        )
        df = duplicates.unionByName(validated.withColumn("filas", lit(1)))
        plan[name] = Change(
            replace=validated.where(is_ok()).select(*ALL_TABLES[name].columns)
        )
        plan[quarantine_table_name(name)] = Change(replace=df.where(~is_ok()))
        results.append(
            df.select(lit(name).alias("table_name"), "outcome", "filas", "id")
        )
    summary = (
        union_all(results)
        .groupBy("table_name", "outcome")
        .agg(
            F.sum("filas").alias("filas"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )
    return plan | {SUMMARY: Change(replace=summary)}


def validate_tables(raw: Database) -> dict[str, DataFrame]:
    """Validate each table against the valid rows of its parents, so that rejections cascade."""
    failing_tables = collect_set("table_name").alias("tables")
    pk_violations, metrics = stage_with_metrics(
        check_primary_key(raw.spark, raw).drop("filas"), failing_tables
    )
    tables_to_dedupe = {*metrics["tables"], *LOOKUPS}
    tables = {
        name: table for name, table in ALL_TABLES.items() if name in raw.version.tables
    }
    validated: dict[str, DataFrame] = {}

    def validate(name: str) -> DataFrame:
        parent_db = raw.with_tables(
            **{parent: df.where(is_ok()) for parent, df in validated.items()}
        )
        if name in LOOKUPS or raw[name].count() <= group_limit(raw.spark):
            return stage(
                _validate_table(parent_db, tables[name], name in tables_to_dedupe)
            )
        ids = pk_violations.where(col("table_name") == name).select("id")
        return _validate_large_table(
            parent_db, tables[name], ids if name in tables_to_dedupe else None
        )

    sorter = TopologicalSorter(
        {
            n: {f.parent for f in t.foreign_keys} & tables.keys()
            for n, t in tables.items()
        }
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        validated.update(zip(ready, run_concurrently(raw.spark, validate, ready)))
        sorter.done(*ready)
    return validated


def _validate_large_table(
    db: Database, table: Table, duplicate_ids: DataFrame | None
) -> DataFrame:
    """Like ``_validate_table``, but run key checks only on possible duplicates and orphans.

    These are found by shuffling only the keys. All other rows get row-level checks with no shuffle.
    """
    raw_df = db[table.name]
    has_duplicate_ids = duplicate_ids is not None
    suspect_keys = _find_suspect_keys(db, table)
    if has_duplicate_ids:
        suspect_keys.append((col("id"), duplicate_ids))
    fields = tuple(replace(field, parent=None) for field in table.fields)
    row_level_schema = replace(table, fields=fields, unique=())

    def validate(df: DataFrame, schema: Table, deduplicate: bool) -> DataFrame:
        return _validate_table(db.with_tables(**{table.name: df}), schema, deduplicate)

    if not suspect_keys:
        return validate(raw_df, row_level_schema, False)
    df = raw_df.withColumn("doubted", isnull("id"))
    for key, values in suspect_keys:
        keyed = df.withColumn("_value", key)
        lookup_df = values.toDF("_value")
        salt_options = {
            "spread_by": ["id"],
            "shaped_like": raw_df.select(key.alias("_value")),
        }
        df = salted_lookup(
            keyed, lookup_df.withColumn("_found", lit(True)), "_value", **salt_options
        )
        is_suspect = col("doubted") | isnotnull("_found")
        df = df.select(*table.columns, is_suspect.alias("doubted"))
    flagged = stage(df, compression="zstd")
    suspect_rows = sized(flagged.where("doubted").drop("doubted"))
    row_level_results = validate(flagged.where("NOT doubted"), row_level_schema, False)
    return row_level_results.union(
        stage(validate(suspect_rows, table, has_duplicate_ids))
    )


def _find_suspect_keys(db: Database, table: Table) -> list[tuple[Column, DataFrame]]:
    """Return (key, values) pairs for orphaned foreign keys and duplicate unique-key hashes."""
    df, keys, queries = db[table.name], [], []
    for field in table.foreign_keys:
        # Force a sort-merge join: the ids' file size badly underestimates their hash table size.
        parents = db.keyed(field.parent, field.name, lit(True).alias("known")).hint(
            "merge"
        )
        # An anti-join would be pushed below the aggregate and shuffle every occurrence of a value.
        joined = (
            df.select(field.name).dropna().distinct().join(parents, field.name, "left")
        )
        keys.append(col(field.name))
        queries.append(joined.where(isnull("known")).select(field.name))
    if table.unique:
        key_cols = (
            rtrim(name) if table[name].type == TEXT else name for name in table.unique
        )
        keys.append(xxhash64(*key_cols))
        hash_counts = (
            df.dropna(subset=table.unique).groupBy(keys[-1].alias("hash")).count()
        )
        queries.append(hash_counts.where("count > 1").select("hash"))
    results = run_concurrently(db.spark, sized, queries)
    return [
        (key, values) for key, values in zip(keys, results) if get_size_bound(values)
    ]


def _validate_table(db: Database, table: Table, has_duplicate_ids: bool) -> DataFrame:
    """Return each distinct row with its ``outcome`` and occurrence count, ``filas``.

    Full rows are shuffled for deduplication only if the table has duplicate ids. Conflicting rows
    with the same id are all rejected, since foreign keys to that id would be ambiguous.
    """
    df = db[table.name].withColumn("filas", lit(1).cast("long"))
    key_failures = {}
    if has_duplicate_ids:
        df = db[table.name].groupBy(*table.columns).agg(count("*").alias("filas"))
        conflicts = (
            df.groupBy("id").agg((count("*") > 1).alias("disputed")).where("disputed")
        )
        df = lookup(df, conflicts, "id")
        key_failures = {
            outcomes.NULL_VALUE: isnull("id"),
            outcomes.DUPLICATE: col("disputed"),
        }
    validated = validate_rows(db, table, df, "id", first=key_failures)
    return validated.select(*table.columns, "outcome", "filas")
