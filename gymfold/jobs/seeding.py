"""Export a database as a seed script, and install a fresh database from one.

A seed script has no explicit ids. A row's id is its position, and foreign keys use that number.
"""

from __future__ import annotations

import os
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gymfold.functions.outcomes import is_ok
from gymfold.jobs.scripts import SCRIPT_ERRORS_TABLE, Folder, restore_tables
from gymfold.operators.joins import union_all
from gymfold.operators.numbering import Ranking
from gymfold.plans.loading import validate_tables
from gymfold.quality.profile import fingerprint_columns
from gymfold.schema import TABLES, Table
from gymfold.session import run_concurrently
from gymfold.sources.database import Source, open_database
from gymfold.sources.scratch import (
    scratch_path,
    staging_path,
    staging_scope,
    with_size_bound,
)
from gymfold.sources.scripts import write_seed_statement
from gymfold.sources.store import Change, Output, Store

SCRIPT = "script"
NEW_IDS = "ids_nuevos.parquet"
REFUSED = "filas_rechazadas"
DEFAULT_ROWS_PER_FILE = 1_000_000


class InvalidScriptError(ValueError):
    """Raised when a script can't be installed because of parse or validation errors."""


def write_seed_script(
    spark: SparkSession,
    source: Source,
    output: Folder,
    *,
    rows_per_file: int = DEFAULT_ROWS_PER_FILE,
) -> DataFrame:
    """Write the rows that pass load validation as one commented ``INSERT`` per table, without ids.

    Each table is renumbered from 1 by ascending id, and foreign keys are remapped to match. The
    script consists of the files under ``script`` in path order; a large statement spans many files.
    Returns the old-to-new id mapping ``ids_nuevos``, which is written next to the script.
    """
    folder = os.fspath(output)
    with staging_scope(spark):
        validated_dfs = validate_tables(open_database(spark, source))
        valid_dfs = {name: validated_dfs[name].where(is_ok()) for name in TABLES}
        rankings = run_concurrently(
            spark, lambda df: Ranking.of(df, "id"), valid_dfs.values()
        )
        rankings_by_table = dict(zip(valid_dfs, rankings))

        def write_table(table: Table) -> DataFrame:
            path = f"{folder}/{SCRIPT}/{list(TABLES).index(table.name) + 1:02}_{table.name}"
            ranking = rankings_by_table[table.name]
            source_df = with_size_bound(valid_dfs[table.name], ranking.count)
            df = numbered_df = ranking.with_place(
                source_df, "id", "id_nuevo", source_df
            )
            for field in (
                field
                for field in table.foreign_keys
                if field.parent in rankings_by_table
            ):
                df = rankings_by_table[field.parent].with_place(
                    df, field.name, field.name, source_df
                )
            df = df.withColumn("id", col("id_nuevo"))
            write_seed_statement(df, table, path, ranking.count, rows_per_file)
            return numbered_df

        numbered_dfs = dict(
            zip(TABLES, run_concurrently(spark, write_table, TABLES.values()))
        )
        id_mapping_df = _union_tables(numbered_dfs, "id", "id_nuevo")
        id_mapping_df.write.parquet(f"{folder}/{NEW_IDS}", compression="zstd")
    return spark.read.parquet(f"{folder}/{NEW_IDS}")


def install_script(
    spark: SparkSession, source: Folder, output: Folder, *, now: datetime | None = None
) -> DataFrame:
    """Populate a new database in ``output`` from a script, and return its ``fingerprint_columns``.

    The script is parsed as in ``restore_script`` and validated against every declared rule. Seat
    limits and maintenance don't apply. Since foreign keys depend on row positions, the install is
    atomic: on any error no table is published, and the exception points to a report of all errors
    in ``output``.
    """
    folder = os.fspath(output)
    if open_database(spark, folder).version.number:
        raise FileExistsError(f"{folder} already holds a database.")
    with staging_scope(spark):
        raw_path = staging_path(spark)
        _raise_on_errors(
            restore_tables(spark, source, raw_path, now),
            f"{folder}/{SCRIPT_ERRORS_TABLE}",
        )
        store = Store(spark, raw_path, folder)
        validated_dfs = validate_tables(store.source)
        outcomes_df = _union_tables(validated_dfs, "id", "outcome", "filas")
        _raise_on_errors(
            outcomes_df.where(~is_ok() | (col("filas") > 1)), f"{folder}/{REFUSED}"
        )
        plan = {
            name: Change(df.drop("outcome", "filas"))
            for name, df in validated_dfs.items()
        }
        return fingerprint_columns(spark, store.publish(store.current(), plan))


def reseed_database(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    rows_per_file: int = DEFAULT_ROWS_PER_FILE,
) -> DataFrame:
    """Run ``write_seed_script``, then load only that script into ``tablas`` with ``install_script``."""
    folder = os.fspath(output or scratch_path(spark))
    write_seed_script(spark, source, folder, rows_per_file=rows_per_file)
    return install_script(spark, f"{folder}/{SCRIPT}", f"{folder}/tablas")


def _union_tables(tables: dict[str, DataFrame], *columns: str) -> DataFrame:
    return union_all(
        tables[n].selectExpr(f"'{n}' AS table_name", *columns) for n in tables
    )


def _raise_on_errors(errors_df: DataFrame, reports_dir: str) -> None:
    if not errors_df.isEmpty():
        report_path = f"{reports_dir}/{uuid4().hex}"
        errors_df.write.parquet(report_path)
        raise InvalidScriptError(
            f"Nothing was installed; the faults are listed in {report_path}."
        )
