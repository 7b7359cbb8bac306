"""Dump a database to a script of ``INSERT`` statements, and restore tables from such a script.

Neither job overwrites existing data, so a rerun needs a new ``output``.
"""

from __future__ import annotations

import os
import warnings
from datetime import datetime
from itertools import chain

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    some,
    when,
)

from gymfold.operators.joins import union_all
from gymfold.operators.numbering import with_sequence_number
from gymfold.quality.profile import profile_columns
from gymfold.schema import ALL_TABLES, LOOKUPS, Table
from gymfold.session import run_concurrently, configure
from gymfold.sources.database import Source, open_database
from gymfold.sources.scratch import scratch_path, sized, staging_scope
from gymfold.sources.scripts import (
    SCRIPT_ORDER,
    Script,
    extract_literal_content,
    build_insert_statements,
    is_null_literal,
    parse_literal,
)
from gymfold.sources.store import Output

Folder = str | os.PathLike

SCRIPT_ERRORS_TABLE = "errores_script"

_ERROR_COLUMNS = ("archivo", "linea", "linea_fila", "motivo", "texto")
_COMPRESSION_CODEC = "zstd"


def dump_script(spark: SparkSession, source: Source, output: Folder) -> DataFrame:
    """Write all rows as ``INSERT`` statements and return each table's output folder.

    The folders are numbered so that parent tables sort before their children.
    """
    db = open_database(spark, source)
    folders = {
        name: f"{os.fspath(output)}/{n:02}_{name}"
        for n, name in enumerate(ALL_TABLES, 1)
    }

    def dump_table(table: Table) -> None:
        build_insert_statements(db[table.name], table).write.text(folders[table.name])

    run_concurrently(spark, dump_table, ALL_TABLES.values())
    return spark.createDataFrame(folders.items(), "table_name string, carpeta string")


def restore_script(
    spark: SparkSession, source: Folder, output: Folder, *, now: datetime | None = None
) -> DataFrame:
    """Parse a script into raw Parquet tables for the load, and return the parse errors.

    ``source`` is a file, or a folder whose files are read in path order. Keywords are
    case-insensitive and columns may be in any order. ``--`` and ``/* */`` mark comments, which
    don't nest. Rows without an id are assigned one in script order, after the table's highest id.
    ``CURRENT_TIMESTAMP`` and omitted columns that default to the current time get ``now``. No
    validation rules are applied here.

    Each malformed statement or row is recorded in the table ``errores_script``, with its file, the
    first line of its statement, its own line and the reason, and a warning reports the count. A
    malformed row still consumes its id, so that references to later rows stay correct.
    """
    errors_df = restore_tables(spark, source, os.fspath(output), now)
    if error_count := errors_df.count():
        warnings.warn(
            f"{error_count} statements or rows are unreadable; see {SCRIPT_ERRORS_TABLE}.",
            stacklevel=2,
        )
    return errors_df


def restore_tables(
    spark: SparkSession, script_path: Folder, folder: str, now: datetime | None
) -> DataFrame:
    """Restore tables and return the parse errors like ``restore_script``, but without warning."""
    configure(spark)
    restore_time = now or datetime.now()
    with staging_scope(spark):
        script = Script.read(spark, os.fspath(script_path))
        is_known_table = col("tabla").isin(*ALL_TABLES)
        has_id_column = some(expr("size(columns) = 0 OR array_contains(columns, 'id')"))
        tables_df = script.headers.groupBy(when(is_known_table, col("tabla"))).agg(
            has_id_column
        )
        has_ids = dict(tables_df.collect())

        def restore_table(table: Table) -> list[DataFrame]:
            path = f"{folder}/{table.name}.parquet"
            if table.name not in has_ids:
                if table.name not in LOOKUPS:
                    spark.read.schema(table.schema).parquet().write.parquet(path)
                return []
            parsed_df = _parse_rows(
                script.rows(col("tabla") == table.name), table, restore_time
            )
            if not has_ids[table.name]:
                parsed_df = parsed_df.withColumn("id", col("puesto"))
            return _write_valid_rows(parsed_df, table, path)

        error_dfs = [
            script.faults.withColumn("motivo", lit("not a readable INSERT statement"))
        ]
        if None in has_ids:
            reason = concat(lit("unknown table "), "tabla")
            error_dfs.append(script.rows(~is_known_table).withColumn("motivo", reason))
        error_dfs += chain.from_iterable(
            run_concurrently(spark, restore_table, ALL_TABLES.values())
        )
        errors_df = union_all(df.select(*_ERROR_COLUMNS) for df in error_dfs)
        errors_df.write.parquet(f"{folder}/{SCRIPT_ERRORS_TABLE}.parquet")
    return spark.read.parquet(f"{folder}/{SCRIPT_ERRORS_TABLE}.parquet")


def rehearse_restore(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Dump the database, restore it from that script alone, and profile the restored columns.

    The result equals ``profile_columns`` of the source if the round trip is lossless.
    """
    folder = os.fspath(output or scratch_path(spark))
    dump_script(spark, source, f"{folder}/script")
    restore_script(spark, f"{folder}/script", f"{folder}/tablas")
    return profile_columns(spark, f"{folder}/tablas")


def _write_valid_rows(parsed_df: DataFrame, table: Table, path: str) -> list[DataFrame]:
    """Write the rows that parsed successfully and return the malformed ones, if any.

    Takes a single pass unless some rows are malformed or still need a generated id.
    """
    observation = Observation()
    is_valid = isnull("motivo")
    has_id = isnotnull("id")
    metrics = count_if(~(is_valid & has_id)).alias("left"), F.max("id").alias("last")
    observed_df = parsed_df.select(*table.columns, "motivo").observe(
        observation, *metrics
    )
    observed_df.where(is_valid & has_id).drop("motivo").write.parquet(
        path, compression=_COMPRESSION_CODEC
    )
    if not observation.get["left"]:
        return []
    remaining_df = sized(parsed_df).where(~(is_valid & has_id))
    remaining_df = with_sequence_number(
        remaining_df,
        "drawn",
        order=SCRIPT_ORDER,
        where=~has_id,
        after=observation.get["last"] or 0,
    )
    numbered_df = (
        remaining_df.where(is_valid)
        .withColumn("id", col("drawn"))
        .select(*table.columns)
    )
    numbered_df.write.parquet(path, mode="append", compression=_COMPRESSION_CODEC)
    return [remaining_df.where(~is_valid)]


def _parse_rows(df: DataFrame, table: Table, now: datetime) -> DataFrame:
    """Parse SQL literals into the table's typed columns, recording any error in ``motivo``."""
    schema_columns = lit(table.columns)
    columns = when(size("columns") > 0, col("columns")).otherwise(schema_columns)

    def get_literal(name: str) -> Column:
        return get("literals", array_position(columns, name).cast("int") - 1)

    raw_columns = {name: f"sent_{name}" for name in table.columns}
    parsed_values = {
        field.name: parse_literal(
            col(raw_columns[field.name]), col(field.name), field, now
        )
        for field in table.all_fields
    }
    matches_schema = (columns == schema_columns) | (columns == lit(table.columns[1:]))
    known_columns = array_intersect(columns, schema_columns)
    error_conditions = {
        "unknown or repeated column": ~matches_schema
        & (size(known_columns) < size(columns)),
        "wrong number of values": size("literals") != size(columns),
        **{
            f"unreadable {n}": isnull(n) & ~is_null_literal(col(raw_columns[n]))
            for n in raw_columns
        },
    }
    return (
        df.withColumns({raw_columns[name]: get_literal(name) for name in table.columns})
        .withColumns(
            {
                name: extract_literal_content(col(raw_columns[name]))
                for name in table.columns
            }
        )
        .withColumns(parsed_values)
        .withColumn(
            "motivo",
            coalesce(
                *(
                    when(condition, reason)
                    for reason, condition in error_conditions.items()
                )
            ),
        )
        .withColumn("texto", when(isnotnull("motivo"), col("texto")))
        .select(*table.columns, *_ERROR_COLUMNS, *SCRIPT_ORDER[1:], "puesto")
    )
