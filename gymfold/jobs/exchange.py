"""Jobs that import and export stored tables, as one ``<table>.csv`` or ``.parquet`` per table.

CSV follows relational database dump conventions: a header row, quotes escaped by doubling, an empty
field for null, ``""`` for an empty string, and times of day as ``HH:MM:SS``. Neither job overwrites
existing data, so a rerun needs a new ``output``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.types import StructField, StructType

from gymfold.functions.clock import format_time_of_day
from gymfold.functions.parsing import parse_value
from gymfold.operators.joins import union_all
from gymfold.schema import ALL_TABLES, LOOKUPS, TEXT, Field, Table
from gymfold.session import run_concurrently
from gymfold.sources.database import Source, open_database
from gymfold.sources.files import SharedPath

Folder = str | os.PathLike

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_tables(
    spark: SparkSession, source: Source, output: Folder, *, file_format: str = "parquet"
) -> DataFrame:
    """Export the stored tables as ``parquet`` or ``csv``, and return their row counts."""
    if file_format not in ("parquet", "csv"):
        raise ValueError(
            f"Tables are exported as parquet or csv, not as {file_format}."
        )
    db = open_database(spark, source)

    def export_table(table: Table) -> None:
        path = f"{os.fspath(output)}/{table.name}.{file_format}"
        if file_format == "parquet":
            db[table.name].write.parquet(path)
        else:
            df = db[table.name].withColumns(
                {name: format_time_of_day(name) for name in _time_of_day_columns(table)}
            )
            df.write.options(
                **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
            ).csv(path)

    run_concurrently(spark, export_table, ALL_TABLES.values())
    return table_sizes(spark, db)


def import_csv(spark: SparkSession, source: Folder, output: Folder) -> DataFrame:
    """Convert a directory of CSV tables to raw Parquet for loading, and return their row counts.

    Constraints are not validated here, but a header or type mismatch fails the job. Values may
    contain line breaks, so each file is read by one task; split large tables into multiple files.
    The files for staff roles and machine states are optional.
    """

    def convert_table(table: Table) -> None:
        path = f"{os.fspath(source)}/{table.name}.csv"
        time_columns = _time_of_day_columns(table)
        if table.name in LOOKUPS and not SharedPath(spark, path).exists():
            return
        csv_fields = [
            StructField(c.name, TEXT) if c.name in time_columns else c
            for c in table.schema
        ]
        df = (
            spark.read.schema(StructType(csv_fields))
            .options(
                **_CSV_OPTIONS,
                multiLine=True,
                enforceSchema=False,
                mode="FAILFAST",
                nullValue="\0",
            )
            .csv(path)
            .withColumns(
                {name: _parse_time_of_day(table[name]) for name in time_columns}
            )
        )
        df.write.parquet(f"{os.fspath(output)}/{table.name}.parquet")

    run_concurrently(spark, convert_table, ALL_TABLES.values())
    return table_sizes(spark, output)


def table_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count and id range of each stored table."""
    db = open_database(spark, source)
    agg_exprs = ("count(*) AS filas", "min(id) AS min_id", "max(id) AS max_id")
    return union_all(
        db[n].selectExpr(f"'{n}' AS table_name", *agg_exprs) for n in ALL_TABLES
    )


def _time_of_day_columns(table: Table) -> list[str]:
    return [field.name for field in table.fields if field.time_of_day]


def _parse_time_of_day(field: Field) -> Column:
    raw_value = col(field.name)
    parse_error = raise_error(
        concat(lit(f"{field.name} is no time of day: "), raw_value)
    )
    return when(
        raw_value.isNotNull(), coalesce(parse_value(raw_value, field), parse_error)
    )
