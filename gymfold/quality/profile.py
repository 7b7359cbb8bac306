"""Exact column statistics for reconciling two copies of a database."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    get,
    inline,
    isnull,
    lit,
    octet_length,
    struct,
    unix_date,
    when,
)

from gymfold.functions.clock import seconds_between
from gymfold.operators.joins import union_all
from gymfold.schema import DATE, MONEY, TABLES, TEXT, TIMESTAMP, Field, Table
from gymfold.sources.database import Source, open_database


def profile_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count, null count, distinct count and exact sum of every stored column.

    Strings are summed by byte length, dates as days since the Unix epoch and timestamps as
    microseconds since the epoch.
    """
    db = open_database(spark, source)
    columns = [
        (table.name, field) for table in TABLES.values() for field in table.all_fields
    ]
    # Zero-weight placeholder rows keep the columns of empty tables in the result.
    placeholders = spark.range(len(columns), numPartitions=1).selectExpr(
        "INT(id) AS place", "0 AS rows"
    )
    scans = (
        _encode_column(db[table], field, index)
        for index, (table, field) in enumerate(columns)
    )

    def get_by_column_index(values: list) -> Column:
        return get(lit(values), "place")

    unit = get_by_column_index(
        ["0.01" if field.type == MONEY else "1" for _, field in columns]
    )
    amount = col("units").cast("decimal(19,0)") * col("rows")
    return (
        union_all([*scans, placeholders])
        .groupBy("place", "units", "text")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("place")
        .agg(
            F.sum("rows").alias("filas"),
            F.sum(when(isnull("units"), col("rows"))).alias("nulos"),
            count("units").alias("distintos"),
            coalesce(F.sum(amount), lit(0)).alias("units"),
        )
        .select(
            get_by_column_index([table for table, _ in columns]).alias("table_name"),
            get_by_column_index([field.name for _, field in columns]).alias(
                "column_name"
            ),
            *("filas", "nulos", "distintos"),
            (col("units") * unit.cast("decimal(3,2)"))
            .cast("decimal(38,2)")
            .alias("total"),
        )
    )


def _encode_column(df: DataFrame, field: Field, index: int) -> DataFrame:
    """Encode a column as integer ``units`` and optional ``text``, so each task holds one column."""
    units = _to_numeric(field) * 100 if field.type == MONEY else _to_numeric(field)
    text = col(field.name) if field.type == TEXT else lit(None).cast(TEXT)
    encoded = df.select(lit(index), units.cast("long"), text, lit(1))
    return encoded.toDF("place", "units", "text", "rows")


def fingerprint_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return each column's row count, null count and checksum ``huella``, an exact id-weighted sum.

    Values are converted as in ``profile_columns``. Unlike a plain sum, the checksum detects values
    swapped between rows.
    """
    db = open_database(spark, source)
    unpivoted = union_all(
        _unpivot_columns(db[table.name], table) for table in TABLES.values()
    )
    weighted = (col("id").cast("decimal(19,0)") * col("amount")).cast("decimal(38,2)")
    return unpivoted.groupBy("table_name", "column_name").agg(
        F.sum("rows").alias("filas"),
        F.sum(when(isnull("amount"), col("rows"))).alias("nulos"),
        coalesce(F.sum(weighted), lit(0)).cast("decimal(38,2)").alias("huella"),
    )


def _unpivot_columns(df: DataFrame, table: Table) -> DataFrame:
    """Unpivot to one row per value. A zero-weight placeholder keeps empty tables in the result."""
    placeholder = df.sparkSession.range(1, numPartitions=1).select(lit(0).alias("rows"))
    cells = (
        struct(
            lit(field.name).alias("column_name"),
            _to_numeric(field).cast("decimal(28,2)").alias("amount"),
        )
        for field in table.all_fields
    )
    weighted = union_all([df.withColumn("rows", lit(1)), placeholder])
    table_name = lit(table.name).alias("table_name")
    return weighted.select(table_name, "id", "rows", inline(array(*cells)))


def _to_numeric(field: Field) -> Column:
    value = col(field.name)
    epoch = expr("TIMESTAMP_NTZ '1970-01-01'")
    if field.type == TEXT:
        return octet_length(value)
    if field.type == DATE:
        return unix_date(value)
    return (
        seconds_between(epoch, value) * 1_000_000 if field.type == TIMESTAMP else value
    )
