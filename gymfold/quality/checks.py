"""One check per constraint type, applied to every table that declares such a constraint."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from gymfold.operators.constraints import any_of, stored_length
from gymfold.operators.joins import salted_lookup, union_all
from gymfold.schema import TABLES, Field, Table
from gymfold.sources.database import Database, Source, open_database

# A predicate that is true for invalid rows, and the columns that describe the violation.
RowRule = tuple[Column, dict[str, object]]


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Find nulls in required columns. Empty or blank strings don't count as null."""

    def build_rules(table: Table) -> list[RowRule]:
        return [
            (isnull(f.name), {"column_name": f.name})
            for f in table.fields
            if f.required
        ]

    return _find_row_violations(open_database(spark, source), build_rules)


def check_predicates(spark: SparkSession, source: Source) -> DataFrame:
    """Find non-positive amounts and sizes, and periods that don't end after they start."""

    def build_rules(table: Table) -> list[RowRule]:
        return [(~expr(check), {"rule": check}) for check in table.checks]

    return _find_row_violations(open_database(spark, source), build_rules)


def check_type_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """Find strings over their column's maximum length in code points, ignoring trailing spaces."""

    def build_length_rule(field: Field) -> RowRule:
        length = stored_length(field)
        limit = field.max_length
        details = {
            "column_name": field.name,
            "found_length": length,
            "max_length": limit,
        }
        return length > limit, details

    def build_rules(table: Table) -> list[RowRule]:
        return [build_length_rule(field) for field in table.fields if field.max_length]

    return _find_row_violations(open_database(spark, source), build_rules)


def _find_row_violations(
    db: Database, build_rules: Callable[[Table], list[RowRule]]
) -> DataFrame:
    """Return one row per record and violated rule, using a single filtered scan of each table."""
    violations = []
    for table in TABLES.values():
        if rules := build_rules(table):
            detail_structs = (
                when(
                    violated,
                    struct(*(lit(v).alias(name) for name, v in details.items())),
                )
                for violated, details in rules
            )
            violations.append(
                db[table.name]
                .where(any_of(violated for violated, _ in rules))
                .select(
                    _table_name_column(table),
                    "id",
                    inline(array_compact(array(*detail_structs))),
                )
            )
    return union_all(violations).distinct()


def check_primary_key(spark: SparkSession, source: Source) -> DataFrame:
    """Find null or duplicate ids in each table. Identical rows also count as duplicates."""
    db = open_database(spark, source)
    return union_all(
        db[table.name]
        .groupBy("id")
        .agg(count("*").alias("filas"))
        .where("filas > 1 OR id IS NULL")
        .select(_table_name_column(table), "id", "filas")
        for table in TABLES.values()
    )


def check_unique(
    spark: SparkSession, source: Source, *, since: int | None = None
) -> DataFrame:
    """Find rows that duplicate the unique key of a row with a lower id, ignoring keys with nulls.

    If ``since`` is set to an earlier version number, only keys written after that version are
    checked. For tables laid out by key, this reads little more than the matching rows.
    """
    db = open_database(spark, source)
    baseline_db = None if since is None else open_database(spark, db, since)

    def find_duplicates(table: Table) -> DataFrame:
        df = db[table.name]
        if baseline_db is not None:
            written = db.written_since(baseline_db, table.name)
            df = db.fetch(table.name, written, **{key: key for key in table.unique})
        duplicate_keys = (
            df.groupBy(*table.unique)
            .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
            .where("first_id < last_id")
        )
        key_columns = lit(",".join(table.unique)).alias("key_columns")
        return (
            salted_lookup(
                df, duplicate_keys, *table.unique, spread_by=["id"], how="inner"
            )
            .where("id > first_id")
            .select(_table_name_column(table), "id", key_columns, "first_id")
        )

    return union_all(
        find_duplicates(table) for table in TABLES.values() if table.unique
    )


def check_foreign_key(spark: SparkSession, source: Source) -> DataFrame:
    """Find orphaned foreign keys. A parent row counts as present even if it is itself invalid."""
    db = open_database(spark, source)
    orphans = union_all(
        db[table.name]
        .select("id", col(field.name).alias("missing_id"))
        .where(isnotnull("missing_id"))
        .join(db.keyed(field.parent, "missing_id"), "missing_id", "left_anti")
        .select(
            _table_name_column(table),
            "id",
            lit(field.name).alias("column_name"),
            "missing_id",
        )
        for table in TABLES.values()
        for field in table.foreign_keys
    )
    return orphans.distinct()


def _table_name_column(table: Table) -> Column:
    return lit(table.name).alias("table_name")
