"""Split a database into one per branch, each with the branch's rows and the rows they reference."""

from __future__ import annotations

import os
from graphlib import TopologicalSorter
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    lit,
)

from gymfold.operators.joins import salted_lookup, union_all
from gymfold.schema import BRANCHES, LOOKUPS, PAYMENTS, TABLES, Table, references_to
from gymfold.session import run_concurrently
from gymfold.sources.database import Database, Source, open_database
from gymfold.sources.files import SharedPath
from gymfold.sources.store import Change, Output, Store
from gymfold.sources.versions import TableFiles, Version

BRANCH_DATABASES_DIR = "bases_por_sede"
# Name of the database for rows that no branch owns.
CENTRAL = "central"

# A row inherits its owner from the parent row that this foreign key references.
_OWNERSHIP_KEYS = {
    "usuarios": "id_sede",
    "trabajadores": "id_sede",
    "horarios": "id_sede",
    "maquinas": "id_sede",
    "usuarios_membresias": "id_usuario",
    "pagos": "id_usuario",
    "reserva_clases": "id_horario",
}


class BrokenReferenceError(RuntimeError):
    """Raised when a branch database is missing a row that one of its foreign keys references."""


def split_database_by_branch(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write a database per branch plus a central one, and return row counts by database and table.

    A branch owns its own row, its members, staff, sessions and machines, its members' subscriptions
    and payments, and its sessions' bookings. The central database, with a null ``id_sede``, owns
    all other rows. Each database also gets copies of the rows it references, directly or
    transitively, flagged as ``prestada``, so its foreign keys resolve exactly as in the source.

    Resent rows are deduplicated. All databases are validated and then published together as the
    table ``bases_por_sede``, whose folders can be the source of any report; see ``open_branch``.
    """
    store = Store(spark, source, output)
    db = store.source
    folder = f"{store.folder}/bases/{uuid4().hex}"
    written_dfs: dict[str, DataFrame] = {}
    databases_by_table: dict[str, set[str]] = {}

    def write_table(name: str) -> None:
        path = f"{folder}/{name}"
        databases_by_table[name] = _write_by_database(
            _assign_to_databases(db, TABLES[name], written_dfs), path
        )
        written_dfs[name] = spark.read.schema(
            f"{_build_table_files(name).ddl}, base string"
        ).parquet(path)

    # Write child tables first, since they determine which parent rows must be copied.
    sorter = TopologicalSorter(
        {n: {child for child, _ in references_to(n)} for n in TABLES}
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        run_concurrently(spark, write_table, ready)
        sorter.done(*ready)
    if broken_ref := _find_broken_references(db, written_dfs).head():
        raise BrokenReferenceError(
            f"{broken_ref.base} lacks row {broken_ref.id} of {broken_ref.table_name}."
        )

    catalogue_df = _write_database_manifests(db, folder, databases_by_table)
    store.publish(store.current(), {BRANCH_DATABASES_DIR: Change(catalogue_df)})
    tagged_dfs = (
        df.selectExpr(f"'{n}' table_name", "*") for n, df in written_dfs.items()
    )
    return (
        union_all(
            df.select("base", "table_name", "id", "prestada") for df in tagged_dfs
        )
        .groupBy(_branch_id(), "table_name")
        .agg(
            count_if(~col("prestada")).alias("propias"),
            count_if("prestada").alias("prestadas"),
            F.sum(col("id").cast("decimal(28,0)")).alias("suma_ids"),
        )
    )


def open_branch(
    spark: SparkSession, output: str | os.PathLike, branch_id: int | None
) -> Database:
    """Open a branch database from ``split_database_by_branch``, or the central one for ``None``."""
    matches_df = open_database(spark, output)[BRANCH_DATABASES_DIR].where(
        col("id_sede").eqNullSafe(branch_id)
    )
    if (entry := matches_df.head()) is None:
        raise KeyError(f"No database for branch {branch_id} in {output}.")
    return open_database(spark, entry.carpeta)


def _rows_with_owner(db: Database, table: Table) -> DataFrame:
    """Return the table's rows with the name of the owning database in ``owner``."""
    df = db[table.name]
    if table.name not in _OWNERSHIP_KEYS:
        owner = col("id").cast("string") if table is BRANCHES else lit(CENTRAL)
        return df.withColumn("owner", owner)
    foreign_key = table[_OWNERSHIP_KEYS[table.name]]
    owners_df = _rows_with_owner(db, TABLES[foreign_key.parent]).select(
        col("id").alias(foreign_key.name), "owner"
    )
    deduplicated_df = df.distinct() if table is PAYMENTS else df
    joined_df = salted_lookup(
        deduplicated_df, owners_df, foreign_key.name, spread_by=["id"], shaped_like=df
    )
    return joined_df.fillna({"owner": CENTRAL})


def _assign_to_databases(
    db: Database, table: Table, written_dfs: dict[str, DataFrame]
) -> DataFrame:
    """Emit each row once for its owner and once for every other ``base`` that references it."""
    df = _rows_with_owner(db, table)
    databases = array("owner")
    if references_to(table.name):
        references_df = (
            _referenced_ids(table, written_dfs)
            .groupBy("id")
            .agg(collect_set("base").alias("wanted"))
        )
        df = df.join(references_df, "id", "left")
        databases = array_union(databases, coalesce("wanted", databases))
    exploded_df = df.withColumn("base", explode(databases))
    return exploded_df.select(*table.columns, expr("base != owner AS prestada"), "base")


def _referenced_ids(table: Table, written_dfs: dict[str, DataFrame]) -> DataFrame:
    reference_dfs = (
        written_dfs[child].select("base", column)
        for child, column in references_to(table.name)
    )
    return union_all(df.toDF("base", "id") for df in reference_dfs).dropna()


def _write_by_database(df: DataFrame, path: str) -> set[str]:
    """Write the rows partitioned by ``base`` and return the names of the databases written.

    Range partitioning balances the tasks, so a large branch is spread across many of them.
    """
    observation = Observation()
    partitioned_df = df.repartitionByRange("base", "id").observe(
        observation, collect_set("base").alias("all")
    )
    partitioned_df.sortWithinPartitions("base", "id").write.parquet(
        path, partitionBy="base"
    )
    return set(observation.get["all"])


def _find_broken_references(
    db: Database, written_dfs: dict[str, DataFrame]
) -> DataFrame:
    return union_all(
        _referenced_ids(table, written_dfs)
        .distinct()
        .join(written_dfs[name], ["base", "id"], "left_anti")
        .join(db[name], "id", "left_semi")
        .withColumn("table_name", lit(name))
        for name, table in TABLES.items()
        if references_to(name)
    )


def _write_database_manifests(
    db: Database, folder: str, databases_by_table: dict[str, set[str]]
) -> DataFrame:
    """Write a version file for each database that lists only its own partitions."""
    lookup_tables = {
        name: db.version.tables[name] for name in LOOKUPS if name in db.version.tables
    }

    def write_manifest(db_name: str) -> tuple[str, str]:
        tables = {
            name: _build_table_files(
                name,
                *([f"{folder}/{name}/base={db_name}"] if db_name in databases else []),
            )
            for name, databases in databases_by_table.items()
        }
        Version(1, tables | lookup_tables).publish(
            SharedPath(db.spark, f"{folder}/sede_{db_name}")
        )
        return db_name, f"{folder}/sede_{db_name}"

    entries = run_concurrently(
        db.spark, write_manifest, sorted(databases_by_table[BRANCHES.name] | {CENTRAL})
    )
    folders_df = db.spark.createDataFrame(entries, "base string, carpeta string")
    return folders_df.coalesce(1).select(_branch_id(), "carpeta")


def _build_table_files(name: str, *paths: str) -> TableFiles:
    return TableFiles.of(TABLES[name].schema.add("prestada", "boolean"), *paths)


def _branch_id() -> Column:
    return col("base").try_cast("long").alias("id_sede")
