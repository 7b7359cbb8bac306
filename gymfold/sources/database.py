"""An immutable snapshot of all tables, exposed as DataFrames."""

from __future__ import annotations

import os
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, element_at, lit
from pyspark.sql.types import StructType

from gymfold import schema
from gymfold.operators.joins import semi_join, union_all
from gymfold.session import configure
from gymfold.sources.files import SharedPath
from gymfold.sources.layout import select_by_key
from gymfold.sources.versions import TableFiles, Version


@dataclass(frozen=True)
class Database:
    """The tables of one version. ``db["usuarios"]`` reads a table with its declared schema."""

    spark: SparkSession
    folder: str
    version: Version
    overrides: dict[str, DataFrame] = field(default_factory=dict)
    new_rows: dict[str, DataFrame] = field(default_factory=dict)
    _opened: dict[str, DataFrame] = field(default_factory=dict, repr=False)
    _last_ids: dict[str, int] = field(default_factory=dict, repr=False)

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if name not in self:
            raise KeyError(
                f"No table {name} in {self.folder}, only {sorted(self.version.tables)}."
            )
        if name not in self.version.tables:
            return build_lookup_table(self.spark, name)
        # Reuse the DataFrame: opening a table lists its files, which is slow for large tables.
        if name not in self._opened:
            self._opened[name] = self.version.tables[name].read(self.spark)
        return self._with_new(name, self._opened[name])

    def __contains__(self, name: str) -> bool:
        return (
            name in self.overrides
            or name in self.version.tables
            or name in schema.LOOKUPS
        )

    def stored_tables(self) -> list[str]:
        """List the tables whose files exist. An unversioned directory may omit some tables."""
        return [
            name
            for name, files in self.version.tables.items()
            if not files.rows or SharedPath(self.spark, files.rows[0]).exists()
        ]

    def with_tables(self, **tables: DataFrame) -> Database:
        """Return a snapshot with the given tables overridden. Nothing is written."""
        return replace(self, overrides={**self.overrides, **tables})

    def with_new_rows(self, name: str, rows: DataFrame) -> Database:
        """Return a snapshot with ``rows`` appended to a stored table. Nothing is written."""
        return replace(
            self, new_rows={**self.new_rows, name: self._with_new(name, rows)}
        )

    def copies(self, name: str) -> list[str]:
        """List the table's copies, each bucketed by a different key."""
        return [
            table
            for table in self.version.tables
            if table.startswith(copy_name(name, ""))
        ]

    def laid_out(self, name: str, *keys: str) -> TableFiles | None:
        """Return the files of the table or copy that is bucketed by one of ``keys``, if any."""
        if name in self.overrides or name not in self.version.tables:
            return None
        candidates = (
            self.version.tables[table] for table in (name, *self.copies(name))
        )
        return next(
            (files for files in candidates if files.by and files.by[0] in keys), None
        )

    def near(self, name: str, rows: DataFrame, **keys: Column | str) -> DataFrame:
        """Return a superset of the table's rows that match ``rows`` on ``keys``.

        ``keys`` maps table columns to expressions over ``rows``. If the table is bucketed by one
        of them, the scan is pruned, which triggers a job over ``rows``. Otherwise the full table
        is returned.
        """
        if (files := self.laid_out(name, *keys)) is None:
            return self[name]
        table_schema = StructType.fromDDL(files.ddl)
        key_cols = (
            col(key).cast(table_schema[key].dataType) for key in files.by if key in keys
        )
        selection = select_by_key(
            key_values(rows, keys).select(*key_cols), files.buckets
        )
        return self._with_new(name, files.select(self.spark, selection))

    def fetch(self, name: str, rows: DataFrame, **keys: Column | str) -> DataFrame:
        """Return only the table's rows that match ``rows`` on ``keys``. Null keys never match."""
        candidates = self.near(name, rows, **keys)
        return semi_join(candidates, key_values(rows, keys), *keys).select(
            *candidates.columns
        )

    def written_since(self, baseline: Database, name: str) -> DataFrame:
        """Read a table incrementally, skipping the files it shares with ``baseline``.

        Files are immutable, so the result includes every row missing from ``baseline``. Falls back
        to the full table if updates or deletes could hide shared rows from ``baseline``.
        """
        files, base = (db.version.tables.get(name) for db in (self, baseline))
        if files is None or base is None or name in self.overrides | baseline.overrides:
            return self[name]
        if not {*base.updates, *base.removals} <= {*files.updates, *files.removals}:
            return self[name]
        return replace(files, by=[], rows=sorted({*files.paths} - {*base.paths})).read(
            self.spark
        )

    def keyed(self, name: str, join_key: str, *columns: Column | str) -> DataFrame:
        """Select a table's ``id``, aliased to ``join_key``, and the given columns."""
        return self[name].select(col("id").alias(join_key), *columns)

    def payments(self, *columns: str) -> DataFrame:
        """Select the id and given columns of each payment, deduplicating resent payments."""
        return self["pagos"].select("id", *columns).distinct()

    def last_id(self, name: str) -> int:
        """Return the highest id ever stored in the table, or 0. Ids are never reused."""
        files = self.version.tables.get(name)
        if files is None:
            return len(schema.LOOKUPS[name])
        self.find_last_ids(name)
        return self._last_ids.get(name, files.last_id)

    def find_last_ids(self, *names: str) -> None:
        """Compute and cache the max id of each table that has none recorded, in a single job."""
        tables = {
            name: self.version.tables[name]
            for name in names
            if name not in self._last_ids
        }
        dfs = {
            n: files.read(self.spark)
            for n, files in tables.items()
            if files.last_id is None
        }
        if dfs:
            metrics = Observation()
            max_ids = (coalesce(F.max(n), lit(0)).alias(n) for n in dfs)
            all_ids = union_all(df.select("id").toDF(name) for name, df in dfs.items())
            all_ids.observe(metrics, *max_ids).write.save(format="noop", mode="append")
            self._last_ids.update(metrics.get)

    def is_up_to_date(self, name: str, *inputs: str) -> bool:
        """Check that a derived table exists and its inputs haven't changed since it was written."""
        tables = self.version.tables
        if name not in tables or self.overrides.keys() & inputs:
            return False
        return all(
            tables[name].generation >= tables[source].generation for source in inputs
        )

    def _with_new(self, name: str, rows: DataFrame) -> DataFrame:
        return union_all([rows, self.new_rows[name]]) if name in self.new_rows else rows


Source = str | os.PathLike | Database


def open_database(
    spark: SparkSession, source: Source, version: int | None = None
) -> Database:
    """Open a directory of ``<table>.parquet`` tables or a job's output (latest by default)."""
    if isinstance(source, Database):
        return (
            source if version is None else open_database(spark, source.folder, version)
        )
    configure(spark)
    folder = SharedPath(spark, os.fspath(source))
    resolved_version = (
        Version.latest(folder) if version is None else Version.read(folder, version)
    )
    return Database(
        spark, str(folder), resolved_version or Version.of_plain_folder(folder)
    )


def read_table(spark: SparkSession, source: Source, *, table: str) -> DataFrame:
    """Read the current state of a stored, log, alert or quarantine table."""
    return open_database(spark, source)[table]


def copy_name(table: str, key: str) -> str:
    return f"copia_{table}_por_{key}"


def key_values(rows: DataFrame, keys: dict[str, Column | str]) -> DataFrame:
    return rows.select(*keys.values()).toDF(*keys)


def build_lookup_table(spark: SparkSession, name: str) -> DataFrame:
    """Build the staff role or machine state lookup table from its built-in rows."""
    entries = lit([list(entry) for entry in schema.LOOKUPS[name]])
    entry = element_at(entries, col("id").cast("int"))
    columns = (
        entry[i].alias(f.name) for i, f in enumerate(schema.ALL_TABLES[name].fields)
    )
    return spark.range(1, len(schema.LOOKUPS[name]) + 1, numPartitions=1).select(
        "id", *columns
    )
