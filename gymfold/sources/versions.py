"""Version manifests: small JSON files that list the Parquet directories of each table.

Data files are immutable. A job writes new directories and then commits by creating the next
numbered manifest, so its changes become visible atomically and an append writes only the new
rows.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number
from pyspark.sql.types import StructType

from gymfold import schema
from gymfold.sources.bucketed import read_bucketed
from gymfold.sources.files import SharedPath
from gymfold.sources.layout import BUCKET, KEY_HASH, BucketSelection

# Ordering column for update patches; higher values are more recent.
GENERATION = "_generation"


@dataclass(frozen=True)
class TableFiles:
    """File locations and storage metadata for one table.

    ``updates`` and ``removals`` are merge-on-read patches matched on ``key``, so a stream need not
    rewrite a large table for each micro-batch. ``last_id`` is the id high-water mark, set once a
    job has added or deleted rows. ``generation`` is higher for more recently modified tables.

    A table bucketed on the ``by`` columns has ``buckets`` partitions. ``held`` maps each directory
    to its live buckets, and ``count`` tracks the number of rows written to them. A table with
    ``clustered`` columns uses native Spark bucketing on those columns instead.
    """

    ddl: str
    rows: list[str] = field(default_factory=list)
    updates: list[str] = field(default_factory=list)
    removals: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=lambda: ["id"])
    last_id: int | None = None
    generation: int = 0
    by: list[str] = field(default_factory=list)
    clustered: list[str] = field(default_factory=list)
    buckets: int = 0
    held: dict[str, list[int]] = field(default_factory=dict)
    count: int = 0

    @classmethod
    def of(cls, table_schema: StructType, *paths: str) -> TableFiles:
        ddl = ", ".join(
            f"`{column.name}` {column.dataType.simpleString()}"
            for column in table_schema
        )
        return cls(ddl, list(paths))

    @property
    def patches(self) -> int:
        return len(self.updates) + len(self.removals)

    @property
    def paths(self) -> list[str]:
        """The base data files or directories, excluding patches."""
        if not self.by:
            return self.rows
        return [
            f"{folder}/{BUCKET}={n}" for folder in self.rows for n in self.held[folder]
        ]

    def only(self, buckets: Collection[int]) -> TableFiles:
        """Return the table's metadata pruned to the given buckets."""
        selected = {
            folder: [n for n in self.held[folder] if n in buckets]
            for folder in self.rows
        }
        selected = {
            folder: bucket_ids for folder, bucket_ids in selected.items() if bucket_ids
        }
        return replace(self, rows=list(selected), held=selected)

    def read(self, spark: SparkSession) -> DataFrame:
        if self.clustered:
            return read_bucketed(
                spark, *self.rows, self.ddl, self.clustered, self.buckets
            )
        df = spark.read.schema(self.ddl).parquet(*self.paths)
        return apply_patch(
            df, self.key, self.updated_rows(spark), self.removed_keys(spark)
        )

    def select(self, spark: SparkSession, selection: BucketSelection) -> DataFrame:
        """Read the selected keys with bucket pruning. The table must be bucketed by that key."""
        paths = self.only(selection.buckets).paths
        base_df = spark.read.schema(f"{self.ddl}, {KEY_HASH} long").parquet(*paths)
        df = base_df.where(selection.on_hash).drop(KEY_HASH)
        patched_df = apply_patch(
            df, self.key, self.updated_rows(spark), self.removed_keys(spark)
        )
        return patched_df.where(selection.on_key)

    def updated_rows(self, spark: SparkSession) -> DataFrame | None:
        """Return the latest update for each key, including its generation."""
        if not self.updates:
            return None
        latest_first = Window.partitionBy(*self.key).orderBy(desc(GENERATION))
        return (
            spark.read.schema(f"{self.ddl}, {GENERATION} int")
            .parquet(*self.updates)
            .withColumn("_rank", row_number().over(latest_first))
            .where("_rank = 1")
            .drop("_rank")
        )

    def removed_keys(self, spark: SparkSession) -> DataFrame | None:
        if not self.removals:
            return None
        return spark.read.schema(self.ddl).parquet(*self.removals).select(*self.key)


def apply_patch(
    df: DataFrame,
    key_cols: list[str],
    updates_df: DataFrame | None,
    deletes_df: DataFrame | None,
) -> DataFrame:
    """Upsert ``updates_df`` into ``df`` on ``key_cols``, then delete the keys in ``deletes_df``."""
    columns = df.columns
    if updates_df is not None:
        df = df.join(updates_df, key_cols, "left_anti").unionByName(
            updates_df.select(*columns)
        )
    if deletes_df is not None:
        df = df.join(deletes_df, key_cols, "left_anti")
    return df.select(*columns)


@dataclass(frozen=True)
class Version:
    """A snapshot of all tables, with the last batch id committed by each stream."""

    number: int
    tables: dict[str, TableFiles]
    batches: dict[str, int] = field(default_factory=dict)

    @property
    def next_generation(self) -> int:
        return 1 + max(files.generation for files in self.tables.values())

    @classmethod
    def of_plain_folder(cls, folder: SharedPath) -> Version:
        """Build version 0 from a directory with one ``<table>.parquet`` path per table."""
        schemas = {name: table.schema for name, table in schema.TABLES.items()}
        schemas[schema.REQUEST_LOG] = schema.REQUEST_SCHEMA
        optional = {name: schema.ALL_TABLES[name].schema for name in schema.LOOKUPS}
        optional[schema.LINKED_REQUEST_LOG] = schema.REQUEST_SCHEMA
        schemas |= {
            n: s for n, s in optional.items() if (folder / f"{n}.parquet").exists()
        }
        return cls(
            0,
            {n: TableFiles.of(s, f"{folder}/{n}.parquet") for n, s in schemas.items()},
        )

    @classmethod
    def latest(cls, folder: SharedPath) -> Version | None:
        """Return the latest version published in ``folder``, if any."""
        number = _latest_number(folder)
        return cls.read(folder, number) if number else None

    @classmethod
    def read(cls, folder: SharedPath, number: int) -> Version:
        manifest = json.loads(_version_file(folder, number).read_text())
        tables = {
            name: TableFiles(**files) for name, files in manifest["tables"].items()
        }
        return cls(number, tables, manifest["batches"])

    def publish(self, folder: SharedPath) -> None:
        """Commit this version. Fails if another job has published the same version number."""
        _version_file(folder, self.number).create_text(
            json.dumps(asdict(self), indent=1)
        )


def _version_file(folder: SharedPath, number: int) -> SharedPath:
    return folder / f"_versions/{number:010d}.json"


def _latest_number(folder: SharedPath) -> int:
    """Find the latest version by exponential search; consecutive numbering avoids a listing."""
    number, step = 0, 1
    while step:
        if _version_file(folder, number + step).exists():
            number, step = number + step, step * 2
        else:
            step //= 2
    return number
