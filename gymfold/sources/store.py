"""Atomic commits of changes to multiple tables."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.types import StructType

from gymfold.operators.joins import union_all
from gymfold.schema import ALL_TABLES, LOOKUPS
from gymfold.session import MAX_PATCHES, run_concurrently
from gymfold.sources.bucketed import write_bucketed
from gymfold.sources.database import Database, Source, open_database
from gymfold.sources.files import SharedPath
from gymfold.sources.layout import (
    required_bucket_count,
    collect_bucket_ids,
    write_by_key,
)
from gymfold.sources.scratch import scratch_path
from gymfold.sources.versions import GENERATION, TableFiles, Version, apply_patch

Output = str | os.PathLike | None

_MAX_PATCH_FRACTION = 0.1


@dataclass(frozen=True)
class Change:
    """The write operations for one table, applied in field order.

    ``last_id`` is the highest id the change allocates, for cases where it may not appear in an
    appended row. ``by`` sets the table's bucketing columns for this and later writes. ``clustered``
    holds the columns and bucket count for native Spark bucketing, for overwrite-only tables.
    """

    replace: DataFrame | None = None
    append: DataFrame | None = None
    upsert: DataFrame | None = None
    remove: DataFrame | None = None
    key: list[str] = field(default_factory=lambda: ["id"])
    last_id: int | None = None
    by: list[str] = field(default_factory=list)
    clustered: tuple[list[str], int] | None = None


Plan = dict[str, Change]

_publish_listeners: WeakKeyDictionary[SparkSession, tuple[str, Callable]] = (
    WeakKeyDictionary()
)


def register_publish_listener(
    db: Database, on_publish: Callable[[Database], object]
) -> None:
    """Call ``on_publish`` when a job in this session next publishes changes to ``db``'s tables."""
    _publish_listeners[db.spark] = (db.folder, on_publish)


class Store:
    """A versioned output directory for write jobs. Supports one writer and concurrent readers.

    The first job starts from the read-only tables in ``source``. Later jobs and reruns resume from
    the latest version in ``output``. Without an ``output`` the job is a dry run that writes to
    scratch storage, which lasts for the lifetime of the application.

    Upserts and deletes are copy-on-write: they rewrite the affected buckets, or the whole table if
    it is unbucketed. ``max_patches`` or the session config enables merge-on-read patches instead.
    Patches are compacted when they reach that limit, and the table is rewritten only once they
    exceed a fraction of its size, so cost scales with the changes rather than the table. Small
    appends are compacted using the same limit. Changes to a table also apply to all of its copies.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: Output = None,
        max_patches: int = 0,
    ):
        self.spark = spark
        self.max_patches = int(spark.conf.get(MAX_PATCHES, str(max_patches)))
        self.source = open_database(spark, source)
        if self.source.overrides:
            raise ValueError(
                "A write job starts from stored tables, not from DataFrames."
            )
        self.folder = SharedPath(spark, os.fspath(output or scratch_path(spark)))

    def current(self) -> Database:
        version = Version.latest(self.folder) or Version(0, self.source.version.tables)
        return Database(self.spark, str(self.folder), version)

    def publish(
        self, base: Database, plan: Plan, batch_ids: dict[str, int] | None = None
    ) -> Database:
        """Write a plan built from ``base``, then commit it atomically as a new version.

        A job that fails before the commit leaves only orphan directories that no version references.
        """
        generation = base.version.next_generation
        original_by_copy = {copy: name for name in plan for copy in base.copies(name)}
        plan = {
            copy: replace(plan[name], by=[]) for copy, name in original_by_copy.items()
        } | plan

        def write_table(name: str) -> TableFiles:
            files = base.version.tables.get(name)
            change = plan[name]
            if files is None and name in LOOKUPS and change.replace is None:
                change = replace(change, replace=base[name])
            if files is not None:
                files = replace(files, last_id=None)
            files = self._write(
                base, name, original_by_copy.get(name, name), files, change
            )
            last_id = _last_id(base, name, change, files.last_id)
            return replace(files, generation=generation, last_id=last_id)

        version = Version(
            base.version.number + 1,
            base.version.tables
            | dict(zip(plan, run_concurrently(self.spark, write_table, plan))),
            base.version.batches | (batch_ids or {}),
        )
        version.publish(self.folder)
        published_db = Database(self.spark, str(self.folder), version)
        watched_folder, on_publish = _publish_listeners.get(self.spark, (None, None))
        if watched_folder in (self.source.folder, published_db.folder):
            on_publish(published_db)
        return published_db

    def _write(
        self,
        base: Database,
        name: str,
        original: str,
        files: TableFiles | None,
        change: Change,
    ) -> TableFiles:
        """Write a change and return the table's metadata, with the max written id as ``last_id``."""
        is_patch = change.upsert is not None or change.remove is not None
        if (
            files is None
            or change.replace is not None
            or self._needs_new_buckets(files, change)
        ):
            return self._rewrite(name, files, change)
        if is_patch and not self.max_patches:
            if not files.by or files.patches:
                return self._rewrite(name, files, change)
            affected_buckets = _affected_buckets(base, original, files, change)
            df = _apply_change(files.only(affected_buckets).read(self.spark), change)
            retained_files = files.only(set(range(files.buckets)) - affected_buckets)
            retained_count = (
                files.count * (files.buckets - len(affected_buckets)) // files.buckets
            )
            return self._add(name, replace(retained_files, count=retained_count), df)
        if is_patch and files.patches >= self.max_patches:
            if self._size(
                files.updates + files.removals
            ) > _MAX_PATCH_FRACTION * self._size(files.rows):
                return self._rewrite(name, files, change)
            files = self._merge_patches(name, files)
        if change.append is not None:
            files = self._add(name, files, change.append)
            if 0 < self.max_patches < len(files.rows):
                files = self._merge_small_appends(name, files)
        if change.upsert is not None:
            updates_df = change.upsert.withColumn(
                GENERATION, lit(base.version.next_generation)
            )
            files = replace(
                files, updates=[*files.updates, self._save(name, updates_df)]
            )
        if change.remove is not None:
            files = replace(
                files, removals=[*files.removals, self._save(name, change.remove)]
            )
        return files

    def _needs_new_buckets(self, files: TableFiles, change: Change) -> bool:
        """Check if the bucketing columns changed or the table needs over twice as many buckets."""
        too_few_buckets = (
            bool(files.by)
            and required_bucket_count(self.spark, files.count) > 2 * files.buckets
        )
        return too_few_buckets or change.by not in ([], files.by)

    def _rewrite(
        self, name: str, files: TableFiles | None, change: Change
    ) -> TableFiles:
        if change.replace is not None:
            df = change.replace
        elif files is not None:
            df = files.read(self.spark)
        else:
            df = (change.append if change.append is not None else change.upsert).limit(
                0
            )
        df = _apply_change(df, change)
        empty_table = replace(TableFiles.of(df.schema), key=change.key)
        if change.clustered:
            path, (bucket_cols, num_buckets) = self._new_path(name), change.clustered
            write_bucketed(df, path, bucket_cols, num_buckets)
            return replace(
                empty_table, rows=[path], clustered=bucket_cols, buckets=num_buckets
            )
        if bucket_cols := change.by or (files and files.by):
            empty_table = replace(
                empty_table,
                by=bucket_cols,
                buckets=required_bucket_count(self.spark, df.count()),
            )
        return self._add(name, empty_table, df)

    def _merge_patches(self, name: str, files: TableFiles) -> TableFiles:
        updates, removals = (
            [] if patch_df is None else [self._save(name, patch_df)]
            for patch_df in (
                files.updated_rows(self.spark),
                files.removed_keys(self.spark),
            )
        )
        return replace(files, updates=updates, removals=removals)

    def _merge_small_appends(self, name: str, files: TableFiles) -> TableFiles:
        """Compact recent appends, skipping leading directories larger than all later ones combined."""
        sizes = [self._size([path]) for path in files.rows]
        for start, size in enumerate(sizes):
            if size <= sum(sizes[start + 1 :]):
                paths = replace(files, rows=files.rows[start:]).paths
                recent_df = self.spark.read.schema(files.ddl).parquet(*paths)
                compacted = self._add(
                    name, replace(files, rows=files.rows[:start]), recent_df
                )
                return replace(compacted, count=files.count)
        return files

    def _size(self, paths: list[str]) -> int:
        return sum(SharedPath(self.spark, path).size() for path in paths)

    def _add(self, name: str, files: TableFiles, df: DataFrame) -> TableFiles:
        """Append a data directory to the table, collecting the max id as an observed metric."""
        path = self._new_path(name)
        id_col = col("id") if name in ALL_TABLES else lit(0)
        max_id = greatest(F.max(id_col), lit(files.last_id)).alias("last_id")
        if not files.by:
            observation = Observation()
            df.observe(observation, max_id).write.parquet(path)
            return replace(files, rows=[*files.rows, path], **observation.get)
        metrics = write_by_key(df, path, files.by, files.buckets, max_id)
        live_buckets = {folder: files.held[folder] for folder in files.rows} | {
            path: metrics["held"]
        }
        count = files.count + metrics["count"]
        return replace(
            files,
            rows=list(live_buckets),
            held=live_buckets,
            count=count,
            last_id=metrics["last_id"],
        )

    def _save(self, name: str, df: DataFrame) -> str:
        path = self._new_path(name)
        df.write.parquet(path)
        return path

    def _new_path(self, name: str) -> str:
        return f"{self.folder}/{name}/{uuid4().hex}"


def _apply_change(df: DataFrame, change: Change) -> DataFrame:
    if change.append is not None:
        df = df.unionByName(change.append)
    return apply_patch(df, change.key, change.upsert, change.remove)


def _affected_buckets(
    base: Database, table: str, files: TableFiles, change: Change
) -> set[int]:
    """Return the ids of the buckets containing rows that the change updates or deletes."""
    patch_dfs = (df for df in (change.upsert, change.remove) if df is not None)
    affected_df = union_all(df.select(*change.key) for df in patch_dfs)
    if files.by[0] not in change.key:
        affected_df = base.fetch(table, affected_df, **{key: key for key in change.key})
    bucket_key = col(files.by[0]).cast(
        StructType.fromDDL(files.ddl)[files.by[0]].dataType
    )
    return collect_bucket_ids(
        affected_df.select(bucket_key), files.by[0], files.buckets
    )


def _last_id(
    base: Database, name: str, change: Change, max_written_id: int | None
) -> int | None:
    """Return the id high-water mark, including rows that this change deletes or quarantines."""
    if name not in ALL_TABLES or change.last_id is not None:
        return change.last_id
    if change.replace is None and change.append is None and change.remove is None:
        return base.version.tables[name].last_id
    previous_max_id = base.last_id(name)
    return (
        previous_max_id
        if max_written_id is None
        else max(previous_max_id, max_written_id)
    )
