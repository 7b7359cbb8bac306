"""Intermediate tables, staged in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import lru_cache, wraps
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from gymfold.session import defaults_within, group_limit, get_checkpoint_dir
from gymfold.sources.files import ScratchFolder

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scope: ContextVar[ScratchFolder | None] = ContextVar("staging_scope", default=None)
_size_bounds: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def stage(
    rows: DataFrame, spark: SparkSession | None = None, **options: str
) -> DataFrame:
    """Write ``rows`` to a staging path and read them back, in ``spark`` or their own session.

    This truncates the lineage, avoids recomputing a shared result, and lets downstream steps prune
    its columns and plan joins from its actual size. ``options`` are passed to the writer.
    """
    spark = spark or rows.sparkSession
    path = staging_path(spark)
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_with_metrics(
    rows: DataFrame, *metrics: Column, spark: SparkSession | None = None, **options: str
) -> tuple[DataFrame, dict]:
    """Stage ``rows`` and observe ``metrics`` during the write, without an extra job.

    A result that ``is_small`` is coalesced to one partition. Adaptive query execution would reduce
    its shuffles to one task anyway; this way Spark plans no shuffle at all.
    """
    observation = Observation()
    observed = rows.observe(observation, count("*").alias("size"), *metrics)
    staged = stage(observed, spark, **options)
    row_count = observation.get["size"]
    if is_small(with_size_bound(staged, row_count)):
        staged = with_size_bound(staged.coalesce(1), row_count)
    return staged, observation.get


def sized(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Stage ``rows`` and record the exact row count for ``get_size_bound``."""
    return stage_with_metrics(rows, spark=spark)[0]


def with_size_bound(rows: DataFrame, max_rows: int | None) -> DataFrame:
    """Record an upper bound on the row count, if given, for ``get_size_bound``."""
    if max_rows is not None:
        _size_bounds[rows] = max_rows
    return rows


def get_size_bound(rows: DataFrame) -> int | None:
    """Return the row count bound recorded for this DataFrame instance, if any. Runs no job."""
    return _size_bounds.get(rows)


def is_small(rows: DataFrame) -> bool:
    """Return whether the row count is known to be under a tenth of the group limit."""
    max_rows = get_size_bound(rows)
    return max_rows is not None and 10 * max_rows < group_limit(rows.sparkSession)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables staged inside the block when it exits, rather than at application exit."""
    folder = ScratchFolder(spark, get_checkpoint_dir(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def self_contained(transform: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transform to run eagerly and leave only its staged result on disk."""

    @wraps(transform)
    def wrapper(rows: DataFrame, *args: object, **options: object) -> DataFrame:
        caller_context = copy_context()
        spark = rows.sparkSession
        with staging_scope(spark), defaults_within(spark, _SHUFFLE_CLEANUP_CONF):
            return caller_context.run(stage, transform(rows, *args, **options))

    return wrapper


def staging_path(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint directory, cleaned up when the current scope exits."""
    return f"{_scope.get() or _application_folder(spark, get_checkpoint_dir(spark))}/{uuid4().hex}"


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint directory, cleaned up at application exit."""
    return f"{_application_folder(spark, get_checkpoint_dir(spark))}/{uuid4().hex}"


@lru_cache(maxsize=8)
def _application_folder(spark: SparkSession, parent: str) -> ScratchFolder:
    folder = ScratchFolder(spark, parent)
    folder.remove_at_exit()
    return folder
