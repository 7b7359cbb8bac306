"""Spark session setup and the library's tuning settings."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
MAX_PATCHES = "spark.gymfold.maxPatches"
GROUP_LIMIT = "spark.gymfold.groupLimit"
DEFAULT_GROUP_LIMIT = 50_000
BUCKET_ROWS = "spark.gymfold.bucketRows"
DEFAULT_BUCKET_ROWS = 1_000_000
IN_FILTER_THRESHOLD = "spark.sql.parquet.pushdown.inFilterThreshold"

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_MAX_CONCURRENT_ACTIONS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(master: str | None = None, **settings: str) -> SparkSession:
    """Return a SparkSession configured for the library's jobs. Any other session works too."""
    builder = (
        SparkSession.builder.appName("gymfold")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=settings)
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Apply the defaults that the jobs rely on, without overriding existing session settings."""
    # Without this, AQE skips skew join optimisation when it would introduce an extra shuffle.
    defaults = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}
    # IN filters up to this length are pushed down to Parquet as individual equality predicates.
    defaults[IN_FILTER_THRESHOLD] = "64"
    if is_local(spark):
        defaults[_SHUFFLE_PARTITIONS] = str(spark.sparkContext.defaultParallelism)
    set_defaults(spark, defaults)


def set_defaults(spark: SparkSession, defaults: dict[str, str]) -> list[str]:
    """Apply defaults for unset config keys and return the keys that were applied."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def defaults_within(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Apply defaults for unset config keys for the duration of the ``with`` block."""
    applied_keys = set_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to every executor.

    It must be configured explicitly on a cluster. In local mode it defaults to the application's
    temporary directory, which Spark deletes on exit.
    """
    sc = spark.sparkContext
    if configured_dir := spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir():
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(SparkFiles.getRootDirectory())
    return sc.getCheckpointDir()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def group_limit(spark: SparkSession) -> int:
    """Return the row count above which a group is split across tasks. Does not affect results."""
    return int(spark.conf.get(GROUP_LIMIT, str(DEFAULT_GROUP_LIMIT)))


def bucket_rows(spark: SparkSession) -> int:
    """Return the target row count per bucket of a stored table. Does not affect results."""
    return int(spark.conf.get(BUCKET_ROWS, str(DEFAULT_BUCKET_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(action),
                item,
            )
            for item in items
        ]
        return [future.result() for future in futures]
