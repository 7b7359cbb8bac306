"""Bucketed table layout for efficient key lookups.

Lookups skip data using three built-in Spark and Parquet features:

- Partition pruning: the table is partitioned into buckets, each a range of the key's hash. Buckets
  have a fixed size, so the cost per key is independent of the table size.
- Page skipping: each bucket is sorted by that hash and uses small pages. A batch's key hashes are
  pushed down to the page index, so each key resolves to one page of one bucket.
- Bloom filters on string keys: new e-mail addresses sort between stored ones, so min/max
  statistics can't exclude them, but a Bloom filter can still rule out the row group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    xxhash64,
)

from gymfold.schema import TEXT
from gymfold.session import IN_FILTER_THRESHOLD, bucket_rows

BUCKET = "bucket"
KEY_HASH = "_key_hash"
# Limit on keys collected to the driver. Larger key sets rely on bucket pruning and a join.
MAX_PUSHED_KEYS = 4096

_PAGE_ROWS = 128
_BLOOM_ROW_GROUP_ROWS = 8192
_BLOOM_FILTER_FPP = 1e-6


class BucketSelection(NamedTuple):
    """Candidate buckets for a set of keys, and predicates that every matching row satisfies."""

    buckets: set[int]
    on_hash: Column
    on_key: Column


def required_bucket_count(spark: SparkSession, row_count: int) -> int:
    return max(1, math.ceil(row_count / bucket_rows(spark)))


def hash_key(key: str) -> Column:
    return shiftrightunsigned(xxhash64(key), 1).alias(KEY_HASH)


def bucket_id(key: str, buckets: int) -> Column:
    return (
        shiftright(shiftright(hash_key(key), 31) * buckets, 32)
        .cast("int")
        .alias(BUCKET)
    )


def collect_bucket_ids(df: DataFrame, key: str, buckets: int) -> set[int]:
    return {row[0] for row in df.select(bucket_id(key, buckets)).distinct().collect()}


def write_by_key(
    df: DataFrame, path: str, key_cols: Sequence[str], buckets: int, *metrics: Column
) -> dict:
    """Write ``df`` bucketed by the first key column, sorted by its hash and the remaining keys.

    Returns the observed ``metrics``, the row ``count`` and the bucket ids written (``held``).
    Range partitioning balances rows across tasks, so a hot key is written by many tasks.
    """
    options = {"parquet.page.row.count.limit": _PAGE_ROWS}
    options |= {
        f"parquet.enable.dictionary#{column}": False for column in (KEY_HASH, *key_cols)
    }
    if df.schema[key_cols[0]].dataType == TEXT:
        options |= {
            "parquet.block.row.count.limit": _BLOOM_ROW_GROUP_ROWS,
            f"parquet.bloom.filter.enabled#{key_cols[0]}": True,
            f"parquet.bloom.filter.expected.ndv#{key_cols[0]}": _BLOOM_ROW_GROUP_ROWS,
            f"parquet.bloom.filter.fpp#{key_cols[0]}": _BLOOM_FILTER_FPP,
        }
    observation = Observation()
    bucket_ids = sort_array(collect_set(BUCKET)).alias("held")
    # Hashes don't compress, so recompute the hash after the shuffle instead of shuffling it.
    (
        df.repartitionByRange(hash_key(key_cols[0]), *key_cols[1:], F.hash(*df.columns))
        .select("*", hash_key(key_cols[0]), bucket_id(key_cols[0], buckets))
        .observe(observation, count("*").alias("count"), bucket_ids, *metrics)
        .sortWithinPartitions(BUCKET, KEY_HASH, *key_cols[1:])
        .write.options(**options)
        .parquet(path, partitionBy=BUCKET)
    )
    return observation.get


def select_by_key(keys: DataFrame, buckets: int) -> BucketSelection:
    """Return the buckets and predicates for ``keys``, whose first column is the bucketing key."""
    keys, key = keys.dropna().distinct(), keys.columns[0]
    key_rows = keys.select(bucket_id(key, buckets), hash_key(key), "*").take(
        MAX_PUSHED_KEYS + 1
    )
    if not key_rows:
        return BucketSelection(set(), lit(False), lit(False))
    if len(key_rows) > MAX_PUSHED_KEYS:
        return BucketSelection(
            collect_bucket_ids(keys, key, buckets), lit(True), lit(True)
        )
    bucket_ids, *value_sets = map(set, zip(*key_rows))
    names = [KEY_HASH, *keys.columns]
    max_values = max(1, int(keys.sparkSession.conf.get(IN_FILTER_THRESHOLD)))
    hash_filter, *key_filters = (
        _build_in_predicate(name, sorted(values), max_values)
        for name, values in zip(names, value_sets)
    )
    return BucketSelection(
        bucket_ids, expr(hash_filter), expr(" AND ".join(key_filters))
    )


def _build_in_predicate(column: str, values: list[int | str], max_values: int) -> str:
    """Build a balanced OR tree of short IN lists, as Parquet prunes long ones only by min/max."""
    if len(values) <= max_values:
        return f"`{column}` IN ({', '.join(map(_to_sql_literal, values))})"
    halves = values[: len(values) // 2], values[len(values) // 2 :]
    return f"({' OR '.join(_build_in_predicate(column, half, max_values) for half in halves)})"


def _to_sql_literal(value: int | str) -> str:
    return (
        f"STRING(X'{value.encode().hex()}')"
        if isinstance(value, str)
        else f"{value:d}L"
    )
