"""Skew-aware joins between a large DataFrame and a lookup table with few rows per key."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
)

from gymfold.operators.skew import find_hot_groups
from gymfold.session import group_limit, shuffle_partitions

_SALT = "_salt"
_SALTS_PER_PARTITION = 4


def lookup(rows: DataFrame, table: DataFrame, *on: str, how: str = "left") -> DataFrame:
    """Join ``table`` to ``rows`` so that adaptive query execution (AQE) can split hot keys.

    AQE splits a hot key in ``rows`` only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. Aggregating by the join key immediately before or
    after the join would send all rows for that key to one task. Wrapping the key in a no-op
    expression hides the shared partitioning from the planner. Spark still decides whether to
    broadcast ``table`` based on its size.
    """
    wrapped_keys = {key: greatest(key, key) for key in on}
    return rows.join(table.withColumns(wrapped_keys), list(on), how).withColumns(
        wrapped_keys
    )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    *on: str,
    spread_by: Sequence[str],
    how: str = "left",
    shaped_like: DataFrame | None = None,
) -> DataFrame:
    """Run ``lookup`` after salting the hot keys of ``rows`` with ``salt_hot_keys``."""
    rows, table, join_keys = salt_hot_keys(rows, table, on, spread_by, shaped_like)
    return lookup(rows, table, *join_keys, how=how).drop(_SALT)


def salt_hot_keys(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    shaped_like: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both join inputs and the join keys, salted to distribute the hot keys of ``rows``.

    Spark measures skew in compressed bytes, so it misses keys whose rows compress well. This
    function detects hot keys by row count instead. Their rows are salted using the ``spread_by``
    columns, which should vary within a key, and matching rows in ``table`` are replicated once per
    salt. Salting is cheap, so the hot key threshold is a tenth of the group limit.

    ``shaped_like`` is an optional, cheaper DataFrame with the same keys, used to detect hot keys.
    """
    spark = rows.sparkSession
    threshold = math.ceil(group_limit(spark) / 10)
    hot_groups = find_hot_groups(
        rows if shaped_like is None else shaped_like, on, threshold
    )
    if not hot_groups:
        return rows, table, list(on)
    num_salts = when(
        hot_groups.contain_row(), _SALTS_PER_PARTITION * shuffle_partitions(spark)
    ).otherwise(1)
    salted = rows.withColumn(_SALT, pmod(F.hash(*spread_by), num_salts))
    replicated = table.withColumn(_SALT, explode(sequence(lit(0), num_salts - 1)))
    return salted, replicated, [*on, _SALT]


def semi_join(table: DataFrame, rows: DataFrame, *on: str) -> DataFrame:
    """Return the rows of ``table`` whose key occurs in ``rows``.

    When ``rows`` is a small batch, this avoids shuffling the large table in subsequent joins.
    """
    return lookup(table, rows.select(*on).distinct(), *on, how="left_semi")


def build_range_filters(rows: DataFrame, **columns: Column | str) -> list[Column]:
    """For each ``name=column``, build a filter limiting ``name`` to the column's range in ``rows``.

    Unlike a join, these predicates can be pushed down to skip out-of-range files and row groups.
    """
    ranges = rows.agg(*(array(F.min(c), F.max(c)) for c in columns.values())).head()
    return [col(name).between(*bounds) for name, bounds in zip(columns, ranges)]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
