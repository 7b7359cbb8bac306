"""Detect groups that are too large for one task and choose range boundaries to split them.

Both steps use sampling, which only affects how work is distributed: every row is processed, and any
choice of groups and boundaries gives the same result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from gymfold.session import group_limit, shuffle_partitions
from gymfold.sources.scratch import get_size_bound

_SAMPLES_PER_SLICE = 32
_SLICES_PER_PARTITION = 4
_MAX_SLICES = 8192
_SEED = 1


@dataclass(frozen=True)
class HotGroups:
    """The groups in ``source`` with more than ``limit`` rows, identified by key hash."""

    source: DataFrame
    by: tuple[str, ...]
    hashes: list[int]
    estimated_rows: int
    limit: int
    _cuts: dict[tuple[str, ...], list[str]] = field(default_factory=dict, repr=False)
    _subgroups: dict[tuple[str, ...], HotGroups] = field(
        default_factory=dict, repr=False
    )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def key_hash(self) -> Column:
        return xxhash64(*self.by)

    @property
    def slices(self) -> int:
        """The approximate number of slices that ``with_slice`` produces."""
        return min(
            math.ceil(self.estimated_rows / self.limit), _slice_budget(self.source)
        )

    def refined(self, by: Sequence[str]) -> HotGroups:
        """Return the hot groups for the same or a finer key. Only hot groups have hot subgroups."""
        by = tuple(by)
        if not self or by == self.by:
            return self
        if by not in self._subgroups:
            self._subgroups[by] = find_hot_groups(self.source, by)
        return self._subgroups[by]

    def contain_row(self) -> Column:
        return self.key_hash.isin(self.hashes)

    def with_slice(self, rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
        """Split hot groups into evenly sized slices, numbered by ``order``. Other rows get null."""
        sort_key = struct(self.key_hash.alias("_group"), *order)
        key_type = rows.select(sort_key).schema[0].dataType.toNullable()
        if tuple(order) not in self._cuts:
            self._cuts[tuple(order)] = self._choose_cuts(sort_key)
        json_bounds = self._cuts[tuple(order)]
        bounds = sort_array(
            from_json(lit(f"[{','.join(json_bounds)}]"), ArrayType(key_type))
        )
        rows = rows.withColumn("_place", sort_key.cast(key_type))
        rows = rows.withColumn(name, when(self.contain_row(), 0))
        # Binary search over the boundaries, unrolled to stay within whole-stage codegen.
        for step in (
            1 << bit for bit in reversed(range(len(json_bounds).bit_length()))
        ):
            reaches_bound = get(bounds, col(name) + step - 1) <= col("_place")
            rows = rows.withColumn(
                name, col(name) + when(reaches_bound, step).otherwise(0)
            )
        return rows.drop("_place")

    def _choose_cuts(self, sort_key: Column) -> list[str]:
        """Return evenly spaced boundaries as JSON, from a sample bounded by the slice budget."""
        sample_size = self.slices * _SAMPLES_PER_SLICE
        sample = (
            self.source.where(self.contain_row())
            .sample(min(1.0, sample_size / self.estimated_rows), _SEED)
            .select(sort_key.alias("place"))
            .orderBy("place")
            .limit(2 * sample_size)
            .select(to_json("place"))
            .collect()
        )
        return [row[0] for row in sample[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]]


def find_hot_groups(
    rows: DataFrame, by: Sequence[str], limit: int | None = None
) -> HotGroups:
    """Find groups with more than ``limit`` rows, which defaults to the group limit.

    Only the largest are kept, a few per shuffle partition, so the result size is bounded. Any
    group dropped by this cap has no more rows than an average task.
    """
    limit = limit or group_limit(rows.sparkSession)
    if (size_bound := get_size_bound(rows)) is not None and size_bound <= limit:
        return HotGroups(rows, tuple(by), [], 0, limit)
    fraction = min(1.0, _SAMPLES_PER_SLICE / limit)
    top_groups = (
        rows.select(*by)
        .sample(fraction, _SEED)
        .groupBy(xxhash64(*by).alias("hash"))
        .count()
        .where(col("count") > limit * fraction)
        .orderBy(desc("count"))
        .limit(_slice_budget(rows))
        .collect()
    )
    estimated_rows = math.ceil(sum(group["count"] for group in top_groups) / fraction)
    return HotGroups(
        rows, tuple(by), [group["hash"] for group in top_groups], estimated_rows, limit
    )


def _slice_budget(rows: DataFrame) -> int:
    return min(
        _MAX_SLICES, _SLICES_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    )
