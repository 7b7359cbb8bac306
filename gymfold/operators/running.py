"""Skew-resistant running totals within groups of any size.

A window function processes each group in one task, which Spark never splits. This module splits hot
groups into slices by sort key range. The window is evaluated per slice, then merged with the totals
of the preceding slices. Groups of ordinary size cost one shuffle, as with a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, greatest, lit, struct

from gymfold.operators.skew import HotGroups, find_hot_groups
from gymfold.sources.scratch import stage

_SLICE = "_slice"


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate whose partial results over two row ranges can be merged."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def sum_of(value: Column | str) -> MergeableAggregate:
    """Build a sum aggregate that returns 0 when there are no values."""
    return MergeableAggregate(
        value, F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0))
    )


def count_of(condition: Column | bool = True) -> MergeableAggregate:
    """Build an aggregate that counts rows matching ``condition`` (all rows by default)."""
    return sum_of(lit(condition).cast("long"))


def max_of(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(value, F.max, greatest)


def with_running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    *,
    shaped_like: DataFrame | HotGroups | None = None,
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows in each row's group.

    ``order`` must be unique within a group. Nulls in ``by`` are treated as regular key values.

    ``rows`` is read several times. If computing it requires a shuffle, set ``shaped_like`` to a
    cheap DataFrame with the same ``by`` and ``order`` values, such as its source table. Hot groups
    are then detected there, and ``rows`` is computed only once. If hot groups have already been
    detected for these columns or a subset of them, pass those instead.
    """
    if isinstance(shaped_like, HotGroups):
        hot_groups = shaped_like.refined(by)
    else:
        hot_groups = find_hot_groups(rows if shaped_like is None else shaped_like, by)
    if not hot_groups:
        return rows.withColumns(
            _totals_over(_preceding_window(by, order), aggregates, lambda _: lit(None))
        )

    sliced = hot_groups.with_slice(rows, order, _SLICE)
    if shaped_like is not None:
        sliced = stage(sliced)
    keys = [*by, _SLICE]
    preceding_slices = _preceding_window(by, [_SLICE])
    # Safe to broadcast: one row per hot group and one per slice boundary, and both are bounded.
    carry_totals = (
        sliced.where(hot_groups.contain_row())
        .groupBy(*keys)
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        .select(
            *(col(key).alias(_carry_column_name(key)) for key in keys),
            *(
                agg.aggregate(name)
                .over(preceding_slices)
                .alias(_carry_column_name(name))
                for name, agg in aggregates.items()
            ),
        )
    )
    join_condition = [col(key).eqNullSafe(col(_carry_column_name(key))) for key in keys]
    # Without a repartition, input already partitioned by group keeps a group's slices in one task.
    joined = sliced.repartition(*keys).join(
        broadcast(carry_totals), join_condition, "left"
    )
    totals = _totals_over(
        _preceding_window(keys, order),
        aggregates,
        lambda name: col(_carry_column_name(name)),
    )
    return joined.withColumns(totals).drop(_SLICE, *carry_totals.columns)


def with_row_number(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    name: str,
    *,
    shaped_like: DataFrame | HotGroups | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group."""
    counted = with_running_totals(
        rows, by, order, shaped_like=shaped_like, **{name: count_of()}
    )
    return counted.withColumn(name, col(name) + 1)


def with_previous(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    *columns: str,
    shaped_like: DataFrame | HotGroups | None = None,
) -> DataFrame:
    """Add ``previous``, a struct of ``order`` and ``columns`` from the preceding row, if any."""
    previous = max_of(struct(*order, *columns))
    return with_running_totals(
        rows, by, order, shaped_like=shaped_like, previous=previous
    )


def _preceding_window(by: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _totals_over(
    window: WindowSpec,
    aggregates: dict[str, MergeableAggregate],
    get_initial: Callable[[str], Column],
) -> dict[str, Column]:
    return {
        name: agg.merge(get_initial(name), agg.aggregate(agg.value).over(window))
        for name, agg in aggregates.items()
    }


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"
