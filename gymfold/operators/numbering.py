"""Assign global sequence numbers without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    col,
    desc,
    expr,
    from_json,
    get,
    histogram_numeric,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

from gymfold.operators.joins import salted_lookup
from gymfold.operators.running import sum_of, with_running_totals
from gymfold.session import shuffle_partitions
from gymfold.sources.scratch import (
    is_small,
    get_size_bound,
    stage_with_metrics,
    sized,
    with_size_bound,
)

# ``monotonically_increasing_id`` stores the row index in these low bits, the partition id above.
_INDEX_BITS = 33
_MAX_SERIAL = 2**63 - 1


def with_sequence_number(
    rows: DataFrame, name: str, *, order: Sequence[str], where: Column, after: int
) -> DataFrame:
    """Number the rows matching ``where`` as ``after + 1, after + 2, ...``, sorted by ``order``.

    Other rows get null. The rows are range-partitioned, sorted and staged, which keeps their
    positions stable across task retries. Each number is the partition's offset plus the row's index
    within that partition, so the result is a plain scan that is cheap to reuse.
    """
    sort_keys = [desc("_numbered"), *order]
    partition_id = shiftright("_place", _INDEX_BITS).cast("int")
    row_index = col("_place").bitwiseAND((1 << _INDEX_BITS) - 1)
    # With one bin per partition, the histogram gives exact counts.
    num_bins = lit(max(2, _max_range_partitions(rows)))
    staged, metrics = stage_with_metrics(
        rows.withColumn("_numbered", where.eqNullSafe(True))
        .repartitionByRange(*([1] if is_small(rows) else []), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_place", monotonically_increasing_id()),
        histogram_numeric(when(col("_numbered"), partition_id), num_bins).alias(
            "ranges"
        ),
    )
    sizes = {int(partition): int(size) for partition, size in metrics["ranges"] or []}
    if after + sum(sizes.values()) > _MAX_SERIAL:
        raise OverflowError(f"The numbers after {after} don't fit into 64 bits.")
    offsets = accumulate(
        (sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=after + 1
    )
    offset = get(from_json(lit(str(list(offsets))), "array<bigint>"), partition_id)
    sequence_number = when(col("_numbered"), offset + row_index)
    numbered = staged.withColumn(name, sequence_number).drop("_numbered", "_place")
    return with_size_bound(numbered, get_size_bound(staged))


@dataclass(frozen=True)
class Ranking:
    """The 1-based dense ranks of ``count`` distinct integers in ascending order.

    Each row of ``pages`` is a bitmap covering 64 consecutive integers. Sequential ids therefore
    need so few rows that their ranks can usually be looked up without a shuffle.
    """

    pages: DataFrame
    count: int

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> Ranking:
        bitmaps = rows.groupBy(_page(column)).agg(
            bit_or(_shift_to_page_offset(1, column)).alias("_mask")
        )
        bit_count = F.bit_count("_mask")
        bitmaps, metrics = stage_with_metrics(
            bitmaps.withColumn("all", lit(0)), F.sum(bit_count).alias("count")
        )
        pages = with_running_totals(
            bitmaps, ["all"], ["_page"], _before=sum_of(bit_count)
        )
        return cls(sized(pages.drop("all")), metrics["count"] or 0)

    def with_place(
        self, rows: DataFrame, column: str, name: str, stored: DataFrame
    ) -> DataFrame:
        """Set ``name`` to the rank of ``column``, which must be null or one of the ranked values.

        Hot keys are detected in ``stored``, a cheap DataFrame with that column, and salted by id.
        """
        page_keys = with_size_bound(
            stored.select(_page(column)), get_size_bound(stored)
        )
        paged = rows.select("*", _page(column))
        joined = salted_lookup(
            paged, self.pages, "_page", spread_by=["id"], shaped_like=page_keys
        )
        lower_bits = col("_mask").bitwiseAND(
            bitwise_not(_shift_to_page_offset(-1, column))
        )
        rank = col("_before") + F.bit_count(lower_bits) + 1
        return joined.withColumn(name, rank).drop(*self.pages.columns)


def _page(column: str) -> Column:
    return shiftright(column, 6).alias("_page")


def _shift_to_page_offset(bits: int, column: str) -> Column:
    return expr(f"shiftleft({bits}L, INT(`{column}` & 63))")


def _max_range_partitions(rows: DataFrame) -> int:
    spark = rows.sparkSession
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    )
    return max(shuffle_partitions(spark), int(initial_partitions or 0))
