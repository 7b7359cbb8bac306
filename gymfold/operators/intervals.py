"""Find overlapping half-open intervals with a sweep line instead of pairwise comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from gymfold.operators.running import count_of, with_running_totals
from gymfold.sources.scratch import stage


def overlap_counts(
    intervals: DataFrame, by: Sequence[str], key: str, start: str, end: str
) -> DataFrame:
    """Count each interval's overlaps within its group. Return ``by``, ``key`` and ``overlaps``."""
    overlaps = col("opened_by_end") - col("closed_by_start") - 1
    return _sweep_line(intervals, by, key, start, end).select(
        *by, key, overlaps.alias("overlaps")
    )


def overlapping_pairs(
    intervals: DataFrame, by: Sequence[str], key: str, start: str, end: str
) -> DataFrame:
    """Return one row per overlap: ``by``, the keys ``earlier`` and ``later``, and its ``length``.

    With intervals ranked by start, an interval's later overlaps are exactly the following ranks
    that start before it ends. Joining on rank makes the cost scale with the number of overlaps
    rather than the group size.
    """
    ranked = stage(
        _sweep_line(intervals, by, key, start, end).where(
            "opened_by_end - closed_by_start > 1"
        )
    )
    overlapping_ranks = sequence(col("rank") + 1, col("opened_by_end"))
    earlier = ranked.where("opened_by_end > rank").select(
        *by,
        col(key).alias("earlier"),
        col(end).alias("earlier_end"),
        explode(overlapping_ranks).alias("rank"),
    )
    overlap_length = least("earlier_end", end) - col(start)
    return earlier.join(ranked, [*by, "rank"]).select(
        *by, "earlier", col(key).alias("later"), overlap_length.alias("length")
    )


def _sweep_line(
    intervals: DataFrame, by: Sequence[str], key: str, start: str, end: str
) -> DataFrame:
    """Count the start and end events preceding each endpoint of every interval.

    Intervals must end after they start, and ``key`` must be unique within a group. End events sort
    before simultaneous start events, so adjacent intervals do not overlap.
    """
    start_event = struct(col(start).alias("instant"), lit(True).alias("opens"))
    end_event = struct(col(end).alias("instant"), lit(False).alias("opens"))
    is_start = col("opens")
    events = with_running_totals(
        intervals.select(*by, key, inline(array(start_event, end_event))),
        by,
        ["instant", "opens", key],
        opened=count_of(is_start),
        closed=count_of(~is_start),
    )
    return events.groupBy(*by, key).agg(
        F.min("instant").alias(start),
        F.max("instant").alias(end),
        (F.min("opened") + 1).alias("rank"),
        F.max("opened").alias("opened_by_end"),
        F.min("closed").alias("closed_by_start"),
    )
