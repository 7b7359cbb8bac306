"""Dates, zone-free timestamps and times of day, which are stored as seconds since midnight."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    floor,
    lit,
    lpad,
    month,
    sequence,
    to_date,
    trunc,
    when,
    year,
)


def report_day(as_of: date | None) -> date:
    """The given day, or else today. Jobs call this once, so that a run sees a single day."""
    return as_of or date.today()


def format_time_of_day(seconds: str) -> Column:
    """A time-of-day column as ``HH:MM:SS``, under the same name."""
    value = col(seconds)
    parts = (floor(value / 3600), floor(value / 60) % 60, value % 60)
    hours, minutes, rest = (lpad(part.cast("string"), 2, "0") for part in parts)
    return concat(hours, lit(":"), minutes, lit(":"), rest).alias(seconds)


def session_start() -> Column:
    """The moment at which a row of ``horarios`` begins."""
    return col("fecha").cast("timestamp_ntz") + col("hora_inicio").cast(
        "interval second"
    )


def seconds_between(earlier: Column, later: Column) -> Column:
    """The exact seconds between two zone-free timestamps, whatever the session's time zone."""
    return (later - earlier).cast("decimal(18,6)")


def month_start(moment: Column | str) -> Column:
    """The first day of the month of a date or timestamp."""
    return trunc(to_date(moment), "month")


def month_index(day: Column | str) -> Column:
    """A number that rises by one from each calendar month to the next."""
    return year(day) * 12 + month(day)


def explode_months(first: Column, last: Column) -> Column:
    """One row per calendar month from that of ``first`` to that of ``last``; none if reversed."""
    start = month_start(first)
    stop = month_start(last)
    return explode(when(start <= stop, sequence(start, stop, expr("INTERVAL 1 MONTH"))))
