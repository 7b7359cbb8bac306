"""Shared types and helpers for request workflows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from gymfold.functions.outcomes import is_ok
from gymfold.operators.joins import lookup, semi_join, union_all, build_range_filters
from gymfold.operators.numbering import with_sequence_number
from gymfold.schema import Table
from gymfold.sources.database import Database, key_values
from gymfold.sources.store import Change, Plan

LOG_KEY = ["seq"]

_LOG_PREFIX = "resultados_"


class Decision(NamedTuple):
    """One outcome row per request, and the table changes from the accepted requests."""

    outcomes: DataFrame
    changes: Plan


@dataclass(frozen=True)
class Workflow:
    """A SQL predicate, ``handles``, that selects requests, and the function that evaluates them."""

    name: str
    handles: str
    decide: Callable[[Database, DataFrame], Decision]

    @property
    def log(self) -> str:
        """The name of this workflow's outcome log table."""
        return _LOG_PREFIX + self.name


def outcome_logs(db: Database) -> list[str]:
    return [name for name in db.version.tables if name.startswith(_LOG_PREFIX)]


def filter_unprocessed(db: Database, requests: DataFrame) -> DataFrame:
    """Return the requests that have no outcome in any workflow's log."""
    logs = (
        read_matching_rows(db, log, requests, seq="seq").select("seq")
        for log in outcome_logs(db)
    )
    return lookup(requests, union_all(logs), "seq", how="left_anti")


def prefilter_by_keys(
    db: Database, table: str, requests: DataFrame, **keys: Column | str
) -> DataFrame:
    """Return a superset of the rows matching the request keys. Cost scales with the requests.

    A table that isn't laid out by these keys is filtered by key range. The first run skips
    computing the ranges, since it has no request history and usually touches the whole table.
    """
    df = db.near(table, requests, **keys)
    if outcome_logs(db) and not db.laid_out(table, *keys):
        for in_range in build_range_filters(requests, **keys):
            df = df.where(in_range)
    return df


def read_matching_rows(
    db: Database, table: str, requests: DataFrame, **keys: Column | str
) -> DataFrame:
    """Return only the rows from ``prefilter_by_keys`` that match the request keys exactly."""
    return semi_join(
        prefilter_by_keys(db, table, requests, **keys),
        key_values(requests, keys),
        *keys,
    )


def with_new_ids(
    db: Database, table: Table, df: DataFrame, order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Assign the table's next sequential ids to accepted rows in the ``id`` column."""
    return with_sequence_number(
        df, "id", order=order, where=is_ok(), after=db.last_id(table.name)
    )


def append_accepted(table: Table, numbered: DataFrame) -> Plan:
    return {table.name: Change(append=numbered.where(is_ok()).select(*table.columns))}
