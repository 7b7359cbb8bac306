"""Jobs that append rows received as JSON. Rejected requests are quarantined with their payload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gymfold.jobs.runner import RequestSource, apply_requests
from gymfold.plans.insertion import insertions_into
from gymfold.schema import PAYMENTS, SESSIONS, SUBSCRIPTIONS, Table
from gymfold.sources.database import Source
from gymfold.sources.store import Output, Store


def append_payments(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    requests: RequestSource = None,
) -> DataFrame:
    """Parse, validate and assign ids to payments. Missing timestamps default to the request time."""
    return _apply_append_requests(Store(spark, source, output), PAYMENTS, requests)


def append_sessions(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    requests: RequestSource = None,
) -> DataFrame:
    """Parse, validate and assign ids to the sessions of a new timetable. Overlaps are allowed."""
    return _apply_append_requests(Store(spark, source, output), SESSIONS, requests)


def append_subscriptions(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    requests: RequestSource = None,
) -> DataFrame:
    """Parse, validate and assign ids to renewals. Dates need not match the plan's duration."""
    return _apply_append_requests(Store(spark, source, output), SUBSCRIPTIONS, requests)


def _apply_append_requests(
    store: Store, table: Table, requests: RequestSource
) -> DataFrame:
    workflow = insertions_into(table)
    return apply_requests(store, workflow, requests)[workflow.log]
