"""Job that processes all request types together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gymfold.jobs.runner import RequestSource, apply_requests
from gymfold.plans.maintenance import THRESHOLD
from gymfold.plans.request_log import all_requests
from gymfold.sources.database import Source
from gymfold.sources.store import Output, Store


def process_request_log(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    requests: RequestSource = None,
    threshold: int = THRESHOLD,
) -> DataFrame:
    """Apply the full request log in arrival order, and publish tables, outcomes and alerts.

    Returns one row per request: ``seq``, ``tipo``, the target table (``tabla``), the ``outcome``,
    the ``id`` of the inserted or deleted row, and an optional ``message`` for the caller.

    Each request sees the effects of all earlier ones, so the result does not depend on how the log
    is split into runs. A request can reference a new member, session or booking by id, or by the
    ``seq`` of the request that created it. Consecutive bookings with the same ``lote`` form an atomic
    statement and must be processed in the same run. Any other request ends the statement, and later
    rows with that ``lote`` form a new one.
    """
    workflow = all_requests(threshold)
    return apply_requests(Store(spark, source, output), workflow, requests)[
        workflow.log
    ]
