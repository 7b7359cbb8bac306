"""Jobs that create and cancel bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gymfold.jobs.runner import RequestSource, apply_requests
from gymfold.plans.admission import ADMISSIONS
from gymfold.plans.cancellation import CANCELLATIONS
from gymfold.plans.desk import FRONT_DESK_WORKFLOW
from gymfold.plans.statements import STATEMENTS_WORKFLOW
from gymfold.schema import BOOKINGS
from gymfold.sources.database import Source
from gymfold.sources.store import Output, Store


def admit_bookings(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    requests: RequestSource = None,
) -> DataFrame:
    """Admit booking requests individually in arrival order, up to each session's capacity."""
    return apply_requests(Store(spark, source, output), ADMISSIONS, requests)[
        ADMISSIONS.log
    ]


def admit_booking_statements(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    requests: RequestSource = None,
) -> DataFrame:
    """Admit requests that share a ``lote`` as one atomic statement; return one row per statement.

    All rows of a statement must be processed in the same run.
    """
    log = apply_requests(Store(spark, source, output), STATEMENTS_WORKFLOW, requests)[
        STATEMENTS_WORKFLOW.log
    ]
    return log.where("seq = seq_lote").select(
        "seq", "lote", "filas", "outcome", "seq_fallo"
    )


def cancel_bookings(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    requests: RequestSource = None,
) -> DataFrame:
    """Cancel bookings after validating owner, notice period and membership; return the outcomes."""
    return apply_requests(Store(spark, source, output), CANCELLATIONS, requests)[
        CANCELLATIONS.log
    ]


def bookings_after_cancellation(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    requests: RequestSource = None,
) -> DataFrame:
    """Cancel bookings as ``cancel_bookings`` does, and return the remaining bookings."""
    return apply_requests(Store(spark, source, output), CANCELLATIONS, requests)[
        BOOKINGS.name
    ]


def replay_booking_desk(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    requests: RequestSource = None,
) -> DataFrame:
    """Apply bookings and cancellations together, so that a freed seat goes to the next request."""
    return apply_requests(Store(spark, source, output), FRONT_DESK_WORKFLOW, requests)[
        FRONT_DESK_WORKFLOW.log
    ].drop("id")
