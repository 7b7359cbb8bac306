"""Process write requests as a stream, using the same plans as the batch jobs.

The business rules span several keys (member, session, class and branch), so state lives in the
published tables rather than a keyed state store. Requests that already have an outcome are skipped,
which handles both late duplicates and replayed batches. If requests first arrive in ``seq`` order,
results are independent of micro-batch boundaries; late requests are processed in arrival order.

Before its first micro-batch, a stream buckets its input tables by key. Each batch then reads
little more than the rows it references, regardless of how much history the tables hold.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, when

from gymfold.jobs.layouts import ensure_key_layouts
from gymfold.jobs.runner import apply_requests
from gymfold.plans.admission import ADMISSIONS
from gymfold.plans.cancellation import CANCELLATIONS
from gymfold.plans.layouts import LAYOUT_KEYS
from gymfold.plans.maintenance import ALERTS, THRESHOLD, admissions_with_maintenance
from gymfold.plans.registration import REGISTRATIONS
from gymfold.plans.request_log import all_requests
from gymfold.plans.workflow import Workflow, filter_unprocessed, outcome_logs
from gymfold.schema import REQUEST_LOG
from gymfold.sources.database import Database, Source
from gymfold.sources.store import Change, Output, Store
from gymfold.streaming.feed import STREAM_MAX_PATCHES, Feed

PENDING_REQUESTS = "solicitudes_en_espera"

_ADMISSION_TABLES = ("usuarios", "horarios", "reserva_clases")
_CANCELLATION_INPUT_TABLES = ("usuarios_membresias", "horarios", "reserva_clases")


def stream_admit_bookings(
    spark: SparkSession, source: Source, output: Output = None, *, feed: Feed = Feed()
) -> DataFrame:
    """Admit booking requests as they arrive, up to each session's capacity."""
    db = _run_request_stream(spark, source, output, ADMISSIONS, feed, _ADMISSION_TABLES)
    return db[ADMISSIONS.log].select("seq", "id_usuario", "id_horario", "outcome")


def stream_cancel_bookings(
    spark: SparkSession, source: Source, output: Output = None, *, feed: Feed = Feed()
) -> DataFrame:
    """Process cancellations as they arrive, evaluating each at its event time."""
    db = _run_request_stream(
        spark, source, output, CANCELLATIONS, feed, _CANCELLATION_INPUT_TABLES
    )
    return db[CANCELLATIONS.log].select("seq", "id_reserva", "outcome")


def stream_register_members(
    spark: SparkSession, source: Source, output: Output = None, *, feed: Feed = Feed()
) -> DataFrame:
    """Register members as their requests arrive, each with a subscription and a first payment."""
    db = _run_request_stream(spark, source, output, REGISTRATIONS, feed, ["usuarios"])
    return db[REGISTRATIONS.log].select("seq", "outcome", "id_usuario")


def stream_schedule_maintenance(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    feed: Feed = Feed(),
    threshold: int = THRESHOLD,
) -> DataFrame:
    """Admit bookings as they arrive, raising maintenance alerts and updating affected machines."""
    workflow = admissions_with_maintenance(threshold)
    db = _run_request_stream(
        spark, source, output, workflow, feed, [*_ADMISSION_TABLES, "maquinas"]
    )
    return db[ALERTS].drop("clase", "message")


def stream_request_log(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    feed: Feed = Feed(),
    threshold: int = THRESHOLD,
    more_to_come: bool = False,
) -> DataFrame:
    """Process all request types as a stream, with the same results as ``process_request_log``.

    A ``lote`` (request batch) may span micro-batches, so the trailing one is buffered in a table
    until a later request closes it. An ``availableNow`` run flushes it, unless ``more_to_come``.
    """
    store = Store(spark, source, output, STREAM_MAX_PATCHES)
    workflow = all_requests(threshold)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        db = ensure_key_layouts(store, LAYOUT_KEYS)
        pending_df = _get_pending_requests(db)
        batch_df = batch_df if pending_df is None else batch_df.unionByName(pending_df)
        start_seq = _find_trailing_batch_start(
            filter_unprocessed(db, batch_df) if outcome_logs(db) else batch_df
        )
        is_pending = lit(False) if start_seq is None else col("seq") >= start_seq
        buffer_unchanged = start_seq is None and pending_df is None
        buffer_plan = (
            {}
            if buffer_unchanged
            else {PENDING_REQUESTS: Change(replace=batch_df.where(is_pending))}
        )
        apply_requests(store, workflow, batch_df.where(~is_pending), buffer_plan)

    requests_df = feed.read(store.source, REQUEST_LOG)
    db = feed.run(requests_df, store, workflow.log, process_batch)
    if (
        not (feed.every or more_to_come)
        and (remaining_df := _get_pending_requests(db)) is not None
    ):
        db = apply_requests(
            store,
            workflow,
            remaining_df,
            {PENDING_REQUESTS: Change(replace=remaining_df.limit(0))},
        )
    return db[workflow.log]


def _get_pending_requests(db: Database) -> DataFrame | None:
    return (
        db[PENDING_REQUESTS]
        if PENDING_REQUESTS in db and not db[PENDING_REQUESTS].isEmpty()
        else None
    )


def _find_trailing_batch_start(requests_df: DataFrame) -> int | None:
    """Return the ``seq`` from which all requests share a ``lote``, or None if the last has none."""
    lote = when(expr(ADMISSIONS.handles), col("lote"))
    last_lote = requests_df.agg(max_by(lote, "seq")).head()[0]
    if last_lote is None:
        return None
    start_seq = F.max(when(~lote.eqNullSafe(last_lote), col("seq"))) + 1
    return requests_df.agg(coalesce(start_seq, F.min("seq"))).head()[0]


def _run_request_stream(
    spark: SparkSession,
    source: Source,
    output: Output,
    workflow: Workflow,
    feed: Feed,
    tables: Collection[str],
) -> Database:
    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        ensure_key_layouts(store, tables)
        apply_requests(store, workflow, batch_df)

    store = Store(spark, source, output, STREAM_MAX_PATCHES)
    requests_df = feed.read(store.source, REQUEST_LOG).where(workflow.handles)
    return feed.run(requests_df, store, workflow.log, process_batch)
