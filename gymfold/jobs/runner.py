"""Runner that applies a workflow to a set of requests with exactly-once semantics."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from gymfold.plans.layouts import update_reporting_copy
from gymfold.plans.tallies import update_seat_counts
from gymfold.plans.workflow import LOG_KEY, Workflow, filter_unprocessed, outcome_logs
from gymfold.schema import REQUEST_LOG, REQUEST_SCHEMA
from gymfold.sources.database import Database
from gymfold.sources.scratch import get_size_bound, sized, staging_scope
from gymfold.sources.store import Change, Plan, Store

RequestSource = DataFrame | str | os.PathLike | None


def apply_requests(
    store: Store,
    workflow: Workflow,
    requests: RequestSource = None,
    extra_changes: Plan | None = None,
) -> Database:
    """Process requests that have no outcome yet, and publish outcomes and changes atomically."""
    db = store.current()
    extra_changes = extra_changes or {}
    pending = read_requests(store.source, requests).where(workflow.handles)
    with staging_scope(store.spark):
        if outcome_logs(db):
            pending = sized(filter_unprocessed(db, pending))
            if workflow.log in db and not get_size_bound(pending):
                return store.publish(db, extra_changes) if extra_changes else db
        outcomes, changes = workflow.decide(db, pending)
        has_key_layout = any(files.by for files in db.version.tables.values())
        log_changes = {
            workflow.log: Change(append=outcomes, by=LOG_KEY if has_key_layout else [])
        }
        derived_changes = update_seat_counts(db, changes) | update_reporting_copy(
            db, changes
        )
        return store.publish(
            db, log_changes | changes | derived_changes | extra_changes
        )


def read_requests(db: Database, requests: RequestSource) -> DataFrame:
    """Read requests from a DataFrame or Parquet path, defaulting to the database's request log."""
    if requests is None:
        return db[REQUEST_LOG]
    if isinstance(requests, DataFrame):
        return requests
    return db.spark.read.schema(REQUEST_SCHEMA).parquet(os.fspath(requests))
