"""Jobs that schedule machine maintenance based on class booking counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from gymfold.jobs.runner import RequestSource, apply_requests
from gymfold.plans.desk import FRONT_DESK_WORKFLOW
from gymfold.plans.maintenance import (
    ALERTS,
    BACKFILLED_ALERTS,
    THRESHOLD,
    admissions_with_maintenance,
    plan_alerts,
    plan_backfill,
)
from gymfold.plans.movements import empty_movements
from gymfold.schema import MACHINE_ACTIVE, MACHINE_IN_MAINTENANCE
from gymfold.sources.database import Database, Source
from gymfold.sources.scratch import staging_scope
from gymfold.sources.store import Output, Store


def schedule_maintenance(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    requests: RequestSource = None,
    threshold: int = THRESHOLD,
) -> DataFrame:
    """Admit bookings, and send a machine to maintenance for each booking of a high-demand class.

    Alerts for bookings admitted by other jobs since the last run are raised first.
    """
    return _maintain(Store(spark, source, output), requests, threshold)[ALERTS]


def catch_up_maintenance(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    threshold: int = THRESHOLD,
) -> DataFrame:
    """Raise pending alerts for bookings admitted by other jobs, and return all alerts.

    Each booking is evaluated against its class's booking count at admission time, ignoring later
    bookings and cancellations. Bookings and outcomes are not modified, and a rerun is a no-op.
    """
    return _raise_pending_alerts(Store(spark, source, output), threshold)[ALERTS]


def close_booking_desk(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    requests: RequestSource = None,
    threshold: int = THRESHOLD,
) -> DataFrame:
    """Run ``replay_booking_desk`` and then ``catch_up_maintenance``, and return the alerts."""
    output_dir = apply_requests(
        Store(spark, source, output), FRONT_DESK_WORKFLOW, requests
    ).folder
    return catch_up_maintenance(
        spark, output_dir, output_dir, threshold=threshold
    ).drop("clase", "message")


def _maintain(store: Store, requests: RequestSource, threshold: int) -> Database:
    apply_requests(store, admissions_with_maintenance(threshold), requests)
    return _raise_pending_alerts(store, threshold)


def _raise_pending_alerts(store: Store, threshold: int) -> Database:
    db = store.current()
    # The first run creates the alerts table even if there is nothing to process.
    movements = None if ALERTS in db else empty_movements(db)
    with staging_scope(store.spark):
        plan = plan_alerts(db, movements, threshold)
        return store.publish(db, plan) if plan else db


def machines_after_maintenance(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    requests: RequestSource = None,
    threshold: int = THRESHOLD,
) -> DataFrame:
    """Run ``schedule_maintenance``, and compare each branch's machine counts before and after."""
    store = Store(spark, source, output)
    db_before = store.source
    db_after = _maintain(store, requests, threshold)
    unassigned_alerts = db_after[ALERTS].where("NOT asignada")
    if ALERTS in db_before:
        unassigned_alerts = unassigned_alerts.join(
            db_before[ALERTS], "seq", "left_anti"
        )
    return (
        _machine_counts(db_before, "activas_antes", "mantenimiento_antes")
        .join(_machine_counts(db_after, "activas", "mantenimiento"), "id_sede")
        .join(
            unassigned_alerts.groupBy("id_sede").agg(count("*").alias("sin_maquina")),
            "id_sede",
            "left",
        )
        .fillna({"sin_maquina": 0})
    )


def _machine_counts(
    db: Database, active_alias: str, maintenance_alias: str
) -> DataFrame:
    return (
        db["maquinas"]
        .groupBy("id_sede")
        .agg(
            count_if(col("estado") == MACHINE_ACTIVE).alias(active_alias),
            count_if(col("estado") == MACHINE_IN_MAINTENANCE).alias(maintenance_alias),
        )
    )


def schedule_maintenance_statements(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    threshold: int = THRESHOLD,
) -> DataFrame:
    """Backfill the maintenance rule over stored bookings, treating each day as one statement.

    The backfill runs only once: a rerun returns the existing alerts and assigns no more machines.
    """
    store = Store(spark, source, output)
    db = store.current()
    if BACKFILLED_ALERTS not in db:
        with staging_scope(spark):
            db = store.publish(db, plan_backfill(db, threshold))
    return db[BACKFILLED_ALERTS]
