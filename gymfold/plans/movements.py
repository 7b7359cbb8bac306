"""Booking and cancellation events (movements), the input to the maintenance rule.

A job that changes bookings without running the rule queues its movements in a separate table.
The next job that runs the rule processes those first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from gymfold.functions.outcomes import is_ok
from gymfold.schema import BOOKING
from gymfold.sources.database import Database
from gymfold.sources.store import Change, Plan

PENDING_MOVEMENTS = "movimientos_pendientes"


def extract_movements(df: DataFrame, default_type: str = BOOKING) -> DataFrame:
    """Return accepted requests with a ``change`` of 1 for a booking or -1 for a cancellation.

    Without a ``tipo`` column, rows use ``default_type``. Without a ``statement`` column, each row
    is its own statement.
    """
    is_booking = (col("tipo") if "tipo" in df.columns else lit(default_type)) == BOOKING
    return df.where(is_ok() & isnotnull("id_horario")).select(
        col("statement" if "statement" in df.columns else "seq").alias("statement"),
        "seq",
        "id_horario",
        when(is_booking, 1).otherwise(-1).alias("change"),
    )


def empty_movements(db: Database) -> DataFrame:
    id_exprs = (f"id AS {name}" for name in ("statement", "seq", "id_horario"))
    return db.spark.range(0).selectExpr(*id_exprs, "0 AS change")


def enqueue_movements(db: Database, movements: DataFrame) -> Plan:
    return {PENDING_MOVEMENTS: Change(append=with_run_number(db, movements))}


def get_pending_movements(db: Database) -> DataFrame | None:
    return (
        db[PENDING_MOVEMENTS]
        if PENDING_MOVEMENTS in db and not db[PENDING_MOVEMENTS].isEmpty()
        else None
    )


def with_run_number(db: Database, df: DataFrame) -> DataFrame:
    """Add a ``run`` column that sorts these rows after those from all previous jobs."""
    return df.withColumn("run", lit(db.version.next_generation))
