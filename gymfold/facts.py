"""Derived tables shared by multiple jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from gymfold.functions import money
from gymfold.sources.database import Database


def latest_expiry(subscriptions: DataFrame) -> DataFrame:
    """Return the latest subscription end date (``fecha_fin``) per ``id_usuario``."""
    return subscriptions.groupBy("id_usuario").agg(
        F.max("fecha_fin").alias("fecha_fin")
    )


def payment_totals_per_member(db: Database) -> DataFrame:
    """Return the payment count (``pagos``) and exact total (``pagado``) per ``id_usuario``."""
    return (
        db.payments("id_usuario", "monto")
        .groupBy("id_usuario")
        .agg(count("*").alias("pagos"), money.total("monto").alias("pagado"))
    )


def with_booking_count(
    sessions: DataFrame, bookings: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the booking count ``reservas`` by ``id_horario``. ``"inner"`` drops unbooked sessions.

    Bookings are aggregated before the join, so only one row per session is shuffled.
    """
    counts = bookings.groupBy("id_horario").agg(count("*").alias("reservas"))
    return sessions.join(counts, "id_horario", how).fillna({"reservas": 0})


def sessions_with_class(db: Database, *columns: Column | str) -> DataFrame:
    """Return ``id_horario``, ``id_clase``, ``clase`` and ``columns`` for sessions of known classes."""
    classes = db.keyed("clases", "id_clase", col("nombre").alias("clase"))
    return db.keyed("horarios", "id_horario", "id_clase", *columns).join(
        classes, "id_clase"
    )


def branch_names(db: Database) -> DataFrame:
    """Return ``id_sede`` and the branch name as ``sede``."""
    return db.keyed("sedes", "id_sede", col("nombre").alias("sede"))


def count_bookings_by_member_and_class(db: Database) -> DataFrame:
    """Count bookings as ``reservas`` per member and class, excluding unknown members and classes."""
    return (
        db["reserva_clases"]
        .join(sessions_with_class(db), "id_horario")
        .groupBy("id_usuario", "id_clase")
        .agg(count("*").alias("reservas"))
        .join(db.keyed("usuarios", "id_usuario"), "id_usuario")
    )
