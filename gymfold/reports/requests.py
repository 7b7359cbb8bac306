"""Dry-run reports on the request log's contents and outcomes. No requests are applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_distinct, greatest, lit, when

from gymfold.functions.outcomes import FULL, is_ok
from gymfold.operators.running import with_row_number
from gymfold.plans.admission import ADMISSIONS, judge_bookings
from gymfold.plans.registration import (
    REGISTRATIONS,
    judge_registrations,
    with_payment_method,
)
from gymfold.plans.request_log import target_table
from gymfold.schema import BOOKINGS, INSERTABLE, MEMBERS, REQUEST_LOG
from gymfold.session import run_concurrently
from gymfold.sources.database import Source, open_database


def registration_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return the member, subscription and payment each successful registration would create."""
    db = open_database(spark, source)
    outcomes = judge_registrations(db, db[REQUEST_LOG].where(REGISTRATIONS.handles))
    member_cols = (
        "nombre",
        "correo",
        "id_sede",
        "telefono",
        "fecha_nacimiento",
        "fecha_registro",
    )
    subscription_cols = ("id_membresia", "fecha_inicio", "fecha_fin")
    payment_cols = ("monto", "fecha_pago", "metodo_pago")
    return outcomes.where(is_ok()).select(
        "seq", *member_cols, *subscription_cols, *payment_cols
    )


def payment_method_fallbacks(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve payment method names in registrations and flag those that silently default to cash."""
    db = open_database(spark, source)
    submitted_methods = (
        db[REQUEST_LOG]
        .where(REGISTRATIONS.handles)
        .groupBy(col("metodo_pago").alias("enviado"))
        .agg(count_distinct("seq").alias("solicitudes"))
    )
    resolved_methods = with_payment_method(db, submitted_methods)
    return resolved_methods.select("enviado", "id_metodo", "por_defecto", "solicitudes")


def session_waitlists(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct members rejected from each full session, ranked by arrival order."""
    db = open_database(spark, source)
    outcomes = judge_bookings(db, db[REQUEST_LOG].where(ADMISSIONS.handles), "momento")
    position = col("ahead") - greatest("free", lit(0)) + 1
    waitlist = outcomes.where(col("queued") & (col("outcome") == FULL))
    return waitlist.select(
        "id_horario", position.alias("puesto"), "seq", "id_usuario", "momento"
    )


def assign_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Assign sequential IDs per table, in arrival order, to both valid and invalid requested rows."""
    db = open_database(spark, source)
    inserts = (
        db[REQUEST_LOG]
        .select("seq", target_table().alias("tabla"))
        .where("tabla IS NOT NULL")
    )
    tables = (MEMBERS.name, BOOKINGS.name, *INSERTABLE)
    last_ids = zip(tables, run_concurrently(spark, db.last_id, tables))
    id_offset = coalesce(
        *(when(col("tabla") == name, last_id) for name, last_id in last_ids)
    )
    numbered = with_row_number(
        inserts.distinct(), ["tabla"], ["seq"], "id", shaped_like=inserts
    )
    return numbered.withColumn("id", id_offset + col("id"))
