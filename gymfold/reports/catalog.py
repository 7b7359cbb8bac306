"""Expose the tables and core reports as temporary views and functions for SQL users.

The functions are Spark SQL UDFs. Spark inlines them, so calling one for every row of a table is
planned as a join rather than a query per row.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gymfold.facts import latest_expiry, payment_totals_per_member
from gymfold.functions.clock import report_day
from gymfold.functions.membership import STATES, membership_state
from gymfold.reports.bookings import history, in_member_order, member_bookings
from gymfold.reports.classes import class_popularity
from gymfold.reports.members import member_directory, member_status_report
from gymfold.schema import LOOKUPS
from gymfold.sources.database import Database, Source, open_database
from gymfold.sources.store import register_publish_listener

_FUNCTIONS = (
    """
    total_pagos_usuarios(miembro BIGINT) RETURNS DECIMAL(10, 2)
    COMMENT 'All that a member id has paid; null if that is too large for an amount'
    RETURN try_cast(
        coalesce((SELECT max(pagado) FROM _pagos_por_usuario WHERE id_usuario = miembro), 0)
        AS DECIMAL(10, 2))
    """,
    f"""
    estado_membres(miembro BIGINT) RETURNS STRING
    COMMENT 'The state of the membership of a member id'
    RETURN coalesce(
        (SELECT max(estado) FROM _estado_por_usuario WHERE id_usuario = miembro),
        '{STATES.missing}')
    """,
    """
    clases_reservadas(miembro BIGINT)
    RETURNS TABLE (nombre_clase STRING, fecha DATE, hora_inicio STRING, hora_fin STRING)
    COMMENT 'The sessions that a member id has booked'
    RETURN SELECT nombre_clase, fecha, hora_inicio, hora_fin
        FROM _clases_por_usuario WHERE id_usuario = miembro
    """,
)


def register_catalog(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date | None = None,
    salted: bool = False,
) -> Database:
    """Register the tables, the four report views and the three functions in this session.

    No Spark job runs unless ``salted`` is set, which salts the booking history for queries that
    aggregate all of it. The views are refreshed when a job in this session publishes changes to
    ``source``.
    """
    db = open_database(spark, source)
    report_date = report_day(as_of)
    state = membership_state(col("fecha_fin"), report_date)
    views = {
        **{name: db[name] for name in (*db.stored_tables(), *LOOKUPS)},
        "vista_usuarios": member_directory(spark, db),
        "vista_reservas_por_clase": class_popularity(spark, db),
        "vista_historial_clases": in_member_order(history(db, salted=salted)),
        "vista_estado_usuarios": member_status_report(spark, db, as_of=report_date),
        "_pagos_por_usuario": payment_totals_per_member(db),
        "_estado_por_usuario": latest_expiry(db["usuarios_membresias"]).withColumn(
            "estado", state
        ),
        "_clases_por_usuario": member_bookings(spark, db),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    for definition in _FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
    register_publish_listener(
        db, lambda new_db: register_catalog(new_db.spark, new_db, as_of=as_of)
    )
    return db


def run_sql(
    spark: SparkSession, source: Source, *, query: str, as_of: date | None = None
) -> DataFrame:
    """Register the catalog and run a SQL query against its tables, views and functions."""
    register_catalog(spark, source, as_of=as_of)
    return spark.sql(query)


def requester_standing(
    spark: SparkSession, source: Source, *, as_of: date | None = None
) -> DataFrame:
    """Return the total paid and membership state for each member ID in the request log."""
    query = """
        SELECT id_usuario,
               total_pagos_usuarios(id_usuario) AS total_pagado,
               estado_membres(id_usuario) AS estado_membresia
        FROM (SELECT DISTINCT id_usuario FROM solicitudes)
    """
    return run_sql(spark, source, query=query, as_of=as_of)


def booked_session_counts(
    spark: SparkSession, source: Source, *, as_of: date | None = None
) -> DataFrame:
    """Count each member's booked sessions, in total and on the report date.

    The result also includes the member's first and last session dates.
    """
    report_date = report_day(as_of)
    query = f"""
        SELECT u.id, booked.*
        FROM usuarios u
        LEFT JOIN LATERAL (
            SELECT count(*) AS reservas,
                   count_if(fecha = DATE '{report_date.isoformat()}') AS reservas_hoy,
                   min(fecha) AS primera_fecha,
                   max(fecha) AS ultima_fecha
            FROM clases_reservadas(u.id)
        ) booked
    """
    return run_sql(spark, source, query=query, as_of=report_date)


def customers_per_branch(
    spark: SparkSession, source: Source, *, as_of: date | None = None
) -> DataFrame:
    """Count members and their booked classes by home branch name and customer label."""
    query = """
        SELECT u.sede, e.estado_cliente, count(*) AS usuarios, coalesce(sum(h.clases), 0) AS clases
        FROM vista_usuarios u
        JOIN (SELECT DISTINCT id, estado_cliente FROM vista_estado_usuarios) e ON e.id = u.id
        LEFT JOIN (
            SELECT id_usuario, count(*) AS clases FROM vista_historial_clases GROUP BY id_usuario
        ) h ON h.id_usuario = u.id
        GROUP BY u.sede, e.estado_cliente
    """
    register_catalog(spark, source, as_of=as_of, salted=True)
    return spark.sql(query)
