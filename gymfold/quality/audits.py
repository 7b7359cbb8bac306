"""Cross-table checks for session capacity and foreign key dependencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, greatest

from gymfold.facts import with_booking_count
from gymfold.operators.joins import lookup
from gymfold.operators.running import with_row_number
from gymfold.sources.database import Source, open_database


def check_capacity(spark: SparkSession, source: Source) -> DataFrame:
    """Return bookings over session capacity, ranked by id. Bulk loads don't reject these."""
    db = open_database(spark, source)
    bookings = db.keyed("reserva_clases", "id_reserva", "id_horario", "id_usuario")
    sessions = with_booking_count(
        db.keyed("horarios", "id_horario", "cupo_max"), bookings, "inner"
    )
    overbooked = lookup(
        bookings, sessions.where("reservas > cupo_max"), "id_horario", how="inner"
    )
    return (
        with_row_number(
            overbooked, ["id_horario"], ["id_reserva"], "puesto", shaped_like=bookings
        )
        .where("puesto > cupo_max")
        .select("id_reserva", "id_horario", "id_usuario", "puesto", "cupo_max")
    )


def check_member_removal(spark: SparkSession, source: Source) -> DataFrame:
    """Count references to each member. Deletes don't cascade, so any reference blocks removal."""
    db = open_database(spark, source)
    children = {
        "suscripciones": db["usuarios_membresias"],
        "reservas": db["reserva_clases"],
        "pagos": db.payments("id_usuario"),
    }
    members = db["usuarios"].select("id")
    for name, df in children.items():
        counts = df.groupBy(col("id_usuario").alias("id")).agg(count("*").alias(name))
        members = members.join(counts, "id", "left")
    return members.fillna(0, list(children)).withColumn(
        "eliminable", greatest(*children) == 0
    )
