"""Session occupancy and instructor scheduling reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    least,
    lit,
)

from gymfold.facts import with_booking_count
from gymfold.functions.clock import month_start, report_day
from gymfold.operators.intervals import overlapping_pairs
from gymfold.sources.database import Source, open_database


def session_occupancy(spark: SparkSession, source: Source) -> DataFrame:
    """Return each session's capacity, booking count and free seats (negative if overbooked)."""
    db = open_database(spark, source)
    sessions = db.keyed("horarios", "id_horario", "cupo_max")
    free_seats = col("cupo_max") - col("reservas")
    return with_booking_count(sessions, db["reserva_clases"]).select(
        col("id_horario").alias("id"),
        "cupo_max",
        "reservas",
        free_seats.alias("libres"),
        (free_seats <= 0).alias("lleno"),
    )


def slot_utilisation(
    spark: SparkSession, source: Source, *, as_of: date | None = None
) -> DataFrame:
    """Return the occupancy of past sessions by branch, weekday (Monday is 1) and start hour."""
    db = open_database(spark, source)
    sessions = db.keyed(
        "horarios", "id_horario", "id_sede", "fecha", "hora_inicio", "cupo_max"
    )
    past_sessions = sessions.where(
        (col("cupo_max") > 0) & (col("fecha") <= report_day(as_of))
    )
    weekday = F.weekday("fecha") + 1
    hour = floor(col("hora_inicio") / 3600).cast("int")
    return (
        with_booking_count(past_sessions, db["reserva_clases"])
        .groupBy("id_sede", weekday.alias("dia_semana"), hour.alias("hora"))
        .agg(
            count("*").alias("sesiones"),
            F.sum("cupo_max").alias("cupos"),
            F.sum("reservas").alias("reservas"),
            count_if(col("reservas") >= col("cupo_max")).alias("llenas"),
        )
        .withColumn("ocupacion", col("reservas") / col("cupos"))
    )


def instructor_clashes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each instructor's overlapping session pairs, with the overlap in seconds."""
    sessions = open_database(spark, source)["horarios"]
    staffed = sessions.where("id_trabajador IS NOT NULL AND hora_fin > hora_inicio")
    pairs = overlapping_pairs(
        staffed, ["id_trabajador", "fecha"], "id", "hora_inicio", "hora_fin"
    )
    return pairs.select(
        least("earlier", "later").alias("id_horario_a"),
        greatest("earlier", "later").alias("id_horario_b"),
        "id_trabajador",
        "fecha",
        col("length").alias("segundos"),
    )


def instructor_workload(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sessions, teaching time, bookings and distinct members by instructor and month."""
    db = open_database(spark, source)
    duration = greatest(col("hora_fin") - col("hora_inicio"), lit(0)).alias("length")
    sessions = db.keyed(
        "horarios",
        "id_horario",
        "id_trabajador",
        month_start("fecha").alias("mes"),
        duration,
    )
    group_keys = ["id_trabajador", "mes"]
    booking_counts = (
        db["reserva_clases"]
        .join(sessions, "id_horario")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("reservas"), count_distinct("id_usuario").alias("alumnos")
        )
    )
    staff = db.keyed("trabajadores", "id_trabajador", col("nombre").alias("instructor"))
    return (
        sessions.groupBy(*group_keys)
        .agg(count("*").alias("sesiones"), F.sum("length").alias("segundos"))
        .join(booking_counts, group_keys, "left")
        .join(staff, "id_trabajador")
        .select(
            *group_keys, "instructor", "sesiones", "segundos", "reservas", "alumnos"
        )
        .fillna({"reservas": 0, "alumnos": 0})
    )
