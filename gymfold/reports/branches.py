"""Branch and equipment reports. Branches with the same name are reported separately."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    row_number,
    struct,
)

from gymfold.facts import (
    branch_names,
    latest_expiry,
    payment_totals_per_member,
    with_booking_count,
)
from gymfold.functions import money
from gymfold.functions.clock import report_day
from gymfold.schema import MACHINE_ACTIVE, MACHINE_IN_MAINTENANCE
from gymfold.sources.database import Source, open_database


def machines_by_state(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and total value of machines by branch and state."""
    db = open_database(spark, source)
    return (
        db["maquinas"]
        .groupBy("id_sede", "estado")
        .agg(count("*").alias("maquinas"), money.total("precio").alias("valor"))
        .join(branch_names(db), "id_sede", "left")
        .select("id_sede", "estado", "sede", "maquinas", "valor")
    )


def branch_scorecard(
    spark: SparkSession, source: Source, *, as_of: date | None = None
) -> DataFrame:
    """Return member, revenue, staff, session, booking and machine metrics for each branch."""
    db = open_database(spark, source)
    members = (
        db.keyed("usuarios", "id_usuario", "id_sede")
        .join(latest_expiry(db["usuarios_membresias"]), "id_usuario", "left")
        .join(payment_totals_per_member(db), "id_usuario", "left")
        .groupBy("id_sede")
        .agg(
            count("*").alias("usuarios"),
            count_if(col("fecha_fin") >= report_day(as_of)).alias("usuarios_al_dia"),
            F.sum("pagado").alias("ingresos"),
        )
    )
    staff = db["trabajadores"].groupBy("id_sede").agg(count("*").alias("trabajadores"))
    sessions = (
        with_booking_count(
            db.keyed("horarios", "id_horario", "id_sede"), db["reserva_clases"]
        )
        .groupBy("id_sede")
        .agg(count("*").alias("sesiones"), F.sum("reservas").alias("reservas"))
    )
    state = col("estado")
    machines = (
        db["maquinas"]
        .groupBy("id_sede")
        .agg(
            count_if(state == MACHINE_ACTIVE).alias("maquinas_activas"),
            count_if(state == MACHINE_IN_MAINTENANCE).alias(
                "maquinas_en_mantenimiento"
            ),
        )
    )
    scorecard = db.keyed("sedes", "id_sede", "nombre")
    for metrics in (members, staff, sessions, machines):
        scorecard = scorecard.join(metrics, "id_sede", "left")
    scorecard = scorecard.fillna(0).withColumn(
        "ingresos", money.coalesce_to_zero("ingresos")
    )
    return scorecard.withColumnRenamed("id_sede", "id")


def branch_peak_load(spark: SparkSession, source: Source) -> DataFrame:
    """Return peak concurrent bookings per branch and day, and the second the peak begins.

    Occupancy changes are pre-aggregated per second, so a window partition has at most 86,400 rows.
    """
    db = open_database(spark, source)
    sessions = db.keyed(
        "horarios", "id_horario", "id_sede", "fecha", "hora_inicio", "hora_fin"
    )
    valid_sessions = sessions.where("id_sede IS NOT NULL AND hora_fin > hora_inicio")
    start_event = struct(
        col("hora_inicio").alias("second"), col("reservas").alias("change")
    )
    end_event = struct(
        col("hora_fin").alias("second"), (-col("reservas")).alias("change")
    )
    day_window = Window.partitionBy("id_sede", "fecha")
    return (
        with_booking_count(valid_sessions, db["reserva_clases"], "inner")
        .select("id_sede", "fecha", inline(array(start_event, end_event)))
        .groupBy("id_sede", "fecha", "second")
        .agg(F.sum("change").alias("change"))
        .withColumn("pico", F.sum("change").over(day_window.orderBy("second")))
        .withColumn(
            "rank", row_number().over(day_window.orderBy(desc("pico"), "second"))
        )
        .where("rank = 1")
        .select("id_sede", "fecha", "pico", col("second").alias("hora_pico"))
    )


def cross_branch_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize bookings by the member's home branch and the branch hosting the session."""
    db = open_database(spark, source)

    def read_with_valid_branch(table: str, key: str, branch_col: str) -> DataFrame:
        df = db.keyed(table, key, col("id_sede").alias(branch_col))
        return df.join(db.keyed("sedes", branch_col), branch_col, "left_semi")

    home_branch_total = F.sum("reservas").over(Window.partitionBy("id_sede_origen"))
    return (
        db["reserva_clases"]
        .join(
            read_with_valid_branch("horarios", "id_horario", "id_sede_destino"),
            "id_horario",
        )
        .groupBy("id_usuario", "id_sede_destino")
        .count()
        .join(
            read_with_valid_branch("usuarios", "id_usuario", "id_sede_origen"),
            "id_usuario",
        )
        .groupBy("id_sede_origen", "id_sede_destino")
        .agg(F.sum("count").alias("reservas"), count("*").alias("usuarios"))
        .withColumn("proporcion", col("reservas") / home_branch_total)
    )
