"""Membership history, renewal and retention reports.

Subscriptions are pre-aggregated to one row per member and day. Each member's window partition is
then bounded by the number of calendar days, regardless of how many subscriptions they have.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    last_day,
    lead,
    least,
    lit,
    nullif,
    sequence,
    struct,
    unix_date,
    when,
)

from gymfold.functions.clock import explode_months, month_index, month_start, report_day
from gymfold.functions.membership import membership_state
from gymfold.operators.joins import union_all
from gymfold.operators.running import with_previous
from gymfold.sources.database import Database, Source, open_database


def membership_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Return each member's continuous coverage periods (spells) and the gap in days before each."""
    member_window = Window.partitionBy("id_usuario").orderBy("fecha_inicio")
    prev_end = F.max("fecha_fin").over(
        member_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_days = datediff("fecha_inicio", prev_end) - 1
    return (
        _valid_subscriptions(open_database(spark, source))
        .groupBy("id_usuario", "fecha_inicio")
        .agg(F.max("fecha_fin").alias("fecha_fin"), count("*").alias("rows"))
        .withColumn("pause", nullif(greatest(gap_days, lit(0)), lit(0)))
        .withColumn("spell", count("pause").over(member_window))
        .groupBy("id_usuario", "spell")
        .agg(
            F.min("fecha_inicio").alias("inicio"),
            F.max("fecha_fin").alias("fin"),
            F.sum("rows").alias("suscripciones"),
            F.max("pause").alias("dias_pausa"),
        )
        .drop("spell")
    )


def active_members_daily(
    spark: SparkSession, source: Source, *, as_of: date | None = None
) -> DataFrame:
    """Count members with a valid subscription, and those starting a spell, per home branch and day.

    Running totals are computed only at spell boundaries, then forward-filled to the days between.
    """
    db = open_database(spark, source)
    report_date = lit(report_day(as_of))
    start_event = struct(col("inicio").alias("since"), lit(1).alias("change"))
    end_event = struct(date_add("fin", 1).alias("since"), lit(-1).alias("change"))
    branch_window = Window.partitionBy("id_sede").orderBy("since")
    interval_end = coalesce(date_sub(lead("since").over(branch_window), 1), report_date)
    return (
        membership_spells(spark, db)
        .join(db.keyed("usuarios", "id_usuario", "id_sede"), "id_usuario")
        .select("id_sede", inline(array(start_event, end_event)))
        .where(col("since") <= report_date)
        .groupBy("id_sede", "since")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("joined")
        )
        .withColumns(
            {"activos": F.sum("change").over(branch_window), "until": interval_end}
        )
        .where("activos > 0")
        .withColumn("dia", explode(sequence("since", "until")))
        .withColumn("entradas", expr("IF(dia = since, joined, 0)"))
        .select("id_sede", "dia", "activos", "entradas")
    )


def membership_status_history(
    spark: SparkSession, source: Source, *, as_of: date | None = None
) -> DataFrame:
    """Count members by state at each month end, based on subscriptions started by that date.

    A member's latest end date is constant over intervals of months. Identical intervals are
    aggregated before being exploded into one row per month.
    """
    db = open_database(spark, source)
    report_date = lit(report_day(as_of))
    registrations = db["usuarios"].selectExpr(
        "id AS id_usuario", "fecha_registro AS fecha_inicio", "true AS joined"
    )
    window = Window.partitionBy("id_usuario").orderBy("since")
    intervals = (
        union_all([db["usuarios_membresias"], registrations])
        .groupBy("id_usuario", month_start("fecha_inicio").alias("since"))
        .agg(F.max("fecha_fin").alias("expiry"), F.max("joined").alias("joined"))
        .select(
            "since",
            least(add_months(lead("since").over(window), -1), report_date).alias(
                "until"
            ),
            F.max("expiry").over(window).alias("expiry"),
            F.max("joined").over(window).alias("registered"),
        )
        .where("registered")
    )
    state = membership_state(col("expiry"), col("corte"))
    return (
        intervals.groupBy("since", "until", "expiry")
        .count()
        .withColumn("mes", explode_months(col("since"), col("until")))
        .withColumn("corte", last_day("mes"))
        .where(col("corte") <= report_date)
        .groupBy("corte", state.alias("estado_membresia"))
        .agg(F.sum("count").alias("usuarios"))
    )


def renewal_rates(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date | None = None,
    grace_days: int = 30,
) -> DataFrame:
    """Return the fraction of expired subscriptions renewed on time, per plan and month.

    A renewal is any subscription of the same member that ends later and starts by the end of the
    grace period. Subscriptions still in their grace period are excluded.
    """
    later_expiry_window = (
        Window.partitionBy("id_usuario")
        .orderBy(unix_date("fecha_fin").desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    is_renewed = (
        datediff(F.min("start").over(later_expiry_window), "fecha_fin") <= grace_days
    )
    return (
        _valid_subscriptions(open_database(spark, source))
        .groupBy("id_usuario", "fecha_fin", "id_membresia")
        .agg(F.min("fecha_inicio").alias("start"), count("*").alias("rows"))
        .withColumn("renewed", when(is_renewed, col("rows")).otherwise(0))
        .where(col("fecha_fin") <= report_day(as_of) - timedelta(days=grace_days))
        .groupBy("id_membresia", month_start("fecha_fin").alias("mes"))
        .agg(F.sum("rows").alias("vencidas"), F.sum("renewed").alias("renovadas"))
        .withColumn("tasa", col("renovadas") / col("vencidas"))
    )


def plan_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Count transitions between members' consecutive plans, including same-plan renewals."""
    db = open_database(spark, source)
    subscriptions = db["usuarios_membresias"]
    matched = subscriptions.join(
        db.keyed("membresias", "id_membresia"), "id_membresia", "left_semi"
    )
    transitions = with_previous(
        matched, ["id_usuario"], ["fecha_inicio", "id"], "id_membresia"
    )
    source_plan_total = F.sum("cambios").over(Window.partitionBy("id_desde"))
    return (
        transitions.where(isnotnull("previous"))
        .selectExpr(
            "previous.id_membresia AS id_desde",
            "id_membresia AS id_hacia",
            "id_usuario",
        )
        .groupBy("id_desde", "id_hacia")
        .agg(
            count("*").alias("cambios"), count_distinct("id_usuario").alias("usuarios")
        )
        .withColumn("proporcion", col("cambios") / source_plan_total)
    )


def cohort_retention(
    spark: SparkSession, source: Source, *, as_of: date | None = None
) -> DataFrame:
    """Return the fraction of each monthly cohort with a booking, by months since registration."""
    db = open_database(spark, source)
    members = db.keyed(
        "usuarios", "id_usuario", month_start("fecha_registro").alias("cohorte")
    )
    active_counts = (
        db["reserva_clases"]
        .select("id_usuario", month_start("fecha_reserva").alias("mes"))
        .distinct()
        .join(members, "id_usuario")
        .groupBy("cohorte", "mes")
        .agg(count("*").alias("activos"))
    )
    return (
        members.groupBy("cohorte")
        .agg(count("*").alias("usuarios"))
        .withColumn("mes", explode_months(col("cohorte"), lit(report_day(as_of))))
        .join(active_counts, ["cohorte", "mes"], "left")
        .fillna({"activos": 0})
        .select(
            "cohorte",
            (month_index("mes") - month_index("cohorte")).alias("meses"),
            "usuarios",
            "activos",
            (col("activos") / col("usuarios")).alias("tasa"),
        )
    )


def _valid_subscriptions(db: Database) -> DataFrame:
    return db["usuarios_membresias"].where("fecha_fin > fecha_inicio")
