"""Forecast the number of bookings for each scheduled session.

Demand is modelled as seats times a fill rate, and the rate as a product of one factor each for the
class, the hour, the weekday, the branch and the instructor. The factors are fitted by iterative
proportional fitting, which for counts is a Poisson regression. Each is shrunk towards 1 when it
is based on few bookings, and is exactly 1 for an unseen value.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    floor,
    lit,
    struct,
    weekday,
    when,
)

from gymfold.facts import with_booking_count
from gymfold.functions.clock import report_day
from gymfold.operators.joins import lookup
from gymfold.sources.database import Database, Source, open_database
from gymfold.sources.scratch import stage

_SLOT_FACTORS = ("id_clase", "hour", "weekday", "id_sede")
_FIT_ITERATIONS = 2
# Pseudo-count added to both observed and expected bookings to smooth every factor.
_PRIOR_BOOKINGS = 30.0


def forecast_session_demand(
    spark: SparkSession, source: Source, *, cutoff: date | None = None
) -> DataFrame:
    """Forecast bookings for every session from ``cutoff`` onwards, based on earlier sessions."""
    cutoff = report_day(cutoff)
    sessions_df = stage(_prepare_sessions(open_database(spark, source), cutoff))
    session_rates_df = lookup(sessions_df, stage(_fit_slot_rates(sessions_df)), "slot")
    instructor_factors_df = session_rates_df.groupBy("id_trabajador").agg(
        _smoothed_ratio(F.sum("booked"), F.sum(col("offered") * col("rate"))).alias(
            "draw"
        )
    )
    forecast = expr("coalesce(seats * rate * coalesce(draw, 1D), 0D)")
    upcoming_df = lookup(
        session_rates_df.where(col("fecha") >= cutoff),
        instructor_factors_df,
        "id_trabajador",
    )
    return upcoming_df.select(
        "id", "fecha", "cupo_max", F.round(forecast, 4).alias("prevision")
    )


def _prepare_sessions(db: Database, cutoff: date) -> DataFrame:
    """Return sessions with ``slot`` and ``seats``, plus ``offered`` and ``booked`` for past ones.

    A non-positive capacity is a data entry error, and such sessions are booked like any other.
    Their seats are imputed with the mean capacity of their class, falling back to the overall mean.
    """
    is_past = col("fecha") < cutoff
    valid_capacity = when(col("cupo_max") > 0, col("cupo_max"))
    past_df = db["horarios"].where(is_past)
    avg_capacity_df = past_df.groupBy("id_clase").agg(
        avg(valid_capacity).alias("usual")
    )
    sessions_df = lookup(db["horarios"], avg_capacity_df, "id_clase").withColumns(
        {
            "id_horario": col("id"),
            "hour": floor(col("hora_inicio") / 3600),
            "weekday": weekday("fecha"),
            "seats": coalesce(
                valid_capacity,
                "usual",
                past_df.agg(avg(valid_capacity)).scalar(),
                lit(1.0),
            ),
        }
    )
    return with_booking_count(sessions_df, db["reserva_clases"]).select(
        "id",
        "fecha",
        "cupo_max",
        "seats",
        "id_trabajador",
        struct(*_SLOT_FACTORS).alias("slot"),
        when(is_past, col("seats")).alias("offered"),
        when(is_past, col("reservas")).alias("booked"),
    )


def _fit_slot_rates(sessions_df: DataFrame) -> DataFrame:
    """Fit the fill ``rate`` of every slot.

    The number of slots is bounded by the catalogue sizes and the hours in a week.
    """
    slots_df = (
        sessions_df.groupBy("slot")
        .agg(F.sum("booked").alias("booked"), F.sum("offered").alias("offered"))
        .withColumn(
            "rate", sessions_df.agg(F.sum("booked") / F.sum("offered")).scalar()
        )
    )
    for factor in _SLOT_FACTORS * _FIT_ITERATIONS:
        factor_window = Window.partitionBy(f"slot.{factor}")
        expected = F.sum(col("offered") * col("rate")).over(factor_window)
        correction = _smoothed_ratio(F.sum("booked").over(factor_window), expected)
        slots_df = slots_df.withColumn("rate", col("rate") * correction)
    return slots_df.select("slot", "rate")


def _smoothed_ratio(observed: Column, expected: Column) -> Column:
    return coalesce(
        (observed + _PRIOR_BOOKINGS) / (expected + _PRIOR_BOOKINGS), lit(1.0)
    )
