"""Backtest each model from an earlier cut-off and compare it with a naive baseline.

Every backtest returns one row: the model (``modelo``), the metric (``medida``), the sample count
(``casos``), and the metric's value for the model (``valor``) and for the baseline (``base``).
Metrics are null when there are no samples.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    isnotnull,
    lit,
    sort_array,
    struct,
    try_divide,
)

from gymfold.facts import count_bookings_by_member_and_class, with_booking_count
from gymfold.functions.clock import report_day
from gymfold.learning.demand import forecast_session_demand
from gymfold.learning.recommendation import booking_history_before, recommend_classes
from gymfold.learning.renewal import members_due_for_renewal, predict_renewal
from gymfold.operators.running import sum_of, with_running_totals
from gymfold.sources.database import Source, open_database
from gymfold.sources.scratch import stage


def backtest_renewal(spark: SparkSession, source: Source, *, cutoff: date) -> DataFrame:
    """Compute the ROC AUC of the renewal probabilities. Random guessing scores 0.5."""
    db = open_database(spark, source)
    actual_df = members_due_for_renewal(
        db["usuarios_membresias"], [cutoff]
    ).withColumnRenamed("id_usuario", "id")
    counts_df = stage(
        predict_renewal(spark, db, cutoff=cutoff)
        .join(actual_df, "id")
        .groupBy("day", "probabilidad")
        .agg(F.sum("renewed").alias("stayed"), F.sum(1 - col("renewed")).alias("gone"))
    )
    cumulative_df = with_running_totals(
        counts_df, ["day"], ["probabilidad"], below=sum_of("gone")
    )
    positives = F.sum("stayed")
    negatives = F.sum("gone")
    auc = try_divide(expr("sum(stayed * (below + gone / 2))"), positives * negatives)
    return _aggregate_metrics(
        cumulative_df, "renovacion", "auc", positives + negatives, auc, lit(0.5)
    )


def backtest_demand(
    spark: SparkSession, source: Source, *, cutoff: date, as_of: date | None = None
) -> DataFrame:
    """Compute the mean absolute error on the sessions held since ``cutoff``.

    The baseline applies the same fill rate to every session.
    """
    db = open_database(spark, source)
    sessions_df = db.keyed("horarios", "id_horario", "id", "fecha", "cupo_max")
    demand_df = with_booking_count(sessions_df, db["reserva_clases"])
    train_df = demand_df.where(col("fecha") < cutoff)
    fill_rate = train_df.agg(try_divide(F.sum("reservas"), F.sum("cupo_max"))).scalar()
    holdout_df = (
        forecast_session_demand(spark, db, cutoff=cutoff)
        .where(col("fecha") <= report_day(as_of))
        .join(demand_df.select("id", "reservas"), "id")
        .withColumn("naive", col("cupo_max") * fill_rate)
    )
    errors = (
        avg(F.abs(col(prediction_col) - col("reservas")))
        for prediction_col in ("prevision", "naive")
    )
    return _aggregate_metrics(
        holdout_df, "demanda", "error_medio", F.count("*"), *errors
    )


def backtest_recommendations(
    spark: SparkSession, source: Source, *, cutoff: date, count: int = 3
) -> DataFrame:
    """Compute the hit rate: the share of members' first-time classes that were recommended.

    The baseline recommends the most popular classes that the member hasn't tried.
    """
    db = open_database(spark, source)
    join_keys = ["id_usuario", "id_clase"]
    history_df = booking_history_before(db, cutoff)
    popularity_df = history_df.groupBy("id_clase").agg((-F.count("*")).alias("rarity"))
    ranking = sort_array(collect_list(struct("rarity", "id_clase")))["id_clase"]
    untried_classes = array_except(popularity_df.agg(ranking).scalar(), "tried")
    tried_df = history_df.groupBy("id_usuario").agg(
        collect_set("id_clase").alias("tried")
    )
    baseline_df = tried_df.select(
        "id_usuario", F.slice(untried_classes, 1, count).alias("naive")
    )
    holdout_df = (
        count_bookings_by_member_and_class(db)
        .join(history_df, join_keys, "left_anti")
        .join(
            recommend_classes(spark, db, cutoff=cutoff, count=count), join_keys, "left"
        )
        .join(baseline_df, "id_usuario")
    )
    hits = (isnotnull("puesto"), array_contains("naive", col("id_clase")))
    hit_rates = (avg(hit.cast("int")) for hit in hits)
    return _aggregate_metrics(
        holdout_df, "recomendacion", "aciertos", F.count("*"), *hit_rates
    )


def _aggregate_metrics(
    df: DataFrame,
    model: str,
    metric: str,
    sample_count: Column,
    value: Column,
    baseline: Column,
) -> DataFrame:
    return df.agg(
        lit(model).alias("modelo"),
        lit(metric).alias("medida"),
        coalesce(sample_count.cast("long"), lit(0)).alias("casos"),
        value.alias("valor"),
        baseline.alias("base"),
    )
