"""Predict which members will renew an expiring membership.

The model is a logistic regression on attendance, loyalty and payments. It is trained on members who
were due on several earlier snapshot dates, using point-in-time features and only outcomes that were
final by the cut-off.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count_if,
    date_add,
    datediff,
    exp,
    greatest,
    inline,
    lit,
    log1p,
    some,
    struct,
    to_date,
    when,
)

from gymfold.functions.clock import report_day
from gymfold.sources.database import Database, Source, open_database
from gymfold.sources.scratch import stage

GRACE_DAYS = 30

# The one-month expiry window and the grace period after it have both ended after 61 days.
_SETTLED_AFTER_DAYS = 61
_REG_PARAM = 0.005
_DEFAULT_PROBABILITY = 0.5


def predict_renewal(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date | None = None,
    training_months: int = 24,
) -> DataFrame:
    """Predict the renewal probability of members whose membership ends in the month after ``cutoff``.

    The model is trained on everyone who was due in the last ``training_months`` months with final
    outcomes. If there is no training data, it warns and returns 0.5 for every member.
    """
    db = open_database(spark, source)
    cutoff = report_day(cutoff)
    last_training_date = cutoff - timedelta(days=_SETTLED_AFTER_DAYS)
    snapshot_dates = [
        cutoff,
        *(
            last_training_date - timedelta(days=30 * months_back)
            for months_back in range(training_months)
        ),
    ]
    subscriptions_df = db["usuarios_membresias"].where(col("fecha_inicio") <= cutoff)
    features_df = stage(
        _with_features(
            db,
            members_due_for_renewal(subscriptions_df, snapshot_dates),
            snapshot_dates,
        )
    )
    examples_df = features_df.withColumn("features", array_to_vector("features"))
    train_df = examples_df.where(col("day") < cutoff).where("fecha_registro <= day")
    due_df = features_df.where(col("day") == cutoff)
    if train_df.isEmpty():
        warnings.warn(
            f"No renewal was settled by {cutoff}, so none can be learned.", stacklevel=2
        )
        return due_df.select(
            "id", "fecha_fin", lit(_DEFAULT_PROBABILITY).alias("probabilidad")
        )
    model = LogisticRegression(labelCol="renewed", regParam=_REG_PARAM, maxIter=30).fit(
        train_df
    )
    return due_df.select(
        "id", "fecha_fin", F.round(_predict_probability(model), 6).alias("probabilidad")
    )


def _predict_probability(model: LogisticRegressionModel) -> Column:
    """Build an expression for the model's predicted probability from the ``features`` array.

    ``model.transform`` would send the training summary to the tasks, and with it the session, which
    can't be serialised once any job has used an ``Observation`` in it.
    """
    weights = model.coefficients.toArray().tolist()
    terms = (col("features")[i] * weight for i, weight in enumerate(weights))
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def members_due_for_renewal(
    subscriptions_df: DataFrame, snapshot_dates: list[date]
) -> DataFrame:
    """Return the members expiring in the month after each ``day``, with a ``renewed`` label."""
    start = col("fecha_inicio")
    end = col("fecha_fin")

    def subscription_aggs(day: date) -> list[Column]:
        return [
            F.max(when(start <= day, end)).alias("fecha_fin"),
            F.max(when(start <= day, start)).alias("last_start"),
            count_if(start <= day).alias("subscriptions"),
        ]

    next_day = date_add("day", 1)
    due_df = _aggregate_by_member_and_day(
        subscriptions_df, snapshot_dates, subscription_aggs
    ).where((end >= next_day) & (end < add_months(next_day, 1)))
    latest_end_df = subscriptions_df.groupBy("id_usuario", start).agg(
        F.max(end).alias("reach")
    )
    is_renewal = (col("reach") > end) & (datediff(start, end) <= GRACE_DAYS)
    renewed = some(is_renewal).cast("double").alias("renewed")
    return (
        due_df.join(latest_end_df, "id_usuario").groupBy(*due_df.columns).agg(renewed)
    )


def _with_features(
    db: Database, due_df: DataFrame, snapshot_dates: list[date]
) -> DataFrame:
    def booking_aggs(day: date) -> list[Column]:
        age_days = datediff(lit(day), to_date("fecha_reserva"))
        return [
            count_if(age_days.between(0, 29)).alias("booked_in_month"),
            count_if(age_days.between(0, 89)).alias("booked_in_quarter"),
            count_if(age_days >= 0).alias("booked"),
        ]

    def payment_aggs(day: date) -> list[Column]:
        return [count_if(to_date("fecha_pago") <= day).alias("payments")]

    join_keys = ["id_usuario", "day"]
    payments_df = db.payments("id_usuario", "fecha_pago")
    raw_features = (
        "booked_in_month",
        "booked_in_quarter",
        "booked",
        "payments",
        "subscriptions",
        datediff("day", "fecha_registro"),
        datediff("fecha_fin", "last_start"),
    )
    features = array(*(log1p(greatest(feature, lit(0))) for feature in raw_features))
    return (
        due_df.join(db.keyed("usuarios", "id_usuario", "fecha_registro"), "id_usuario")
        .join(
            _aggregate_by_member_and_day(
                db["reserva_clases"], snapshot_dates, booking_aggs
            ),
            join_keys,
            "left",
        )
        .join(
            _aggregate_by_member_and_day(payments_df, snapshot_dates, payment_aggs),
            join_keys,
            "left",
        )
        .withColumns({"id": col("id_usuario"), "features": features})
        .select("id", "day", "fecha_registro", "fecha_fin", "renewed", "features")
    )


def _aggregate_by_member_and_day(
    df: DataFrame,
    snapshot_dates: list[date],
    build_aggs: Callable[[date], list[Column]],
) -> DataFrame:
    """Aggregate all snapshot dates in a single pass, then explode to one row per member and day."""
    snapshots = array(
        *(struct(lit(day).alias("day"), *build_aggs(day)) for day in snapshot_dates)
    )
    wide_df = df.groupBy("id_usuario").agg(snapshots.alias("snapshots"))
    return wide_df.select("id_usuario", inline("snapshots"))
