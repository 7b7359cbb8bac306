"""Run the models with the parameters used for the closing report pack.

The cut-offs are some months before the closing date, so that the predictions can be compared with
actual outcomes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gymfold.learning import backtests, demand, recommendation, renewal, segments
from gymfold.operators.joins import union_all
from gymfold.reports.closing import CLOSING_DAY
from gymfold.sources.database import Source

RENEWAL_CUTOFF = date(2025, 3, 31)
DEMAND_CUTOFF = date(2025, 4, 1)
RECOMMENDATION_CUTOFF = date(2025, 3, 1)


def predict_renewal(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the renewal probability of the members who were due in April."""
    return renewal.predict_renewal(spark, source, cutoff=RENEWAL_CUTOFF)


def forecast_session_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast bookings for the sessions from April onwards."""
    return demand.forecast_session_demand(spark, source, cutoff=DEMAND_CUTOFF)


def recommend_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Recommend three classes per member, based on the bookings made before March."""
    return recommendation.recommend_classes(spark, source, cutoff=RECOMMENDATION_CUTOFF)


def segment_members(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster the members into five segments as of the closing date."""
    return segments.segment_members(spark, source, as_of=CLOSING_DAY)


def model_backtests(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest the three predictive models against their naive baselines as of the closing date."""
    return union_all(
        [
            backtests.backtest_renewal(spark, source, cutoff=RENEWAL_CUTOFF),
            backtests.backtest_demand(
                spark, source, cutoff=DEMAND_CUTOFF, as_of=CLOSING_DAY
            ),
            backtests.backtest_recommendations(
                spark, source, cutoff=RECOMMENDATION_CUTOFF
            ),
        ]
    )
