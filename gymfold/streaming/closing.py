"""The streaming counterpart of the closing report pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gymfold.reports.closing import CLOSING_DAY
from gymfold.sources.database import Source
from gymfold.streaming import totals


def stream_membership_status(spark: SparkSession, source: Source) -> DataFrame:
    """Stream subscriptions to compute each member's expiry date and status on the closing day."""
    return totals.stream_membership_status(spark, source, as_of=CLOSING_DAY)
