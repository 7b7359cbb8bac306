"""Exact decimal totals for monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

MONEY_TOTAL_TYPE = "decimal(20,2)"


def coalesce_to_zero(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_TOTAL_TYPE``, replacing null with 0.00."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Aggregate amounts to their exact sum, or 0.00 if there are no non-null values."""
    return coalesce_to_zero(F.sum(amount))
