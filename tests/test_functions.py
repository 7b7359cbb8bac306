from __future__ import annotations

from datetime import date

import pytest

from gymfold.functions.clock import format_time_of_day, report_day
from tests.support.compare import collect_values


def evaluate(spark, expression, inputs: list, data_type: str = "string") -> list:
    df = spark.createDataFrame(list(enumerate(inputs)), f"seq int, given {data_type}")
    return collect_values(df.withColumn("result", expression), "result")


def test_format_time_of_day_includes_seconds(spark):
    formatted = evaluate(spark, format_time_of_day("given"), [0, 3661, 86399], "int")
    assert formatted == ["00:00:00", "01:01:01", "23:59:59"]


def test_report_day_defaults_to_today():
    assert date.today() <= report_day(None) <= date.today()
    assert report_day(date(2020, 1, 1)) == date(2020, 1, 1)
