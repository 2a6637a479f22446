"""Reported values: rounding by plain arithmetic equals rounding by decimals; session vectors take no call per bar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelforge.functions import report_round
from panelforge.operators.intraday import session_tide


def test_plain_rounding_equals_decimal_rounding(spark):
    edges = [0.0, -0.0, 0.0000005, 1.0000005, -2.4999995, 0.1 + 0.2, 123456.7890125, 1e5, 3e8 + 0.1234565, 1e300, -1e-300, None]
    edges += [float("nan"), float("inf"), float("-inf")]
    made = spark.range(20_000).select(((F.rand(3) - 0.5) * F.pow(F.lit(10.0), F.col("id") % 14 - 4)).alias("x"))
    ties = spark.range(5_000).select(((F.col("id") * 2 + 1) / F.lit(2e6)).alias("x"))
    values = spark.createDataFrame([(e,) for e in edges], "x double").union(made).union(ties)
    for digits in (0, 6, 9):
        decimal = F.round(F.round("x", 12), digits) + F.lit(0.0)
        assert values.where(~report_round("x", digits).eqNullSafe(decimal)).count() == 0


def test_most_values_are_rounded_without_decimals(spark):
    plan = spark.range(1).select(report_round(F.col("id") / 7))._jdf.queryExecution().optimizedPlan().toString()
    assert "rint" in plan.lower()


def test_session_vectors_take_no_call_per_bar(spark):
    bars = spark.createDataFrame([("A.XA", dt.date(2024, 1, 2), t, 1.0 * t, 10.0 + t % 3) for t in range(9)], "symbol string, trade_date date, trade_time int, mvol double, close double")
    tide = session_tide(bars)
    assert "lambda" not in tide._jdf.queryExecution().optimizedPlan().toString()
    assert [(r.k, r.m, r.n) for r in tide.collect()] == [(8, 0, -1)]
