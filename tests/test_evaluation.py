"""Worked cases of factor evaluation, the store audit, the session index and next-day signals."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from panelforge.operators.joins import join_daily_panels

DAY, NEXT = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
VALUES = "factor string, symbol string, trade_date date, value double"


def _values(spark, *rows):
    return spark.createDataFrame([(f, s, d, v) for f, s, d, v in rows], VALUES)


def _returns(spark, day, by_symbol):
    return spark.createDataFrame([(s, day, r) for s, r in by_symbol.items()], "symbol string, trade_date date, ret double")


def _shuffles(spark, make):
    """Shuffles planned for ``make``'s frame when nothing is small enough to broadcast."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return make()._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_panels_joined_by_section_equal_a_plain_join(spark):
    values = _values(spark, ("f", "a", DAY, 1.0), ("g", "a", DAY, None), ("f", "b", DAY, 2.0), ("f", "a", NEXT, 3.0), (None, "a", DAY, 4.0))
    returns = _returns(spark, DAY, {"a": 0.1, "c": 0.2})
    want = sorted(map(str, join_daily_panels(values, returns).collect()))
    assert sorted(map(str, join_daily_panels(values, returns, section="factor").drop("part").collect())) == want
