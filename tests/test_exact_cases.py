"""Small hand-checked cases for the operators and factor formulas."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelforge.functions import clip_values, normal_cvar_multiplier, normal_var_multiplier, safe_ratio
from panelforge.operators.cross_section import conditional_reversal, cross_section_fill, with_date_means
from panelforge.operators.intraday import bar_vwap, session_smoothed_volume, session_tide
from panelforge.operators.joins import join_first_match, nulls_last
from panelforge.operators.risk import rolling_var_cvar, tail_risk
from panelforge.operators.timeseries import rolling_mean, rolling_std, rolling_sum
from panelforge.plans.catalogue import add_factors

D0 = dt.date(2024, 1, 1)


def day(i: int) -> dt.date:
    return D0 + dt.timedelta(days=i)


def close_to(a, b, tol=1e-12):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_normal_multipliers():
    assert close_to(normal_var_multiplier(0.95), 1.6448536269514722, 1e-12)
    assert close_to(normal_cvar_multiplier(0.95), 2.0627128075074257, 1e-12)


@pytest.mark.parametrize(
    "how, expected",
    [
        (rolling_sum, [None, None, 6.0, 5.0, 8.0]),
        (rolling_mean, [None, None, 2.0, 2.5, 4.0]),
        (rolling_std, [None, None, 1.0, math.sqrt(0.5), math.sqrt(2.0)]),
    ],
)
def test_rolling_three_rows(spark, how, expected):
    rows = [("A", day(i), v) for i, v in enumerate([1.0, 2.0, 3.0, None, 5.0])]
    df = spark.createDataFrame(rows, "symbol string, trade_date date, x double")
    got = [r.v for r in df.select("trade_date", how("x", 3).alias("v")).orderBy("trade_date").collect()]
    assert all(close_to(a, b) for a, b in zip(got, expected)), got


def test_cross_section_fill(spark):
    rows = [("A", day(0), 1.0), ("B", day(0), None), ("C", day(0), 3.0), ("A", day(1), None), ("B", day(1), None)]
    df = spark.createDataFrame(rows, "symbol string, trade_date date, x double")
    got = {(r.symbol, r.trade_date): r.v for r in with_date_means(df, ["x"]).select("symbol", "trade_date", cross_section_fill("x").alias("v")).collect()}
    assert got[("B", day(0))] == 2.0 and got[("A", day(0))] == 1.0 and got[("C", day(0))] == 3.0
    assert got[("A", day(1))] is None and got[("B", day(1))] is None


def test_conditional_reversal_with_a_tie(spark):
    rows = [("A", day(0), 1.0, 0.1), ("B", day(0), 2.0, 0.2), ("C", day(0), 3.0, 0.3)]
    df = spark.createDataFrame(rows, "symbol string, trade_date date, a double, b double")
    got = dict(with_date_means(df, ["b"]).select("symbol", conditional_reversal("a", "b").alias("v")).collect())
    assert got == {"A": -1.0, "B": 0.0, "C": 0.0}


def _two_bars(spark):
    rows = [("S", day(0), 10.0, 12.0, 9.0, 11.0, 100), ("S", day(1), 13.0, 14.0, 12.0, 14.0, 100)]
    return spark.createDataFrame(rows, "symbol string, trade_date date, open double, high double, low double, close double, volume bigint")


def test_daily_formulas(spark):
    bars = _two_bars(spark).withColumn("pct_chg", F.when(F.col("trade_date") == day(0), F.lit(2.0)))
    out = add_factors(bars, ["interDayReturn", "intraDayReturn", "riskTR10", "dayOverBenchRet"])
    got = [r.asDict() for r in out.orderBy("trade_date").collect()]
    assert close_to(got[0]["interDayReturn"], 0.0) and close_to(got[1]["interDayReturn"], 2 / 11)
    assert close_to(got[0]["intraDayReturn"], 0.0) and close_to(got[1]["intraDayReturn"], 1 / 11)
    assert got[0]["riskTR10"] is None and close_to(got[1]["riskTR10"], 3 / 11)
    assert close_to(got[0]["dayOverBenchRet"], 0.08) and close_to(got[1]["dayOverBenchRet"], 0.0)


def test_bar_vwap(spark):
    df = spark.createDataFrame([(50.0, 4), (0.0, 0), (None, 3)], "amount double, volume bigint")
    assert [r.v for r in df.select(bar_vwap().alias("v")).collect()] == [12.5, 0.0, 0.0]


def test_clipped_return_with_lag_one(spark):
    rows = [("S", day(0), 60000 * (i + 1), c) for i, c in enumerate([1.0, 1000.0, 1.0])]
    bars = spark.createDataFrame(rows, "symbol string, trade_date date, trade_time int, close double")
    out = tail_risk(bars, lag=1, rows=3).orderBy("trade_time").collect()
    assert [r.ret for r in out] == [0.0, 0.99, -0.99]


def test_rolling_var_and_cvar(spark):
    rows = [("S", i, r) for i, r in enumerate([-0.01, 0.0, 0.01])]
    df = spark.createDataFrame(rows, "symbol string, pos int, r double")
    w = Window.partitionBy("symbol").orderBy("pos")
    var, cvar = rolling_var_cvar("r", w, 120)
    got = df.select("pos", var.alias("var"), cvar.alias("cvar")).orderBy("pos").collect()
    assert got[0].var is None and got[0].cvar is None
    assert round(got[-1].var, 6) == 0.016449 and round(got[-1].cvar, 6) == 0.020627


def test_tail_risk_chunks_equal_one_window(spark):
    rows = [("S", day(i // 50), 60000 * (i % 50), 10.0 + math.sin(i) + i / 100) for i in range(900)]
    bars = spark.createDataFrame(rows, "symbol string, trade_date date, trade_time int, close double")
    chunked = {(r.trade_date, r.trade_time): r.var for r in tail_risk(bars, chunk_rows=400).collect()}
    whole = {(r.trade_date, r.trade_time): r.var for r in tail_risk(bars, chunk_rows=100000).collect()}
    assert chunked.keys() == whole.keys()
    assert all(close_to(chunked[k], whole[k], 1e-9) for k in whole)


def test_first_match_join(spark):
    left = spark.createDataFrame([("A",), ("B",)], "symbol string")
    right = spark.createDataFrame([("A", 2.0, 1.0), ("A", 1.0, None), ("A", None, 0.5)], "symbol string, t double, pe double")
    got = sorted(join_first_match(left, right, ["symbol"], [*nulls_last("t"), *nulls_last("pe")]).collect())
    assert [tuple(r) for r in got] == [("A", 1.0, None), ("B", None, None)]


VOLUMES = [1, 1, 1, 2, 3, 4, 5, 9, 5, 4, 3, 2, 1, 1, 1, 1, 1, 1, 1, 1]
CLOSES = [10, 8, 9, 10, 11, 12, 13, 14, 13, 12, 11, 10, 9, 11, 12, 16, 15, 14, 13, 12]


def _session(spark, closes, volumes, shift=4):
    rows = [("S", D0, 60000 * i, float(c), v) for i, (c, v) in enumerate(zip(closes, volumes))]
    bars = spark.createDataFrame(rows, "symbol string, trade_date date, trade_time int, close double, volume bigint")
    return bars.withColumn("mvol", session_smoothed_volume("volume", 9, shift))


def test_smoothed_volume(spark):
    got = [r.mvol for r in _session(spark, CLOSES, VOLUMES).orderBy("trade_time").collect()]
    assert got == [None] * 12 + [31, 34, 36, 37, 36, 34, 31, 27]


@pytest.mark.parametrize(
    "closes, volumes, shift, absolute, kmn, values",
    [
        (CLOSES, VOLUMES, 4, False, (15, 1, 3), (1 / 8, 1 / 32, 1 / 32)),
        (CLOSES[:12] + [7] + CLOSES[13:], VOLUMES, 4, False, (15, 12, 3), (-1 / 21, 1 / 32, 3 / 7)),
        (CLOSES, VOLUMES, -4, True, (7, 1, 12), (1 / 88, 1 / 8, -1 / 14)),
        (CLOSES[:13], VOLUMES[:13], 4, False, (12, 1, -1), (None, None, None)),
        (CLOSES[:12], VOLUMES[:12], 4, False, (-1, -1, -1), (None, None, None)),
    ],
)
def test_tide_worked_cases(spark, closes, volumes, shift, absolute, kmn, values):
    row = session_tide(_session(spark, closes, volumes, shift), absolute_trough=absolute).collect()[0]
    n_expected = kmn[2] - kmn[0] - 1 if absolute and kmn[2] >= 0 else kmn[2]
    assert (row.k, row.m, row.n) == (kmn[0], kmn[1], n_expected)
    for got, want in zip((row.tide_full, row.tide_strong, row.tide_weak), values):
        assert close_to(got, want), (got, want)


def test_clip_and_ratio(spark):
    df = spark.createDataFrame([(5.0, 0.0), (-5.0, 2.0), (None, 1.0)], "a double, b double")
    got = df.select(clip_values("a", -1, 1).alias("c"), safe_ratio("a", "b").alias("r")).collect()
    assert [r.c for r in got] == [1.0, -1.0, None]
    assert [r.r for r in got] == [None, -2.5, None]


def test_chains_with_several_date_means_write_no_factor_columns(spark, monkeypatch):
    """The inputs are written once, and of the factors only their date means."""
    written = []

    def record(frame, purpose):
        written.append((purpose, frame.columns))
        return frame

    monkeypatch.setattr("panelforge.plans.catalogue.staged", record)
    monkeypatch.setattr("panelforge.operators.cross_section.staged", record)
    bars = spark.createDataFrame([("a", dt.date(2024, 1, 2), 1.0, 2.0)], "symbol string, trade_date date, open double, close double")
    out = add_factors(bars, ["interDayReturnReverse_std20"])
    assert out.count() == 1
    assert written[0] == ("factor-inputs", bars.columns)
    assert len(written) > 2 and {purpose for purpose, _ in written[1:]} == {"date-means"}
