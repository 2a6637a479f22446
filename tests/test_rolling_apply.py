"""Trailing reductions across sessions, in small chunks, equal a whole-series rolling window."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from panelforge.operators.risk import (
    rolling_apply,
    rolling_apply_pandas,
    rolling_stat_across_sessions,
    sorted_median,
)
from panelforge.sources.market import MarketTables

KEYS = ["symbol", "trade_date", "trade_time"]


def whole_series(bars_pdf: pd.DataFrame, rows: int, min_periods: int, how: str) -> dict:
    out = {}
    for _, g in bars_pdf.sort_values(KEYS).groupby("symbol", sort=False):
        rolled = getattr(g["close"].astype("float64").rolling(rows, min_periods=min_periods), how)()
        for key, v in zip(g[KEYS].itertuples(index=False, name=None), rolled):
            out[key] = None if pd.isna(v) else float(v)
    return out


def as_map(df, column):
    return {(r.symbol, r.trade_date, r.trade_time): r[column] for r in df.collect()}


def close_enough(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, abs_tol=1e-9))


def test_three_ways_of_a_rolling_median_agree_with_pandas(spark, odd_dir):
    bars = MarketTables(spark, odd_dir).minute_bars.select(*KEYS, "close")
    want = whole_series(bars.toPandas(), 60, 30, "median")

    @pandas_udf("double")
    def median_udf(v: pd.Series) -> float:
        return float(v.median())

    jvm = rolling_apply(
        bars, "close", F.collect_list, 60, 30, "med", finish=sorted_median, chunk_rows=100
    )
    udf = rolling_apply(bars, "close", median_udf, 60, 30, "med", chunk_rows=100)
    arrow = rolling_apply_pandas(bars, "close", lambda r: r.median(), 60, 30, "med", chunk_rows=100)
    for result in (jvm, udf, arrow):
        got = as_map(result, "med")
        assert got.keys() == want.keys()
        assert all(close_enough(got[k], want[k]) for k in want)


def test_rolling_stats_across_chunk_boundaries(spark, odd_dir):
    bars = MarketTables(spark, odd_dir).minute_bars.select(*KEYS, "close")
    pdf = bars.toPandas()
    got = rolling_stat_across_sessions(
        bars, "close", 25, {"mean25": F.avg, "max25": F.max}, chunk_rows=64
    ).collect()
    means, maxes = whole_series(pdf, 25, 1, "mean"), whole_series(pdf, 25, 1, "max")
    assert len(got) == len(means)
    for r in got:
        key = (r.symbol, r.trade_date, r.trade_time)
        assert close_enough(r.mean25, means[key]) and close_enough(r.max25, maxes[key])
