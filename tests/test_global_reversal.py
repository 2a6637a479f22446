"""Reversal against the whole run's mean, the alternative to each date's mean."""

from __future__ import annotations

import datetime as dt

import pytest

from panelforge.plans.catalogue import TABLE_STEP, build_catalogue
from panelforge.plans.compute import compute_wide
from panelforge.sources.market import MarketTables


def test_global_scope_compares_with_the_overall_mean(spark, tiny_dir):
    catalogue = build_catalogue(reversal_scope="global")
    assert catalogue["interDayReturnReverse"].steps[0].kind == TABLE_STEP
    tables = MarketTables(spark, tiny_dir)
    names = ["interDayReturn_avg20", "interDayReturn_std20", "interDayReturnReverse"]
    rows = compute_wide(tables, names, catalogue=catalogue)["day"].collect()

    stds = [r.interDayReturn_std20 for r in rows if r.interDayReturn_std20 is not None]
    mean = sum(stds) / len(stds)
    raw = {}
    for r in rows:
        below = r.interDayReturn_std20 is not None and r.interDayReturn_std20 < mean - 1e-12 * abs(mean)
        raw[(r.symbol, r.trade_date)] = -r.interDayReturn_avg20 if below else 0.0
    # The fill only acts where -a is NULL, i.e. where the 20-row mean is missing.
    by_date = {}
    for (symbol, day), v in raw.items():
        if v is not None:
            by_date.setdefault(day, []).append(v)
    for r in rows:
        want = raw[(r.symbol, r.trade_date)]
        if want is None and by_date.get(r.trade_date):
            want = sum(by_date[r.trade_date]) / len(by_date[r.trade_date])
        got = r.interDayReturnReverse
        assert (got is None and want is None) or abs(got - want) < 1e-12, (r.symbol, r.trade_date)
