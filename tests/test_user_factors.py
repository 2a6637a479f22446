"""User factors in refreshes, and the errors of the registry."""

from __future__ import annotations

import datetime as dt

import pytest

from panelforge.jobs.user_factors import with_user_factors
from panelforge.plans.catalogue import ROW_STEP, Factor, Step
from panelforge.plans.compute import compute_long
from panelforge.plans.runs import refresh
from panelforge.session import fresh_folder
from panelforge.sources.factor_store import FactorStore
from panelforge.sources.market import MarketTables


def test_a_refresh_of_user_factors_equals_a_full_run(spark, tiny_dir):
    tables, catalogue = MarketTables(spark, tiny_dir), with_user_factors()
    names, start = ["earningsYield", "closingVolumeShare"], dt.date(2024, 12, 1)

    def values(rows):
        return {(r.factor, r.symbol, r.trade_date): r.value for r in rows.collect() if r.trade_date >= start}

    full = values(compute_long(tables, names, catalogue=catalogue))
    again = values(refresh(tables, FactorStore(spark, fresh_folder(spark, "user")), names, start, None, catalogue))
    assert full and {f for f, _, _ in full} == set(names)
    assert again.keys() == full.keys()
    assert all(again[k] == pytest.approx(full[k], rel=1e-12) for k in full)


def test_registry_refuses_clashes_and_unknown_measures(spark, tiny_dir):
    catalogue = with_user_factors()
    with pytest.raises(ValueError):
        catalogue.register_sessions("day", lambda bars: bars)
    with pytest.raises(ValueError):
        catalogue.register_preparation("closing", lambda bars: bars)
    catalogue.register(Factor("odd", "user", "day", (), (Step("odd", ROW_STEP, (), lambda: None),), needs=("stockBasic_none",)))
    with pytest.raises(KeyError):
        compute_long(MarketTables(spark, tiny_dir), ["odd"], catalogue=catalogue)
