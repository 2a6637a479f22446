"""Families of user factors: against their SQL, in refreshes, and on small made-up tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from panelforge.plans.catalogue import CATALOGUE, ROW_STEP, Factor, Step, rolled_factor
from panelforge.plans.compute import compute_long
from panelforge.plans.frames import day_frame
from panelforge.plans.runs import refresh
from panelforge.session import fresh_folder
from panelforge.sources.catalog import user_source
from panelforge.sources.factor_store import FactorStore
from panelforge.sources.market import MarketTables


def close_to(a, b):
    return (a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9))


def values(rows, since=dt.date(1900, 1, 1)):
    return {tuple(r)[:-1]: r.value for r in rows.collect() if r.trade_date >= since}


def test_a_chain_may_cross_tables_more_than_once(spark, small_dir):
    """Sessions read a daily factor, and daily bars read what the sessions make of it."""
    catalogue = CATALOGUE.copy()
    scaled = Step("tideRisk", ROW_STEP, ("shio_avg20", "adjRiskTR10"), lambda: F.coalesce("shio_avg20", F.lit(0.0)) + F.col("adjRiskTR10"))
    catalogue.register(Factor("tideRisk", "mixed", "session", ("shio_avg20", "adjRiskTR10"), (scaled,)))
    catalogue.register(rolled_factor("tideRisk_sum5", "tideRisk", 5, "sum", "mixed", "session"))
    back = Step("tideRiskNow", ROW_STEP, ("tideRisk_sum5", "riskTR10"), lambda: F.col("tideRisk_sum5") - F.col("riskTR10"))
    catalogue.register(Factor("tideRiskNow", "mixed", "day", ("tideRisk_sum5", "riskTR10"), (back,)))
    tables, start = MarketTables(spark, small_dir), dt.date(2024, 12, 16)
    full = values(compute_long(tables, ["tideRiskNow"], catalogue=catalogue), start)
    again = values(refresh(tables, FactorStore(spark, fresh_folder(spark, "mixed")), ["tideRiskNow"], start, None, catalogue))
    assert any(v is not None for v in full.values())
    assert again.keys() == full.keys()
    assert all(close_to(again[k], full[k]) for k in full)


def test_dependencies_that_make_no_sense_are_refused(spark, tiny_dir):
    catalogue, tables = CATALOGUE.copy(), MarketTables(spark, tiny_dir)
    catalogue.register(Factor("a", "x", "day", ("b",), (Step("a", ROW_STEP, ("b",), lambda: F.col("b")),)))
    catalogue.register(Factor("b", "x", "session", ("a",), (Step("b", ROW_STEP, ("a",), lambda: F.col("a")),)))
    with pytest.raises(ValueError, match="cycle"):
        compute_long(tables, ["a"], catalogue=catalogue)
    catalogue.register(Factor("c", "x", "day", ("vaR240_m120",), (Step("c", ROW_STEP, (), lambda: F.col("vaR240_m120")),)))
    with pytest.raises(ValueError, match="minute"):
        compute_long(tables, ["c"], catalogue=catalogue)


def test_sources_join_on_their_keys_and_keep_every_row(spark, tiny_dir):
    tables = MarketTables(spark, tiny_dir)
    names = [r.symbol for r in tables.stock_info.limit(2).collect()]
    ratings = spark.createDataFrame([(names[0], 3.0), (names[0], 2.0), (names[0], None), (names[1], 5.0)], "symbol string, score double")
    catalogue = CATALOGUE.copy()
    catalogue.register_source(user_source("rating", ["symbol"], ["score"], lambda t: ratings))
    frame = day_frame(tables, needs=["rating_score", "stockInfo_industry", "pct_chg"], sources=catalogue.sources)
    assert frame.count() == tables.day_bars.count()
    scores = {r.symbol: r.rating_score for r in frame.select("symbol", "rating_score").distinct().collect()}
    assert scores.pop(names[0]) == 2.0 and scores.pop(names[1]) == 5.0 and set(scores.values()) <= {None}
    with pytest.raises(KeyError):
        day_frame(tables, needs=["rating_colour"], sources=catalogue.sources)
    with pytest.raises(KeyError):
        day_frame(tables, needs=["rating_score"])
    with pytest.raises(ValueError):
        catalogue.register_source(user_source("rating", ["symbol"], ["other"], lambda t: ratings))
    with pytest.raises(ValueError):
        catalogue.register_source(user_source("pages", ["url"], ["size"], lambda t: ratings))
