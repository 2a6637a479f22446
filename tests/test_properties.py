"""Laws the engine must keep, and checks on the physical plans it produces."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelforge.plans.catalogue import CATALOGUE, ENABLED_DAILY, Factor, ROW_STEP, Step, add_factors
from panelforge.plans.compute import compute_long, compute_wide
from panelforge.plans.runs import check_names, run_daily
from panelforge.session import fresh_folder
from panelforge.sources.factor_store import FactorStore
from panelforge.sources.market import MarketTables, clean_daily_bars, clean_minute_bars, read_raw


def as_map(df, value="value"):
    return {tuple(r[c] for c in df.columns if c != value): r[value] for r in df.collect()}


def test_catalogue_has_the_enabled_factors():
    assert len(ENABLED_DAILY) == 33
    assert CATALOGUE.closure(["interDayReturnReverse_std20"])[:2] == ["interDayReturn", "interDayReturn_avg20"]


def test_unknown_factor_names_raise():
    with pytest.raises(KeyError):
        check_names(["noSuchFactor"])
    with pytest.raises(ValueError):
        check_names(["vaR240_m120"])


def test_results_do_not_depend_on_other_requested_factors(spark, small_dir):
    tables = MarketTables(spark, small_dir)
    alone = as_map(compute_long(tables, ["umrTurnoverRate10"]))
    together = compute_long(tables, ["riskTurnoverRate", "umrTurnoverRate10", "intraDayTurnoverRateDiff"])
    together = as_map(together.where(F.col("factor") == "umrTurnoverRate10"))
    assert alone == together


def test_results_do_not_depend_on_partitioning(spark, tiny_dir):
    tables = MarketTables(spark, tiny_dir)
    before = as_map(compute_long(tables, ["interDayReturnReverse_avg20", "shio_std20"]))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = as_map(compute_long(tables, ["interDayReturnReverse_avg20", "shio_std20"]))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before.keys() == after.keys()
    assert all(abs((before[k] or 0) - (after[k] or 0)) < 1e-12 for k in before)


def test_clean_panels_are_unique_and_idempotent(spark, odd_dir):
    bars = clean_daily_bars(read_raw(spark, odd_dir, "stock_day_bar"))
    assert bars.count() == bars.select("symbol", "trade_date").distinct().count()
    raw = read_raw(spark, odd_dir, "stock_min_bar")
    once = clean_minute_bars(raw)
    twice = clean_minute_bars(raw.unionByName(raw))
    assert once.count() == once.select("symbol", "trade_date", "trade_time").distinct().count()
    assert sorted(once.collect()) == sorted(twice.collect())


def test_joins_keep_the_spine_rows(spark, odd_dir):
    tables = MarketTables(spark, odd_dir)
    frame = compute_wide(tables, ["umrTurnoverRate10", "intraDayTurnoverRateDiff"])["day"]
    assert frame.count() == tables.day_bars.count()


def test_store_upsert_merges_and_is_idempotent(spark):
    store = FactorStore(spark, fresh_folder(spark, "test_store"))
    schema = "symbol string, trade_date date, factor string, value double"
    d1, d2, d3 = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3)
    other = dt.date(2024, 4, 1)
    store.upsert(spark.createDataFrame([("A", d1, "f", 1.0), ("A", d2, "f", 2.0), ("A", other, "f", 9.0), ("A", d1, "g", 5.0)], schema))
    second = spark.createDataFrame([("A", d2, "f", None), ("A", d3, "f", 3.0)], schema)
    store.upsert(second)
    expected = {("A", d1, "f"): 1.0, ("A", d2, "f"): None, ("A", d3, "f"): 3.0, ("A", other, "f"): 9.0, ("A", d1, "g"): 5.0}
    assert as_map(store.read()) == expected
    store.upsert(second)
    assert as_map(store.read()) == expected
    assert as_map(store.read(["f"], d2, d3)) == {("A", d2, "f"): None, ("A", d3, "f"): 3.0}
    assert store.read(["nope"]).count() == 0


def test_store_rebuild_drops_earlier_rows(spark):
    store = FactorStore(spark, fresh_folder(spark, "test_store"))
    schema = "symbol string, trade_date date, factor string, value double"
    store.upsert(spark.createDataFrame([("A", dt.date(2020, 1, 1), "old", 1.0)], schema))
    store.rebuild(spark.createDataFrame([("B", dt.date(2021, 1, 1), "new", 2.0)], schema))
    assert as_map(store.read()) == {("B", dt.date(2021, 1, 1), "new"): 2.0}


def test_user_factor_can_read_built_in_factors(spark, tiny_dir):
    catalogue = CATALOGUE.copy()
    catalogue.register(
        Factor(
            "doubleOvernight", "user", "day", ("interDayReturn",),
            (Step("doubleOvernight", ROW_STEP, ("interDayReturn",), lambda: F.col("interDayReturn") * 2),),
        )
    )
    tables = MarketTables(spark, tiny_dir)
    out = compute_wide(tables, ["doubleOvernight", "interDayReturn"], catalogue=catalogue)["day"]
    assert out.where(F.col("doubleOvernight") != F.col("interDayReturn") * 2).count() == 0
    with pytest.raises(ValueError):
        catalogue.register(catalogue["interDayReturn"])


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_built_in_factors_stay_in_the_jvm(spark, tiny_dir):
    tables = MarketTables(spark, tiny_dir)
    for frame in compute_wide(tables).values():
        plan = _plan(frame)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_daily_chain_shuffles_a_bounded_number_of_times(spark, tiny_dir):
    tables = MarketTables(spark, tiny_dir)
    frame = compute_wide(tables, ["interDayReturnReverse_std20", "interDayReturnReverse_avg20"])["day"]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(frame)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Deduplication, then symbol, date, symbol, date for the chain.
    assert plan.count("Exchange hashpartitioning") <= 6


def test_scan_prunes_columns_and_pushes_dates(spark, tiny_dir):
    tables = MarketTables(spark, tiny_dir)
    frame = compute_wide(tables, ["interDayReturn"], dt.date(2024, 1, 1), dt.date(2024, 6, 30))["day"]
    plan = _plan(frame)
    assert "PushedFilters: [IsNotNull(TradeDate), GreaterThanOrEqual(TradeDate,2024-01-01)" in plan
    assert "ReadSchema: struct<symbol:string,TradeDate:date,open:double,close:double,recv_ts:timestamp>" in plan


def test_daily_run_writes_only_requested_factors(spark, tiny_dir):
    store = FactorStore(spark, fresh_folder(spark, "test_store"))
    run_daily(MarketTables(spark, tiny_dir), store, ["interDayReturn_avg20"])
    assert [r.factor for r in store.factors().collect()] == ["interDayReturn_avg20"]


def test_add_factors_on_a_prebuilt_frame(spark):
    rows = [("A", dt.date(2024, 1, d), 10.0 + d, 11.0 + d, 9.0, 10.5 + d) for d in range(1, 4)]
    bars = spark.createDataFrame(rows, "symbol string, trade_date date, open double, high double, low double, close double")
    out = add_factors(bars, ["riskTR10"]).orderBy("trade_date").collect()
    assert out[0].riskTR10 is None and out[1].riskTR10 is not None


def test_clean_tables_spread_a_month_over_ranges_of_keys(spark, tiny_dir):
    from panelforge.jobs.loading import monthly_layout

    keys = ["symbol", "trade_date", "trade_time"]
    laid_out = monthly_layout(clean_minute_bars(read_raw(spark, tiny_dir, "stock_min_bar")), keys)
    plan = _plan(laid_out)
    assert "rangepartitioning(month" in plan
    assert "trade_time" in plan.split("rangepartitioning(", 1)[1].split(")", 1)[0]


def test_fundamentals_are_deduplicated_once_for_two_spines(spark, tiny_dir):
    long = compute_long(MarketTables(spark, tiny_dir), ["intraDayTurnoverRateDiff", "riskTurnoverRate"])
    long.collect()
    assert "ReusedExchange" in _plan(long)


def test_tide_reduces_sessions_after_two_shuffles_of_the_minute_feed(spark, tiny_dir):
    from panelforge.plans.frames import session_frame

    frame = session_frame(MarketTables(spark, tiny_dir))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(frame)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # One shuffle by session serves de-duplication, the window and the reduction.
    assert len(exchanges) == 1
    assert "trade_date" in exchanges[0] and "trade_time" not in exchanges[0]


def test_no_task_gathers_the_rows_of_a_date(spark, tiny_dir):
    for name in ("shio", "interDayReturn_avg20", "interDayReturnReverse", "umrTR10", "riskTurnoverRate"):
        plan = _plan(compute_long(MarketTables(spark, tiny_dir), [name]))
        windows = [line for line in plan.splitlines() if "windowspecdefinition(" in line]
        assert not any("windowspecdefinition(trade_date" in line for line in windows), name


def test_one_run_of_date_means_shares_the_shuffles_of_the_minute_feed(spark, tiny_dir):
    tide = compute_long(MarketTables(spark, tiny_dir), ["shio"])
    tide.collect()
    assert "ReusedExchange" in _plan(tide)
