"""Every report compared with its plain-SQL statement, run on DuckDB over the same raw tables."""

from __future__ import annotations

import datetime as dt

import pytest

from panelforge.jobs import factor_reports, factor_sql, loading, operator_reports, operator_sql, store_jobs, user_factors

FACTOR_REPORTS = list(factor_sql.DAY_FACTOR_SQL) + list(factor_sql.TIDE_FACTOR_SQL) + ["var240_m120", "cvar240_m120"]
OPERATOR_REPORTS = [
    "project_indicators", "filter_date_range", "to_long_format", "bar_vwap", "clipped_return", "join_daily_panels",
    "join_minute_daily", "join_benchmark", "join_minute_panels", "join_static", "join_chain", "join_first_match",
    "trading_day_add", "extend_next_trading_day", "latest_per_symbol", "ordered_output", "union_factors",
    "custom_factor", "family_prepare", "custom_session_aggregate", "rolling_apply", "session_smoothed_volume",
    "session_peak", "session_troughs", "session_tide_slopes", "previous_value", "shift_rows", "rolling_sum", "rolling_mean", "rolling_std",
    "cross_section_fill", "conditional_reversal", "join_factors",
]
LOAD_REPORTS = ["load_daily_bars", "load_minute_bars", "load_daily_basic", "load_benchmark_index", "quarantine_report"]
STORE_JOBS = [
    "tide_factor_run", "store_rebuild", "store_upsert", "factor_panel_wide", "minute_factor_run",
    "minute_factor_refresh", "factor_coverage", "minute_late_bar_reprocess",
    "earnings_yield", "closing_volume_share",
]


def report_and_sql(name: str):
    for module in (factor_reports, operator_reports, loading, store_jobs, user_factors):
        if hasattr(module, name):
            fn = getattr(module, name)
            break
    sql = (
        factor_sql.DAY_FACTOR_SQL.get(name)
        or factor_sql.TIDE_FACTOR_SQL.get(name)
        or getattr(factor_sql, f"{name.upper()}_SQL", None)
        or getattr(operator_sql, f"{name.upper()}_SQL", None)
        or getattr(user_factors, f"{name.upper()}_SQL")
    )
    return fn, sql


def normalise(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    return v


def sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same(spark, duck, folder: str, name: str):
    fn, sql = report_and_sql(name)
    df = fn(spark, folder)
    ours = sorted((tuple(normalise(x) for x in r) for r in df.collect()), key=sort_key)
    con = duck(folder)
    theirs_raw = con.execute(sql).fetchall()
    assert df.columns == [d[0] for d in con.description]
    theirs = sorted((tuple(normalise(x) for x in r) for r in theirs_raw), key=sort_key)
    assert len(ours) == len(theirs)
    assert ours == theirs


@pytest.mark.parametrize("name", FACTOR_REPORTS + OPERATOR_REPORTS + LOAD_REPORTS)
def test_report_matches_sql_on_tiny_sample(spark, duck, tiny_dir, name):
    assert_same(spark, duck, tiny_dir, name)


@pytest.mark.parametrize(
    "name",
    ["quarantine_report", "inter_day_return_reverse_std20", "intra_day_turnover_rate_diff_reverse", "umr_turnover_rate10", "shio_strong",
     "var240_m120", "load_minute_bars", "load_daily_basic", "join_first_match", "custom_session_aggregate",
     "rolling_apply", "extend_next_trading_day", "session_tide_slopes", "clipped_return"],
)
def test_report_matches_sql_on_odd_rows(spark, duck, odd_dir, name):
    assert_same(spark, duck, odd_dir, name)


@pytest.mark.parametrize("name", STORE_JOBS)
def test_store_job_matches_sql(spark, duck, tiny_dir, name):
    assert_same(spark, duck, tiny_dir, name)


def test_ordered_output_is_sorted(spark, tiny_dir):
    rows = operator_reports.ordered_output(spark, tiny_dir).collect()
    keys = [(r.trade_date, r.symbol) for r in rows]
    assert keys == sorted(keys)


def test_factor_preview_rows_come_from_the_factors(spark, tiny_dir):
    preview = operator_reports.factor_preview(spark, tiny_dir).collect()
    full = {
        (r.factor, r.symbol, r.trade_date): r.value
        for r in operator_reports.union_factors(spark, tiny_dir).collect()
    }
    full.update({("riskTR10", r.symbol, r.trade_date): r.value for r in factor_reports.risk_tr10(spark, tiny_dir).collect()})
    counts = {}
    for r in preview:
        assert full[(r.factor, r.symbol, r.trade_date)] == r.value
        counts[r.factor] = counts.get(r.factor, 0) + 1
    assert counts == {"interDayReturn": 10, "riskTR10": 10, "riskTurnoverRate": 10}


@pytest.mark.parametrize(
    "name",
    ["minute_factor_refresh", "minute_late_bar_reprocess", "daily_factor_run", "refresh_with_lookback", "factor_coverage",
     "earnings_yield", "closing_volume_share"],
)
def test_store_job_matches_sql_on_odd_rows(spark, duck, odd_dir, name):
    assert_same(spark, duck, odd_dir, name)
