"""One report per built-in factor: ``(symbol, trade_date[, trade_time], value)``.

Each report computes its factor and the factor's prerequisites over the whole
input and returns the requested factor only.  Values are rounded to six
decimals at this boundary (``digits=None`` keeps full precision); nothing is
rounded inside a chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators.reshape import present
from panelforge.plans.compute import compute_wide
from panelforge.plans.minute import minute_factors
from panelforge.sources.market import MarketTables


def daily_factor_report(spark: SparkSession, data_dir: str, factor: str, digits: int | None = 6) -> DataFrame:
    """Rows and values of one daily factor over the whole input."""
    wide = compute_wide(MarketTables(spark, data_dir), [factor])
    (frame,) = wide.values()
    return present(frame.select("symbol", "trade_date", F.col(factor).alias("value")), digits)


def minute_factor_report(spark: SparkSession, data_dir: str, factor: str, digits: int | None = 6) -> DataFrame:
    frame = minute_factors(MarketTables(spark, data_dir))
    return present(frame.select("symbol", "trade_date", "trade_time", F.col(factor).alias("value")), digits)


def inter_day_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overnight return: (open - previous close) / previous close, 0 where undefined."""
    return daily_factor_report(spark, data_dir, "interDayReturn")


def inter_day_return_avg20(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_factor_report(spark, data_dir, "interDayReturn_avg20")


def inter_day_return_std20(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_factor_report(spark, data_dir, "interDayReturn_std20")


def inter_day_return_reverse(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_factor_report(spark, data_dir, "interDayReturnReverse")


def inter_day_return_reverse_avg20(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_factor_report(spark, data_dir, "interDayReturnReverse_avg20")


def inter_day_return_reverse_std20(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_factor_report(spark, data_dir, "interDayReturnReverse_std20")


def intra_day_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous day's (close - open) / close, 0 where undefined."""
    return daily_factor_report(spark, data_dir, "intraDayReturn")


def intra_day_return_avg20(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_factor_report(spark, data_dir, "intraDayReturn_avg20")


def intra_day_return_std20(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_factor_report(spark, data_dir, "intraDayReturn_std20")


def intra_day_return_reverse(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_factor_report(spark, data_dir, "intraDayReturnReverse")


def intra_day_return_reverse_avg20(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_factor_report(spark, data_dir, "intraDayReturnReverse_avg20")


def intra_day_return_reverse_std20(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_factor_report(spark, data_dir, "intraDayReturnReverse_std20")


def intra_day_turnover_rate_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-on-day turnover change on daily-bar rows, 0 where undefined."""
    return daily_factor_report(spark, data_dir, "intraDayTurnoverRateDiff")


def intra_day_turnover_rate_diff_avg20(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_factor_report(spark, data_dir, "intraDayTurnoverRateDiff_avg20")


def intra_day_turnover_rate_diff_std20(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_factor_report(spark, data_dir, "intraDayTurnoverRateDiff_std20")


def intra_day_turnover_rate_diff_reverse(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_factor_report(spark, data_dir, "intraDayTurnoverRateDiffReverse")


def intra_day_turnover_rate_diff_reverse_avg20(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_factor_report(spark, data_dir, "intraDayTurnoverRateDiffReverse_avg20")


def intra_day_turnover_rate_diff_reverse_std20(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_factor_report(spark, data_dir, "intraDayTurnoverRateDiffReverse_std20")


def day_over_bench_ret(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open-to-close return in excess of the benchmark's percent change."""
    return daily_factor_report(spark, data_dir, "dayOverBenchRet")


def risk_tr10(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-day relative true range, filled across symbols."""
    return daily_factor_report(spark, data_dir, "riskTR10")


def adj_risk_tr10(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_factor_report(spark, data_dir, "adjRiskTR10")


def risk_turnover_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turnover rate on daily-basics rows, filled by the date mean."""
    return daily_factor_report(spark, data_dir, "riskTurnoverRate")


def umr_tr10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-row sum of excess return times smoothed true range."""
    return daily_factor_report(spark, data_dir, "umrTR10")


def umr_turnover_rate10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-row sum of excess return times filled turnover on daily-bar rows."""
    return daily_factor_report(spark, data_dir, "umrTurnoverRate10")


def shio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session price speed over the volume tide, filled across the date's sessions."""
    return daily_factor_report(spark, data_dir, "shio")


def shio_avg20(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_factor_report(spark, data_dir, "shio_avg20")


def shio_std20(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_factor_report(spark, data_dir, "shio_std20")


def shio_strong(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tide slope on the stronger side of the volume peak."""
    return daily_factor_report(spark, data_dir, "shioStrong")


def shio_strong_avg20(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_factor_report(spark, data_dir, "shioStrong_avg20")


def shio_strong_std20(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_factor_report(spark, data_dir, "shioStrong_std20")


def shio_weak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tide slope on the weaker side of the volume peak."""
    return daily_factor_report(spark, data_dir, "shioWeak")


def shio_weak_avg20(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_factor_report(spark, data_dir, "shioWeak_avg20")


def shio_weak_std20(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_factor_report(spark, data_dir, "shioWeak_std20")


def var240_m120(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling normal 95% value at risk of the 240-bar return, per minute bar."""
    return minute_factor_report(spark, data_dir, "vaR240_m120")


def cvar240_m120(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling normal 95% expected shortfall of the 240-bar return, per minute bar."""
    return minute_factor_report(spark, data_dir, "cvaR240_m120")
