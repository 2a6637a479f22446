"""Plain-SQL statements of the load, operator and store reports.

They run on DuckDB over the raw feeds registered as views under their table
names and state independently what each report returns.  Computed doubles
end snapped to 12 decimals and rounded to 6 in decimal arithmetic, as the
reports do; values carried unchanged from the input are not rounded.
"""

from __future__ import annotations

from panelforge.jobs.factor_sql import (
    CLEAN_TABLES,
    DAY_BASE,
    DAY_CHAIN,
    DAY_FACTOR_CTES,
    MINUTE_RISK,
    SESSION_CHAIN,
    TIDE_CHAIN,
    TIDE_FACTOR_CTES,
)

ALL_CTES = f"{CLEAN_TABLES},\n{DAY_BASE},\n{DAY_CHAIN},\n{SESSION_CHAIN},\n{TIDE_CHAIN},\n{MINUTE_RISK}"


def r6(x: str) -> str:
    """Round a double expression like the reports do."""
    return f"CAST(round(CAST({x} AS DECIMAL(38, 12)), 6) AS DOUBLE) + 0e0"


def with_tables(body: str) -> str:
    """``body`` with the clean tables and factor chains in front as named queries."""
    return f"WITH {ALL_CTES}\n{body}"


# Stored factor name -> CTE of the factor chains holding (symbol, trade_date, v).
FACTOR_CTES = {
    "interDayReturn": DAY_FACTOR_CTES["inter_day_return"],
    "interDayReturn_avg20": DAY_FACTOR_CTES["inter_day_return_avg20"],
    "interDayReturn_std20": DAY_FACTOR_CTES["inter_day_return_std20"],
    "interDayReturnReverse": DAY_FACTOR_CTES["inter_day_return_reverse"],
    "interDayReturnReverse_avg20": DAY_FACTOR_CTES["inter_day_return_reverse_avg20"],
    "interDayReturnReverse_std20": DAY_FACTOR_CTES["inter_day_return_reverse_std20"],
    "intraDayReturn": DAY_FACTOR_CTES["intra_day_return"],
    "intraDayReturn_avg20": DAY_FACTOR_CTES["intra_day_return_avg20"],
    "intraDayReturn_std20": DAY_FACTOR_CTES["intra_day_return_std20"],
    "intraDayReturnReverse": DAY_FACTOR_CTES["intra_day_return_reverse"],
    "intraDayReturnReverse_avg20": DAY_FACTOR_CTES["intra_day_return_reverse_avg20"],
    "intraDayReturnReverse_std20": DAY_FACTOR_CTES["intra_day_return_reverse_std20"],
    "intraDayTurnoverRateDiff": DAY_FACTOR_CTES["intra_day_turnover_rate_diff"],
    "intraDayTurnoverRateDiff_avg20": DAY_FACTOR_CTES["intra_day_turnover_rate_diff_avg20"],
    "intraDayTurnoverRateDiff_std20": DAY_FACTOR_CTES["intra_day_turnover_rate_diff_std20"],
    "intraDayTurnoverRateDiffReverse": DAY_FACTOR_CTES["intra_day_turnover_rate_diff_reverse"],
    "intraDayTurnoverRateDiffReverse_avg20": DAY_FACTOR_CTES["intra_day_turnover_rate_diff_reverse_avg20"],
    "intraDayTurnoverRateDiffReverse_std20": DAY_FACTOR_CTES["intra_day_turnover_rate_diff_reverse_std20"],
    "dayOverBenchRet": DAY_FACTOR_CTES["day_over_bench_ret"],
    "riskTR10": DAY_FACTOR_CTES["risk_tr10"],
    "adjRiskTR10": DAY_FACTOR_CTES["adj_risk_tr10"],
    "riskTurnoverRate": DAY_FACTOR_CTES["risk_turnover_rate"],
    "umrTR10": DAY_FACTOR_CTES["umr_tr10"],
    "umrTurnoverRate10": DAY_FACTOR_CTES["umr_turnover_rate10"],
    "shio": TIDE_FACTOR_CTES["shio"],
    "shioStrong": TIDE_FACTOR_CTES["shio_strong"],
    "shioWeak": TIDE_FACTOR_CTES["shio_weak"],
    "shio_avg20": TIDE_FACTOR_CTES["shio_avg20"],
    "shio_std20": TIDE_FACTOR_CTES["shio_std20"],
    "shioStrong_avg20": TIDE_FACTOR_CTES["shio_strong_avg20"],
    "shioStrong_std20": TIDE_FACTOR_CTES["shio_strong_std20"],
    "shioWeak_avg20": TIDE_FACTOR_CTES["shio_weak_avg20"],
    "shioWeak_std20": TIDE_FACTOR_CTES["shio_weak_std20"],
}


def long_rows(names, where: str = "TRUE") -> str:
    """UNION ALL of the named factors as (symbol, trade_date, factor, value)."""
    parts = [
        f"SELECT symbol, trade_date, '{n}' AS factor, {r6('v')} AS value FROM {FACTOR_CTES[n]} WHERE {where}"
        for n in names
    ]
    return "\nUNION ALL\n".join(parts)


def exact_rows(names) -> str:
    """Like :func:`long_rows`, with unrounded values."""
    return "\nUNION ALL\n".join(f"SELECT symbol, trade_date, '{n}' AS factor, v AS value FROM {FACTOR_CTES[n]}" for n in names)


ALL_DAILY = list(FACTOR_CTES)
TIDE_NAMES = ["shio", "shioStrong", "shioWeak", "shio_avg20", "shio_std20", "shioStrong_avg20",
              "shioStrong_std20", "shioWeak_avg20", "shioWeak_std20"]

LOAD_DAILY_BARS_SQL = with_tables(
    f"SELECT symbol, trade_date, open AS open, high AS high, low AS low, "
    f"close AS close, volume, amount AS amount, recv_ts FROM day_bars"
)
LOAD_MINUTE_BARS_SQL = with_tables(
    f"SELECT symbol, trade_date, trade_time, open AS open, high AS high, low AS low, "
    f"close AS close, volume, amount AS amount, recv_ts FROM minute_bars"
)
BASIC_COLUMNS = ["turnover_rate", "turnover_rate_f", "volume_ratio", "pe", "pe_ttm", "pb", "ps", "ps_ttm",
                 "dv_ratio", "dv_ttm", "total_share", "float_share", "free_share", "total_mv", "circ_mv"]
LOAD_DAILY_BASIC_SQL = with_tables(
    "SELECT symbol, trade_date, " + ", ".join(BASIC_COLUMNS) + " FROM basics"
)
LOAD_BENCHMARK_INDEX_SQL = with_tables(
    "SELECT trade_date, open, high, low, close, pct_chg, pre_close, volume, amount FROM bench"
)

PROJECT_INDICATORS_SQL = with_tables(
    f"SELECT symbol, trade_date, open AS stockDayKBar_open, close AS stockDayKBar_close, "
    "volume AS stockDayKBar_volume FROM day_bars"
)
FILTER_DATE_RANGE_SQL = with_tables(
    f"SELECT symbol, trade_date, open AS open, high AS high, low AS low, "
    f"close AS close, volume, amount AS amount FROM day_bars "
    "WHERE trade_date BETWEEN DATE '2021-01-01' AND DATE '2021-12-31'"
)
TO_LONG_FORMAT_SQL = with_tables(long_rows(["interDayReturn", "intraDayReturn"]))
BAR_VWAP_SQL = with_tables(
    f"SELECT symbol, trade_date, trade_time, {r6('coalesce(amount / NULLIF(volume, 0), 0e0)')} AS vwap FROM minute_bars"
)
JOIN_DAILY_PANELS_SQL = with_tables(
    f"SELECT b.symbol, b.trade_date, b.close AS close, s.turnover_rate AS turnover_rate, "
    f"s.pe AS pe FROM day_bars b LEFT JOIN basics s ON s.symbol = b.symbol AND s.trade_date = b.trade_date"
)
JOIN_MINUTE_DAILY_SQL = with_tables(
    f"SELECT m.symbol, m.trade_date, m.trade_time, m.close AS close, d.open AS day_open, "
    f"d.close AS day_close FROM minute_bars m "
    "LEFT JOIN day_bars d ON d.symbol = m.symbol AND d.trade_date = m.trade_date"
)
JOIN_BENCHMARK_SQL = with_tables(
    f"SELECT b.symbol, b.trade_date, b.close AS close, i.pct_chg AS pct_chg "
    "FROM day_bars b LEFT JOIN bench i ON i.trade_date = b.trade_date"
)
JOIN_MINUTE_PANELS_SQL = with_tables(
    f"SELECT m.symbol, m.trade_date, m.trade_time, m.close AS close, "
    f"{r6('1.6448536269514722e0 * r.sd - r.mu')} AS var_value FROM minute_bars m LEFT JOIN risk r "
    "ON r.symbol = m.symbol AND r.trade_date = m.trade_date AND r.trade_time = m.trade_time "
    "AND r.trade_time % 300000 = 0"
)
JOIN_STATIC_SQL = with_tables(
    f"SELECT b.symbol, b.trade_date, b.close AS close, i.exchange, i.board, i.industry FROM day_bars b "
    "LEFT JOIN (SELECT * FROM (SELECT upper(trim(symbol)) AS symbol, exchange, board, industry, "
    "row_number() OVER (PARTITION BY upper(trim(symbol)) ORDER BY (symbol <> upper(trim(symbol)))) AS rk "
    "FROM stock_info) t WHERE rk = 1) i ON i.symbol = b.symbol"
)
JOIN_CHAIN_SQL = with_tables(
    f"SELECT b.symbol, b.trade_date, b.close AS close, i.pct_chg AS pct_chg, "
    f"s.turnover_rate AS turnover_rate FROM day_bars b LEFT JOIN bench i ON i.trade_date = b.trade_date "
    "LEFT JOIN basics s ON s.symbol = b.symbol AND s.trade_date = b.trade_date"
)
JOIN_FIRST_MATCH_SQL = with_tables(
    f"SELECT b.symbol, b.trade_date, f.turnover_rate AS turnover_rate, f.pe AS pe FROM day_bars b "
    "LEFT JOIN (SELECT * FROM (SELECT upper(trim(ts_code)) AS symbol, trade_date, turnover_rate, pe, "
    "row_number() OVER (PARTITION BY upper(trim(ts_code)), trade_date "
    "ORDER BY turnover_rate ASC NULLS LAST, pe ASC NULLS LAST) AS rk FROM stock_daily_basic) t WHERE rk = 1) f "
    "ON f.symbol = b.symbol AND f.trade_date = b.trade_date"
)

CALENDAR_CTES = """
cal AS (
  SELECT cal_date, coalesce(is_open, false) AS is_open,
         sum(CASE WHEN coalesce(is_open, false) THEN 1 ELSE 0 END) OVER (ORDER BY cal_date) AS num
  FROM trade_calendar WHERE upper(trim(exchange)) = 'XA'),
open_days AS (SELECT num, cal_date AS trading_date FROM cal WHERE is_open)
"""

TRADING_DAY_ADD_SQL = with_tables(
    f""", {CALENDAR_CTES.strip()},
dates AS (SELECT trade_date AS from_date FROM day_bars
          UNION SELECT cal_date FROM trade_calendar WHERE cal_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
steps AS (SELECT from_date, n FROM dates, (VALUES (1), (3)) v(n))
SELECT s.from_date, CAST(s.n AS INTEGER) AS n, o.trading_date AS result
FROM steps s LEFT JOIN cal c ON c.cal_date = s.from_date LEFT JOIN open_days o ON o.num = c.num + s.n"""
).replace("\n, cal AS", ",\ncal AS")

EXTEND_NEXT_TRADING_DAY_SQL = with_tables(
    f""", {CALENDAR_CTES.strip()},
last_bar AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS rk
                            FROM day_bars) t WHERE rk = 1),
ext AS (SELECT l.symbol, o.trading_date AS trade_date, l.open, l.high, l.low, l.close, l.volume, l.amount
        FROM last_bar l LEFT JOIN cal c ON c.cal_date = l.trade_date LEFT JOIN open_days o ON o.num = c.num + 1),
allrows AS (SELECT symbol, trade_date, open, high, low, close, volume, amount, false AS is_extension FROM day_bars
            UNION ALL SELECT *, true FROM ext)
SELECT symbol, trade_date, open AS open, high AS high, low AS low, close AS close,
       volume, amount AS amount, is_extension FROM allrows"""
).replace("\n, cal AS", ",\ncal AS")

LATEST_PER_SYMBOL_SQL = with_tables(
    f"SELECT symbol, trade_date, open AS open, high AS high, low AS low, "
    f"close AS close, volume, amount AS amount FROM (SELECT *, row_number() OVER "
    "(PARTITION BY symbol ORDER BY trade_date DESC) AS rk FROM day_bars) t WHERE rk = 1"
)
ORDERED_OUTPUT_SQL = with_tables(long_rows(["interDayReturn"]) + "\nORDER BY trade_date, symbol")
UNION_FACTORS_SQL = with_tables(long_rows(["shio", "interDayReturn", "riskTurnoverRate"]))
CUSTOM_FACTOR_SQL = with_tables(
    f"SELECT symbol, trade_date, 'dayRange' AS factor, {r6('(high - low) / NULLIF(close, 0)')} AS value FROM day_bars"
)
FAMILY_PREPARE_SQL = with_tables(
    f"SELECT m.symbol, m.trade_date, m.trade_time, m.close AS close, d.open AS day_open, "
    f"d.close AS day_close, {r6('coalesce(m.amount / NULLIF(m.volume, 0), 0e0)')} AS vwap, "
    "CAST(sv.v AS BIGINT) AS mvol FROM minute_bars m "
    "LEFT JOIN day_bars d ON d.symbol = m.symbol AND d.trade_date = m.trade_date "
    "JOIN sv ON sv.symbol = m.symbol AND sv.trade_date = m.trade_date AND sv.trade_time = m.trade_time"
)
CUSTOM_SESSION_AGGREGATE_SQL = with_tables(
    "SELECT symbol, trade_date, CAST(count(*) AS INTEGER) AS bars, "
    "CAST(arg_min(trade_time, struct_pack(nv := -volume, t := trade_time)) FILTER (WHERE volume IS NOT NULL) "
    "AS INTEGER) AS peak_time, "
    f"arg_max_null(close, trade_time) AS last_close FROM minute_bars GROUP BY symbol, trade_date"
)
ROLLING_APPLY_SQL = with_tables(
    "SELECT symbol, trade_date, trade_time, "
    f"{r6('CASE WHEN count(close) OVER w >= 30 THEN median(close) OVER w END')} AS med60 FROM minute_bars "
    "WINDOW w AS (PARTITION BY symbol ORDER BY trade_date, trade_time ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)"
)
PREVIOUS_VALUE_SQL = with_tables(
    f"SELECT symbol, trade_date, close AS close, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) "
    "AS prev_close FROM day_bars"
)
SHIFT_ROWS_SQL = with_tables(
    "SELECT symbol, trade_date, trade_time, "
    f"lag(close, 4) OVER (PARTITION BY symbol, trade_date ORDER BY trade_time) AS close_lag4_session, "
    f"lag(close, 240) OVER (PARTITION BY symbol ORDER BY trade_date, trade_time) AS close_lag240 "
    "FROM minute_bars"
)
ROLLING_SUM_SQL = with_tables(
    "SELECT symbol, trade_date, CAST(CASE WHEN row_number() OVER w >= 5 THEN sum(volume) OVER "
    "(w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS BIGINT) AS vol5 FROM day_bars "
    "WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)"
)


def _roll_close(agg: str) -> str:
    return with_tables(
        f"SELECT symbol, trade_date, {r6('coalesce(x, avg(x) OVER (PARTITION BY trade_date))')} AS value FROM ("
        f"SELECT symbol, trade_date, CASE WHEN row_number() OVER w >= 20 THEN {agg}(close) OVER "
        "(w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS x FROM day_bars "
        "WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)) t"
    )


ROLLING_MEAN_SQL = _roll_close("avg")
ROLLING_STD_SQL = _roll_close("stddev_samp")
CROSS_SECTION_FILL_SQL = with_tables(
    f"SELECT symbol, trade_date, {r6('coalesce(volume_ratio, avg(volume_ratio) OVER (PARTITION BY trade_date))')} "
    "AS value FROM basics"
)
CONDITIONAL_REVERSAL_SQL = with_tables(
    f"""SELECT symbol, trade_date, {r6('coalesce(x, avg(x) OVER (PARTITION BY trade_date))')} AS value FROM (
  SELECT symbol, trade_date, CASE WHEN b < avg(b) OVER (PARTITION BY trade_date)
                                     - 1e-12 * abs(avg(b) OVER (PARTITION BY trade_date)) THEN -a ELSE 0e0 END AS x
  FROM (SELECT symbol, trade_date,
               coalesce(turnover_rate, avg(turnover_rate) OVER (PARTITION BY trade_date)) AS a,
               coalesce(volume_ratio, avg(volume_ratio) OVER (PARTITION BY trade_date)) AS b FROM basics) f) r"""
)
JOIN_FACTORS_SQL = with_tables(
    f"SELECT s.symbol, s.trade_date, {r6('s.v')} AS shio, {r6('i.v')} AS inter_day_return FROM shio s "
    "LEFT JOIN idr i ON i.symbol = s.symbol AND i.trade_date = s.trade_date"
)

DAILY_FACTOR_RUN_SQL = with_tables(long_rows(ALL_DAILY))
ALL_FACTORS_BACKFILL_SQL = with_tables(long_rows(ALL_DAILY, "trade_date BETWEEN DATE '2017-01-01' AND DATE '2025-09-30'"))
LATE_BAR_REPROCESS_SQL = ALL_FACTORS_BACKFILL_SQL
TIDE_FACTOR_RUN_SQL = with_tables(long_rows(TIDE_NAMES))
REFRESH_WITH_LOOKBACK_SQL = with_tables(long_rows(ALL_DAILY, "trade_date BETWEEN DATE '2024-07-01' AND DATE '2024-12-31'"))
STORE_REBUILD_SQL = with_tables(long_rows(["interDayReturn", "dayOverBenchRet"]))
FACTOR_STORE_READ_SQL = with_tables(
    long_rows(["interDayReturn", "umrTR10"], "trade_date BETWEEN DATE '2023-03-15' AND DATE '2023-08-10'")
)
MINUTE_FACTOR_RUN_SQL = with_tables(
    f"SELECT symbol, trade_date, trade_time, 'vaR240_m120' AS factor, {r6('1.6448536269514722e0 * sd - mu')} AS value "
    "FROM risk UNION ALL "
    f"SELECT symbol, trade_date, trade_time, 'cvaR240_m120', {r6('2.0627128075074257e0 * sd - mu')} FROM risk"
)
MINUTE_LATE_BAR_REPROCESS_SQL = MINUTE_FACTOR_RUN_SQL
MINUTE_FACTOR_REFRESH_SQL = with_tables(
    f"SELECT symbol, trade_date, trade_time, 'vaR240_m120' AS factor, {r6('1.6448536269514722e0 * sd - mu')} AS value "
    "FROM risk WHERE trade_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31' UNION ALL "
    f"SELECT symbol, trade_date, trade_time, 'cvaR240_m120', {r6('2.0627128075074257e0 * sd - mu')} "
    "FROM risk WHERE trade_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'"
)
FACTOR_COVERAGE_SQL = with_tables(
    f"""SELECT factor, CAST(year(trade_date) * 100 + month(trade_date) AS INTEGER) AS month,
       count(*) AS rows, count(*) - count(value) AS null_values, count(DISTINCT symbol) AS symbols
FROM ({long_rows(ALL_DAILY)}) AS stored
GROUP BY 1, 2"""
)
FACTOR_PANEL_WIDE_SQL = with_tables(
    f"""SELECT coalesce(a.symbol, b.symbol, c.symbol, d.symbol) AS symbol,
       coalesce(a.trade_date, b.trade_date, c.trade_date, d.trade_date) AS trade_date,
       {r6('a.v')} AS shio, {r6('b.v')} AS interDayReturn, {r6('c.v')} AS riskTR10, {r6('d.v')} AS riskTurnoverRate
FROM shio a
FULL JOIN idr b ON b.symbol = a.symbol AND b.trade_date = a.trade_date
FULL JOIN tr c ON c.symbol = coalesce(a.symbol, b.symbol) AND c.trade_date = coalesce(a.trade_date, b.trade_date)
FULL JOIN rtr d ON d.symbol = coalesce(a.symbol, b.symbol, c.symbol)
               AND d.trade_date = coalesce(a.trade_date, b.trade_date, c.trade_date)"""
)

# The overnight return computed cold on a date range, as one run of the upsert example sees it.
_IDR_RANGE = """
{name}_bars AS (SELECT * FROM day_bars WHERE trade_date BETWEEN DATE '{start}' AND DATE '{end}'),
{name} AS (SELECT symbol, trade_date, coalesce((open - lag(close) OVER w) / NULLIF(lag(close) OVER w, 0), 0e0) AS v
           FROM {name}_bars WINDOW w AS (PARTITION BY symbol ORDER BY trade_date))"""

STORE_UPSERT_SQL = (
    f"WITH {CLEAN_TABLES},"
    + _IDR_RANGE.format(name="run1", start="2019-01-01", end="2024-06-30")
    + ","
    + _IDR_RANGE.format(name="run2", start="2024-06-01", end="2024-12-31")
    + f"""
SELECT symbol, trade_date, 'interDayReturn' AS factor, {r6('v')} AS value FROM run2
UNION ALL
SELECT symbol, trade_date, 'interDayReturn', {r6('v')} FROM run1
WHERE NOT EXISTS (SELECT 1 FROM run2 WHERE run2.symbol = run1.symbol AND run2.trade_date = run1.trade_date)"""
)

QUARANTINE_REPORT_SQL = """
SELECT reason, count(*) AS bars FROM (
  SELECT CASE WHEN volume < 0 THEN 'negative_volume'
              WHEN high < low THEN 'high_below_low'
              WHEN open IS NULL OR high IS NULL OR low IS NULL THEN 'missing_price' END AS reason
  FROM stock_min_bar) t
WHERE reason IS NOT NULL GROUP BY reason"""
