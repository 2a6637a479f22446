"""Plain-SQL statements of what the factor reports return.

They run on DuckDB over the raw feeds registered as views under their table
names, and serve as an independent statement of each report for tests.
Every value is snapped to 12 decimals and rounded half away from zero to 6,
in decimal arithmetic, as the reports do.
"""

from __future__ import annotations

CLEAN_TABLES = """
day_bars AS (
  SELECT symbol, trade_date, open, high, low, close, volume, amount, recv_ts FROM (
    SELECT upper(trim(symbol)) AS symbol, TradeDate AS trade_date, open, high, low, close, volume, amount,
           recv_ts,
           row_number() OVER (PARTITION BY upper(trim(symbol)), TradeDate
                              ORDER BY recv_ts DESC, (symbol = upper(trim(symbol))) DESC) AS rk
    FROM stock_day_bar) t WHERE rk = 1),
basics AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT upper(trim(ts_code)) AS symbol, trade_date, turnover_rate, turnover_rate_f, volume_ratio, pe, pe_ttm,
           pb, ps, ps_ttm, dv_ratio, dv_ttm, total_share, float_share, free_share, total_mv, circ_mv,
           row_number() OVER (PARTITION BY upper(trim(ts_code)), trade_date
                              ORDER BY (ts_code = upper(trim(ts_code))) DESC, ts_code) AS rk
    FROM stock_daily_basic) t WHERE rk = 1),
bench AS (
  SELECT trade_date, open, high, low, close, pct_chg, pre_close, volume, amount FROM (
    SELECT TradeDate AS trade_date, open, high, low, close, pct_chg, pre_close, volume, amount,
           row_number() OVER (PARTITION BY TradeDate ORDER BY (index_code = upper(trim(index_code))) DESC) AS rk
    FROM index_day_bar WHERE upper(trim(index_code)) = 'IDX500.XA') t WHERE rk = 1),
minute_bars AS (
  SELECT symbol, trade_date, trade_time, open, high, low, close, volume, amount, recv_ts FROM (
    SELECT upper(trim(symbol)) AS symbol, TradeDate AS trade_date, TradeTime AS trade_time, open, high, low,
           close, volume, amount, recv_ts,
           row_number() OVER (PARTITION BY upper(trim(symbol)), TradeDate, TradeTime
                              ORDER BY recv_ts DESC, (symbol = upper(trim(symbol))) DESC) AS rk
    FROM stock_min_bar
    WHERE NOT (coalesce(volume < 0, false) OR coalesce(high < low, false)
               OR open IS NULL OR high IS NULL OR low IS NULL)) t WHERE rk = 1)
"""

DAY_BASE = """
base AS (
  SELECT b.symbol, b.trade_date, b.open, b.high, b.low, b.close, i.pct_chg, s.turnover_rate AS turnover,
         lag(b.close) OVER w AS pc, lag(b.open) OVER w AS po, lag(s.turnover_rate) OVER w AS pt,
         row_number() OVER w AS rn
  FROM day_bars b LEFT JOIN bench i ON i.trade_date = b.trade_date
       LEFT JOIN basics s ON s.symbol = b.symbol AND s.trade_date = b.trade_date
  WINDOW w AS (PARTITION BY b.symbol ORDER BY b.trade_date))
"""


def _ratio(a: str, b: str) -> str:
    return f"(({a}) / NULLIF({b}, 0))"


# Level-zero factors on the daily-bar rows, as (name, expression over base).
DAY_LEVEL_ZERO = {
    "idr": f"coalesce({_ratio('open - pc', 'pc')}, 0e0)",
    "intra": f"coalesce({_ratio('pc - po', 'pc')}, 0e0)",
    "tdiff": "coalesce(turnover - pt, 0e0)",
    "dobr": f"coalesce({_ratio('close - open', 'open')} - pct_chg / 100e0, 0e0)",
    "tr_raw": _ratio("greatest(high - low, abs(high - pc), abs(low - pc))", "pc"),
}


def _level_zero(name: str) -> str:
    return f"{name} AS (SELECT symbol, trade_date, rn, {DAY_LEVEL_ZERO[name]} AS v FROM base)"


def _fill(name: str, src: str) -> str:
    return f"{name} AS (SELECT symbol, trade_date, rn, coalesce(v, avg(v) OVER (PARTITION BY trade_date)) AS v FROM {src})"


def _roll(name: str, src: str, k: int, agg: str) -> str:
    return (
        f"{name}_r AS (SELECT symbol, trade_date, rn, CASE WHEN rn >= {k} THEN {agg}(v) OVER "
        f"(PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN {k - 1} PRECEDING AND CURRENT ROW) END AS v "
        f"FROM {src}),\n" + _fill(name, f"{name}_r")
    )


def _reverse(name: str, a: str, b: str) -> str:
    mu = "avg(b.v) OVER (PARTITION BY a.trade_date)"
    return (
        f"{name}_r AS (SELECT a.symbol, a.trade_date, a.rn, CASE WHEN b.v < {mu} - 1e-12 * abs({mu}) "
        f"THEN -a.v ELSE 0e0 END AS v FROM {a} a JOIN {b} b ON a.symbol = b.symbol AND a.trade_date = b.trade_date),\n"
        + _fill(name, f"{name}_r")
    )


def _family(prefix: str, base: str) -> list[str]:
    return [
        _roll(f"{prefix}_a", base, 20, "avg"),
        _roll(f"{prefix}_s", base, 20, "stddev_samp"),
        _reverse(f"{prefix}_rev", f"{prefix}_a", f"{prefix}_s"),
        _roll(f"{prefix}_ra", f"{prefix}_rev", 20, "avg"),
        _roll(f"{prefix}_rs", f"{prefix}_rev", 20, "stddev_samp"),
    ]


DAY_CHAIN = ",\n".join(
    [
        _level_zero("idr"),
        _level_zero("intra"),
        _level_zero("tdiff"),
        _level_zero("dobr"),
        _level_zero("tr_raw"),
        _fill("tr", "tr_raw"),
        *_family("idr", "idr"),
        *_family("intra", "intra"),
        *_family("tdiff", "tdiff"),
        _roll("adjtr", "tr", 10, "avg"),
        "umr_x AS (SELECT a.symbol, a.trade_date, a.rn, a.v * d.v AS v FROM adjtr a JOIN dobr d "
        "ON a.symbol = d.symbol AND a.trade_date = d.trade_date)",
        _roll("umr", "umr_x", 10, "sum"),
        "turn_risk AS (SELECT symbol, trade_date, rn, coalesce(turnover, avg(turnover) OVER (PARTITION BY trade_date)) "
        "AS risk FROM base)",
        "umrt_x AS (SELECT t.symbol, t.trade_date, t.rn, t.risk * d.v AS v FROM turn_risk t JOIN dobr d "
        "ON t.symbol = d.symbol AND t.trade_date = d.trade_date)",
        _roll("umrt", "umrt_x", 10, "sum"),
        "rtr AS (SELECT symbol, trade_date, coalesce(turnover_rate, avg(turnover_rate) OVER (PARTITION BY trade_date)) "
        "AS v FROM basics)",
    ]
)

# Report name -> CTE holding its (symbol, trade_date, v).
DAY_FACTOR_CTES = {
    "inter_day_return": "idr",
    "inter_day_return_avg20": "idr_a",
    "inter_day_return_std20": "idr_s",
    "inter_day_return_reverse": "idr_rev",
    "inter_day_return_reverse_avg20": "idr_ra",
    "inter_day_return_reverse_std20": "idr_rs",
    "intra_day_return": "intra",
    "intra_day_return_avg20": "intra_a",
    "intra_day_return_std20": "intra_s",
    "intra_day_return_reverse": "intra_rev",
    "intra_day_return_reverse_avg20": "intra_ra",
    "intra_day_return_reverse_std20": "intra_rs",
    "intra_day_turnover_rate_diff": "tdiff",
    "intra_day_turnover_rate_diff_avg20": "tdiff_a",
    "intra_day_turnover_rate_diff_std20": "tdiff_s",
    "intra_day_turnover_rate_diff_reverse": "tdiff_rev",
    "intra_day_turnover_rate_diff_reverse_avg20": "tdiff_ra",
    "intra_day_turnover_rate_diff_reverse_std20": "tdiff_rs",
    "day_over_bench_ret": "dobr",
    "risk_tr10": "tr",
    "adj_risk_tr10": "adjtr",
    "umr_tr10": "umr",
    "umr_turnover_rate10": "umrt",
    "risk_turnover_rate": "rtr",
}


def _day_factor_sql(cte: str) -> str:
    return (
        f"WITH {CLEAN_TABLES},\n{DAY_BASE},\n{DAY_CHAIN}\n"
        f"SELECT symbol, trade_date, CAST(round(CAST(v AS DECIMAL(38, 12)), 6) AS DOUBLE) + 0e0 AS value FROM {cte}"
    )


DAY_FACTOR_SQL = {name: _day_factor_sql(cte) for name, cte in DAY_FACTOR_CTES.items()}

SESSION_CHAIN = """
sv AS (
  SELECT symbol, trade_date, trade_time, close AS p, volume,
         CAST(row_number() OVER s - 1 AS INTEGER) AS pos,
         CASE WHEN row_number() OVER s >= 13 THEN sum(volume) OVER (s ROWS BETWEEN 12 PRECEDING AND 4 PRECEDING) END
           AS v
  FROM minute_bars WINDOW s AS (PARTITION BY symbol, trade_date ORDER BY trade_time)),
peak AS (
  SELECT symbol, trade_date, coalesce(min(pos) FILTER (WHERE v = mx), -1) AS k
  FROM (SELECT *, max(v) OVER (PARTITION BY symbol, trade_date) AS mx FROM sv) t GROUP BY symbol, trade_date),
lows AS (
  SELECT sv.symbol, sv.trade_date, peak.k,
         min(p) FILTER (WHERE pos < k) AS pm, min(p) FILTER (WHERE pos > k AND k >= 0) AS pn
  FROM sv JOIN peak ON sv.symbol = peak.symbol AND sv.trade_date = peak.trade_date
  GROUP BY sv.symbol, sv.trade_date, peak.k),
troughs AS (
  SELECT sv.symbol, sv.trade_date, lows.k,
         coalesce(min(pos) FILTER (WHERE pos < lows.k AND p = lows.pm), -1) AS m,
         coalesce(min(pos) FILTER (WHERE pos > lows.k AND lows.k >= 0 AND p = lows.pn) - lows.k - 1, -1) AS n
  FROM sv JOIN lows ON sv.symbol = lows.symbol AND sv.trade_date = lows.trade_date
  GROUP BY sv.symbol, sv.trade_date, lows.k),
tide_pts AS (
  SELECT t.symbol, t.trade_date, t.k, t.m, t.n,
         pk.p AS pk_p, pm.p AS pm_p, pn.p AS pn_p, pm.v AS vm, pn.v AS vn
  FROM troughs t
  LEFT JOIN sv pk ON pk.symbol = t.symbol AND pk.trade_date = t.trade_date AND pk.pos = t.k
  LEFT JOIN sv pm ON pm.symbol = t.symbol AND pm.trade_date = t.trade_date AND pm.pos = t.m
  LEFT JOIN sv pn ON pn.symbol = t.symbol AND pn.trade_date = t.trade_date AND pn.pos = t.n),
tide AS (
  SELECT symbol, trade_date, k, m, n, pk_p,
         ((pn_p - pm_p) / NULLIF(pm_p, 0)) / NULLIF(n - m, 0) AS full_v,
         ((pk_p - pm_p) / NULLIF(pm_p, 0)) / NULLIF(k - m, 0) AS rise,
         ((pn_p - pk_p) / NULLIF(pk_p, 0)) / NULLIF(n - k, 0) AS ebb,
         coalesce(vm < vn, vm IS NULL AND vn IS NOT NULL) AS m_lt_n,
         coalesce(vn < vm, vn IS NULL AND vm IS NOT NULL) AS n_lt_m
  FROM tide_pts),
sess AS (
  SELECT symbol, trade_date, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS rn,
         full_v, CASE WHEN m_lt_n THEN rise ELSE ebb END AS strong_v, CASE WHEN n_lt_m THEN rise ELSE ebb END AS weak_v
  FROM tide),
shio_r AS (SELECT symbol, trade_date, rn, full_v AS v FROM sess),
strong_r AS (SELECT symbol, trade_date, rn, strong_v AS v FROM sess),
weak_r AS (SELECT symbol, trade_date, rn, weak_v AS v FROM sess)
"""


def _tide_chain() -> str:
    parts = []
    for name in ("shio", "strong", "weak"):
        parts.append(_fill(name, f"{name}_r"))
        parts.append(_roll(f"{name}_a", name, 20, "avg"))
        parts.append(_roll(f"{name}_s", name, 20, "stddev_samp"))
    return ",\n".join(parts)


TIDE_CHAIN = _tide_chain()

TIDE_FACTOR_CTES = {
    "shio": "shio",
    "shio_avg20": "shio_a",
    "shio_std20": "shio_s",
    "shio_strong": "strong",
    "shio_strong_avg20": "strong_a",
    "shio_strong_std20": "strong_s",
    "shio_weak": "weak",
    "shio_weak_avg20": "weak_a",
    "shio_weak_std20": "weak_s",
}

TIDE_FACTOR_SQL = {
    name: f"WITH {CLEAN_TABLES},\n{SESSION_CHAIN},\n{TIDE_CHAIN}\n"
    f"SELECT symbol, trade_date, CAST(round(CAST(v AS DECIMAL(38, 12)), 6) AS DOUBLE) + 0e0 AS value FROM {cte}"
    for name, cte in TIDE_FACTOR_CTES.items()
}

SESSION_PEAK_SQL = (
    f"WITH {CLEAN_TABLES},\n{SESSION_CHAIN}\n"
    "SELECT symbol, trade_date, CAST(k AS INTEGER) AS k, pk_p AS peak_close FROM tide"
)

SESSION_TROUGHS_SQL = (
    f"WITH {CLEAN_TABLES},\n{SESSION_CHAIN}\n"
    "SELECT symbol, trade_date, CAST(k AS INTEGER) AS k, CAST(m AS INTEGER) AS m, CAST(n AS INTEGER) AS n FROM tide"
)

SESSION_TIDE_SLOPES_SQL = (
    f"WITH {CLEAN_TABLES},\n{SESSION_CHAIN},\n{TIDE_CHAIN}\n"
    "SELECT symbol, trade_date, "
    "CAST(round(CAST(full_v AS DECIMAL(38, 12)), 6) AS DOUBLE) + 0e0 AS tide_full, "
    "CAST(round(CAST(strong_v AS DECIMAL(38, 12)), 6) AS DOUBLE) + 0e0 AS tide_strong, "
    "CAST(round(CAST(weak_v AS DECIMAL(38, 12)), 6) AS DOUBLE) + 0e0 AS tide_weak FROM sess"
)

SESSION_SMOOTHED_VOLUME_SQL = (
    f"WITH {CLEAN_TABLES},\n{SESSION_CHAIN}\n"
    "SELECT symbol, trade_date, trade_time, pos AS position, CAST(v AS BIGINT) AS mvol FROM sv"
)

MINUTE_RISK = """
ret AS (
  SELECT symbol, trade_date, trade_time, close,
         greatest(least(coalesce((close - lag(close, 240) OVER w) / NULLIF(close, 0), 0e0), 0.99e0), -0.99e0) AS r
  FROM minute_bars WINDOW w AS (PARTITION BY symbol ORDER BY trade_date, trade_time)),
risk AS (
  SELECT symbol, trade_date, trade_time, r,
         avg(r) OVER f AS mu, stddev_samp(r) OVER f AS sd
  FROM ret WINDOW f AS (PARTITION BY symbol ORDER BY trade_date, trade_time ROWS BETWEEN 119 PRECEDING AND CURRENT ROW))
"""

VAR240_M120_SQL = (
    f"WITH {CLEAN_TABLES},\n{MINUTE_RISK}\n"
    "SELECT symbol, trade_date, trade_time, CAST(round(CAST(1.6448536269514722e0 * sd - mu AS DECIMAL(38, 12)), 6) AS DOUBLE) + 0e0 AS value FROM risk"
)

CVAR240_M120_SQL = (
    f"WITH {CLEAN_TABLES},\n{MINUTE_RISK}\n"
    "SELECT symbol, trade_date, trade_time, CAST(round(CAST(2.0627128075074257e0 * sd - mu AS DECIMAL(38, 12)), 6) AS DOUBLE) + 0e0 AS value FROM risk"
)

CLIPPED_RETURN_SQL = (
    f"WITH {CLEAN_TABLES},\n{MINUTE_RISK}\n"
    "SELECT symbol, trade_date, trade_time, CAST(round(CAST(r AS DECIMAL(38, 12)), 6) AS DOUBLE) + 0e0 AS ret240 FROM ret"
)
