"""Reports that exercise one operator each on the clean market panels.

They show, on real inputs, what each building block of the factor engine
returns: projections, date filters, reshaping, joins, trading-day
arithmetic, session vectors, lags and rolling windows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions import normalise_code, safe_ratio
from panelforge.operators.calendar import add_trading_days, extend_next_trading_day as extend_bars
from panelforge.operators.cross_section import conditional_reversal as reversal, cross_section_fill as fill, with_date_means
from panelforge.operators.intraday import bar_vwap as vwap_of, session_position, session_smoothed_volume as smoothed
from panelforge.operators.intraday import session_tide, session_vectors
from panelforge.operators.joins import (
    JoinStep,
    first_match,
    join_benchmark as attach_benchmark,
    join_chain as chain,
    join_daily_panels as daily_panels,
    join_factors as align_factors,
    join_first_match as first_match_join,
    join_minute_daily as minute_daily,
    join_minute_panels as minute_panels,
    join_static as static_join,
    nulls_last,
)
from panelforge.operators.reshape import (
    factor_preview as preview,
    latest_per_symbol as latest,
    ordered_output as ordered,
    present,
    to_long_format as long_format,
    union_factors as stack,
)
from panelforge.operators.risk import across_sessions, rolling_apply_pandas
from panelforge.operators.timeseries import by_session, previous_value as prev, rolling_sum as roll_sum
from panelforge.operators.timeseries import rolling_mean as roll_mean, rolling_std as roll_std
from panelforge.operators.timeseries import shift_rows as shift
from panelforge.plans.catalogue import CATALOGUE, ROW_STEP, Catalogue, Factor, Step
from panelforge.plans.compute import compute_long, compute_wide
from panelforge.plans.frames import filter_date_range as in_range, prepared_minute_bars
from panelforge.plans.minute import minute_factors
from panelforge.plans.runs import run_daily
from panelforge.session import fresh_folder, staged
from panelforge.sources.catalog import DAY_BARS, project_indicators as project
from panelforge.sources.factor_store import FactorStore
from panelforge.sources.market import MarketTables, read_raw

KEYS = ["symbol", "trade_date"]
BAR_COLUMNS = ["symbol", "trade_date", "open", "high", "low", "close", "volume", "amount"]


def _tables(spark: SparkSession, data_dir: str) -> MarketTables:
    return MarketTables(spark, data_dir)


def project_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily-bar measures exposed as ``stockDayKBar_<name>``: open, close and volume."""
    bars = _tables(spark, data_dir).day_bars
    return project(bars, DAY_BARS, ["open", "close", "stockDayKBar_volume"])


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean daily bars of 2021, both ends included."""
    bars = _tables(spark, data_dir).day_bars.select(*BAR_COLUMNS)
    return in_range(bars, dt.date(2021, 1, 1), dt.date(2021, 12, 31))


def to_long_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overnight and intraday returns as long rows, NULL values kept."""
    (wide,) = compute_wide(_tables(spark, data_dir), ["interDayReturn", "intraDayReturn"]).values()
    return present(long_format(wide, ["symbol", "trade_date"], ["interDayReturn", "intraDayReturn"]))


def bar_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average traded price of each clean minute bar, 0 where undefined."""
    bars = _tables(spark, data_dir).minute_bars
    return present(bars.select("symbol", "trade_date", "trade_time", vwap_of("amount", "volume").alias("vwap")))


def clipped_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """240-bar return across sessions over the ending price, clipped to ±0.99."""
    frame = minute_factors(_tables(spark, data_dir))
    return present(frame.select("symbol", "trade_date", "trade_time", "ret240"))


def join_daily_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily basics joined onto daily bars although the two name their keys differently."""
    t = _tables(spark, data_dir)
    left = t.day_bars.select("symbol", "trade_date", "close")
    right = t.daily_basic.select("symbol", "trade_date", "turnover_rate", "pe")
    return daily_panels(left, right)


def join_minute_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each minute bar with its session's daily open and close."""
    t = _tables(spark, data_dir)
    left = t.minute_bars.select("symbol", "trade_date", "trade_time", "close")
    right = t.day_bars.select("symbol", "trade_date", F.col("open").alias("day_open"), F.col("close").alias("day_close"))
    return minute_daily(left, right)


def join_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark's percent change attached to every daily bar."""
    t = _tables(spark, data_dir)
    left = t.day_bars.select("symbol", "trade_date", "close")
    return attach_benchmark(left, t.benchmark_index.select("trade_date", "pct_chg"))


def join_minute_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute bars joined with the value at risk sampled every five minutes."""
    t = _tables(spark, data_dir)
    left = t.minute_bars.select("symbol", "trade_date", "trade_time", "close")
    risk = minute_factors(t).where(F.col("trade_time") % 300000 == 0)
    right = risk.select("symbol", "trade_date", "trade_time", F.col("vaR240_m120").alias("var_value"))
    return present(minute_panels(left, right), columns=["var_value"])


def join_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """Security-master attributes attached to every daily bar by symbol."""
    t = _tables(spark, data_dir)
    left = t.day_bars.select("symbol", "trade_date", "close")
    info = read_raw(spark, data_dir, "stock_info").select(
        normalise_code("symbol").alias("symbol"),
        "exchange",
        "board",
        "industry",
        (F.col("symbol") != normalise_code("symbol")).alias("_raw_differs"),
    )
    right = first_match(info, ["symbol"], [F.col("_raw_differs")]).drop("_raw_differs")
    return static_join(left, right)


def join_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars, then the benchmark on date, then daily basics on symbol and date."""
    t = _tables(spark, data_dir)
    spine = t.day_bars.select("symbol", "trade_date", "close")
    steps = [
        JoinStep(t.benchmark_index.select("trade_date", "pct_chg"), broadcast=True),
        JoinStep(t.daily_basic.select("symbol", "trade_date", "turnover_rate")),
    ]
    return chain(spine, steps)


def join_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars with one raw basics row each: smallest turnover, then smallest PE, NULL last."""
    t = _tables(spark, data_dir)
    left = t.day_bars.select("symbol", "trade_date")
    right = read_raw(spark, data_dir, "stock_daily_basic").select(
        normalise_code("ts_code").alias("symbol"), "trade_date", "turnover_rate", "pe"
    )
    order = [*nulls_last("turnover_rate"), *nulls_last("pe")]
    return first_match_join(left, right, ["symbol", "trade_date"], order)


def trading_day_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar dates and every calendar day of 2024, moved 1 and 3 trading days forward."""
    t = _tables(spark, data_dir)
    calendar = t.calendar
    bar_dates = t.day_bars.select(F.col("trade_date").alias("from_date"))
    days_2024 = in_range(calendar.select(F.col("cal_date").alias("from_date")), dt.date(2024, 1, 1), dt.date(2024, 12, 31), "from_date")
    dates = bar_dates.unionByName(days_2024).distinct()
    steps = dates.withColumn("n", F.explode(F.array(F.lit(1), F.lit(3))))
    return add_trading_days(steps, calendar, "n", "from_date", "result").select("from_date", F.col("n").cast("int"), "result")


def extend_next_trading_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars plus each symbol's last bar copied to the next trading day."""
    t = _tables(spark, data_dir)
    return extend_bars(t.day_bars.select(*BAR_COLUMNS), t.calendar, 1, "XA")


def latest_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent clean daily bar of each symbol."""
    return latest(_tables(spark, data_dir).day_bars.select(*BAR_COLUMNS))


def ordered_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overnight return in long form, sorted by date and then symbol."""
    rows = compute_long(_tables(spark, data_dir), ["interDayReturn"])
    return ordered(present(rows), ["trade_date", "symbol"])


def factor_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten rows of each of three computed factors."""
    names = ["interDayReturn", "riskTR10", "riskTurnoverRate"]
    return present(preview(compute_long(_tables(spark, data_dir), names), names))


def union_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factors of three different row sets stacked into one long table."""
    t = _tables(spark, data_dir)
    parts = [compute_long(t, [n]) for n in ("shio", "interDayReturn", "riskTurnoverRate")]
    return present(stack(parts))


def day_range_factor() -> Factor:
    """A user factor: the day's high-low range relative to the close, unfilled."""
    step = Step(
        "dayRange", ROW_STEP, (), lambda: safe_ratio(F.col("high") - F.col("low"), F.col("close"))
    )
    return Factor("dayRange", "user", "day", (), (step,), description="(high - low) / close")


def custom_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user factor registered in a copy of the catalogue, computed and stored like built-ins."""
    catalogue: Catalogue = CATALOGUE.copy()
    catalogue.register(day_range_factor())
    store = FactorStore(spark, fresh_folder(spark, "day_store"))
    return present(run_daily(_tables(spark, data_dir), store, ["dayRange"], catalogue=catalogue))


def family_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tide-family working table: minute bars with daily open/close, bar price and smoothed volume."""
    t = _tables(spark, data_dir)
    bars = t.minute_bars.select("symbol", "trade_date", "trade_time", "close", "volume", "amount")
    daily = t.day_bars.select("symbol", "trade_date", F.col("open").alias("day_open"), F.col("close").alias("day_close"))
    working = minute_daily(bars, daily)
    prepared = working.select(
        "symbol", "trade_date", "trade_time", "close", "day_open", "day_close",
        vwap_of("amount", "volume").alias("vwap"), smoothed("volume").alias("mvol"),
    )
    return present(prepared, columns=["vwap"])


def custom_session_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user aggregate over each session's time-ordered bars: count, peak-volume time, last close."""
    bars = _tables(spark, data_dir).minute_bars
    vec = session_vectors(bars, {"t": "trade_time", "v": "volume", "c": "close"})
    with_volume = F.filter(F.col("bars"), lambda b: b["v"].isNotNull())
    peak = F.array_max(F.transform(with_volume, lambda b: F.struct(b["v"].alias("v"), (-b["t"]).alias("neg_t"))))
    return (
        vec.select(
            "symbol",
            "trade_date",
            F.size("bars").cast("int").alias("bars"),
            (-peak["neg_t"]).cast("int").alias("peak_time"),
            F.element_at(F.col("bars"), -1)["c"].alias("last_close"),
        )
    )


def rolling_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median close over the last 60 bars across sessions, with at least 30 observations."""
    bars = _tables(spark, data_dir).minute_bars.select("symbol", "trade_date", "trade_time", "close")
    out = rolling_apply_pandas(bars, "close", lambda r: r.median(), 60, 30, "med60")
    return present(out.select("symbol", "trade_date", "trade_time", "med60"))


def session_smoothed_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute bar: position in session and the lagged nine-bar volume sum."""
    bars = _tables(spark, data_dir).minute_bars
    return bars.select(
        "symbol", "trade_date", "trade_time", session_position().alias("position"), smoothed("volume").alias("mvol")
    )


def _tide(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_tide(prepared_minute_bars(_tables(spark, data_dir)))


def session_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position and close of each session's smoothed-volume peak."""
    return _tide(spark, data_dir).select("symbol", "trade_date", "k", "peak_close")


def session_troughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions of the lowest close before and after each session's volume peak."""
    return _tide(spark, data_dir).select("symbol", "trade_date", "k", "m", "n")


def session_tide_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's full, strong and weak tide slopes before the cross-sectional fill.

    These are the raw values behind ``shio``, ``shioStrong`` and ``shioWeak``;
    a session without a defined slope (too short, flat prices, missing
    positions) shows NULL here and is only filled in the factors.
    """
    slopes = _tide(spark, data_dir).select("symbol", "trade_date", "tide_full", "tide_strong", "tide_weak")
    return present(slopes)


def previous_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's previous daily close, by row."""
    bars = _tables(spark, data_dir).day_bars
    return bars.select("symbol", "trade_date", "close", prev("close").alias("prev_close"))


def shift_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close four bars earlier in the session and 240 bars earlier across sessions."""
    bars = _tables(spark, data_dir).minute_bars.select("symbol", "trade_date", "trade_time", "close")
    in_session = bars.withColumn("close_lag4_session", shift("close", 4, by_session()))
    out = across_sessions(
        in_session, lambda w, pos: [{"close_lag240": F.lag("close", 240).over(w)}], halo=240
    )
    return out.select("symbol", "trade_date", "trade_time", "close_lag4_session", "close_lag240")


def rolling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-row trailing volume sum per symbol, NULL during warm-up."""
    bars = _tables(spark, data_dir).day_bars
    return bars.select("symbol", "trade_date", roll_sum("volume", 5).cast("bigint").alias("vol5"))


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-row trailing mean of the close, then the cross-sectional fill."""
    bars = _tables(spark, data_dir).day_bars.select("symbol", "trade_date", roll_mean("close", 20).alias("_raw"))
    return present(with_date_means(bars, ["_raw"]).select("symbol", "trade_date", fill("_raw").alias("value")))


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-row trailing sample deviation of the close, then the cross-sectional fill."""
    bars = _tables(spark, data_dir).day_bars.select("symbol", "trade_date", roll_std("close", 20).alias("_raw"))
    return present(with_date_means(bars, ["_raw"]).select("symbol", "trade_date", fill("_raw").alias("value")))


def cross_section_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing volume ratios replaced by their date's mean over all symbols."""
    basics = with_date_means(_tables(spark, data_dir).daily_basic, ["volume_ratio"])
    return present(basics.select("symbol", "trade_date", fill("volume_ratio").alias("value")))


def conditional_reversal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minus the filled turnover where the filled volume ratio is below its date mean, else 0."""
    basics = staged(_tables(spark, data_dir).daily_basic.select(*KEYS, "turnover_rate", "volume_ratio"), "reversal")
    filled = with_date_means(basics, ["turnover_rate", "volume_ratio"]).select(
        *KEYS, fill("turnover_rate").alias("a"), fill("volume_ratio").alias("b")
    )
    raw = with_date_means(filled, ["b"]).select(*KEYS, reversal("a", "b").alias("_raw"))
    return present(with_date_means(raw, ["_raw"]).select(*KEYS, fill("_raw").alias("value")))


def join_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session tide rows aligned with the overnight return of the same symbol and date."""
    t = _tables(spark, data_dir)
    wide = compute_wide(t, ["shio", "interDayReturn"])
    first = wide["session"].select("symbol", "trade_date", "shio")
    second = wide["day"].select("symbol", "trade_date", F.col("interDayReturn").alias("inter_day_return"))
    return present(align_factors(first, second))

