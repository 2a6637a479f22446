"""Store jobs: factor runs written to a partitioned store and read back.

Each job writes to a new store folder under the session's shared work root
(``spark.checkpoint.dir``), so runs never collide, and returns what the
store holds afterwards.  Values are rounded to six decimals for reporting
only; the store keeps full precision.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from panelforge.operators.reshape import present, to_wide_panel
from panelforge.plans.catalogue import ENABLED_DAILY
from panelforge.plans.runs import (
    TIDE_FACTORS,
    refresh,
    refresh_minute,
    reprocess_late_bars,
    run_daily,
    run_minute,
)
from panelforge.session import fresh_folder
from panelforge.sources.factor_store import FactorStore
from panelforge.sources.market import MarketTables
from panelforge.sources.minute_table import MinuteTable

# The example run covers every enabled daily factor over this span.
BACKFILL_START = dt.date(2017, 1, 1)
BACKFILL_END = dt.date(2025, 9, 30)


def new_store(spark: SparkSession, frequency: str = "day") -> FactorStore:
    return FactorStore(spark, fresh_folder(spark, f"{frequency}_store"), frequency)


def daily_factor_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 33 enabled daily factors over the whole input, upserted into a new store."""
    store = new_store(spark)
    run_daily(MarketTables(spark, data_dir), store)
    return present(store.read())


def minute_factor_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two minute tail-risk factors over the whole input, upserted into a minute store."""
    store = new_store(spark, "minute")
    run_minute(MarketTables(spark, data_dir), store)
    return present(store.read())


def tide_factor_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine volume-tide factors from minute bars, upserted into a daily store."""
    store = new_store(spark)
    run_daily(MarketTables(spark, data_dir), store, TIDE_FACTORS)
    return present(store.read())


def all_factors_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enabled daily factor over the example span, into an empty store."""
    store = new_store(spark)
    run_daily(MarketTables(spark, data_dir), store, ENABLED_DAILY, BACKFILL_START, BACKFILL_END)
    return present(store.read())


def refresh_with_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm refresh of the second half of 2024 for every enabled daily factor."""
    store = new_store(spark)
    refresh(MarketTables(spark, data_dir), store, ENABLED_DAILY, dt.date(2024, 7, 1), dt.date(2024, 12, 31))
    return present(store.read())


def minute_factor_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm refresh of the minute tail-risk factors for December 2024."""
    store = new_store(spark, "minute")
    refresh_minute(MarketTables(spark, data_dir), store, None, dt.date(2024, 12, 1), dt.date(2024, 12, 31))
    return present(store.read())


def factor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULL values and symbols per factor and month after a full daily run."""
    store = new_store(spark)
    run_daily(MarketTables(spark, data_dir), store)
    return store.coverage()


# Bars received after this instant count as late in the reprocessing job.
LATE_CUTOFF = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)


def late_bar_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store from bars received by the cutoff, then fold in the late bars."""
    store = new_store(spark)
    before = MarketTables(spark, data_dir, received_until=LATE_CUTOFF)
    run_daily(before, store, ENABLED_DAILY, BACKFILL_START, BACKFILL_END)
    reprocess_late_bars(MarketTables(spark, data_dir), store, LATE_CUTOFF, ENABLED_DAILY)
    return present(store.read())


def minute_late_bar_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute store built from bars received by the cutoff, then the late bars folded in.

    The store then equals a fresh full minute run.
    """
    minute = new_store(spark, "minute")
    before = MarketTables(spark, data_dir, received_until=LATE_CUTOFF)
    run_minute(before, minute)
    reprocess_late_bars(MarketTables(spark, data_dir), None, LATE_CUTOFF, minute_store=minute)
    return present(minute.read())


def minute_table_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean minute bars kept as a table: the rows received by the cutoff first, then all later ones folded in."""
    table = MinuteTable(spark, fresh_folder(spark, "minute_table"))
    table.fold(MarketTables(spark, data_dir, received_until=LATE_CUTOFF).raw("stock_min_bar"))
    table.fold(MarketTables(spark, data_dir, received_after=LATE_CUTOFF).raw("stock_min_bar"))
    return table.read()


def store_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """A store holding an earlier run is rebuilt from a run of two factors only."""
    store = new_store(spark)
    tables = MarketTables(spark, data_dir)
    run_daily(tables, store, ["riskTR10", "interDayReturn"], dt.date(2019, 1, 1), dt.date(2020, 12, 31))
    run_daily(tables, store, ["interDayReturn", "dayOverBenchRet"], rebuild=True)
    return present(store.read())


def store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two overlapping cold runs of the overnight return; the second wins where they overlap."""
    store = new_store(spark)
    tables = MarketTables(spark, data_dir)
    run_daily(tables, store, ["interDayReturn"], dt.date(2019, 1, 1), dt.date(2024, 6, 30))
    run_daily(tables, store, ["interDayReturn"], dt.date(2024, 6, 1), dt.date(2024, 12, 31))
    return present(store.read())


def factor_store_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two factors over a date range, read back from a backfilled store."""
    store = new_store(spark)
    run_daily(MarketTables(spark, data_dir), store, ENABLED_DAILY, BACKFILL_START, BACKFILL_END)
    return present(store.read(["interDayReturn", "umrTR10"], dt.date(2023, 3, 15), dt.date(2023, 8, 10)))


PANEL_FACTORS = ("shio", "interDayReturn", "riskTR10", "riskTurnoverRate")


def factor_panel_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Several stored factors as one wide panel, one row per symbol and date."""
    store = new_store(spark)
    run_daily(MarketTables(spark, data_dir), store, PANEL_FACTORS)
    return present(to_wide_panel(store.read(PANEL_FACTORS), PANEL_FACTORS))
