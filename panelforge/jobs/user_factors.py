"""Factors added to the catalogue from outside, run into a store like the built-in ones.

``earnings_yield`` reads a fundamental that no built-in factor uses;
``closing_volume_share`` brings its own session aggregate of minute bars and
a preparation that its family's factors share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions import safe_ratio
from panelforge.jobs.operator_sql import r6, with_tables
from panelforge.jobs.store_jobs import new_store
from panelforge.operators.reshape import present
from panelforge.plans.catalogue import CATALOGUE, ROW_STEP, Catalogue, Factor, Step, filled_step
from panelforge.plans.runs import run_daily
from panelforge.sources.market import MarketTables

# Bars stamped later than 14:30 local time belong to the last half hour.
CLOSING_STARTS = 52_200_000


def with_user_factors() -> Catalogue:
    """The built-in catalogue with the two factors of this module."""
    catalogue = CATALOGUE.copy()
    inverse = Step("_earnings_yield", ROW_STEP, (), lambda: safe_ratio(F.lit(1.0), F.col("stockBasic_pe")))
    catalogue.register(
        Factor(
            "earningsYield", "value", "day", (), (inverse, filled_step("earningsYield", inverse.name)),
            needs=("stockBasic_pe",), description="1 / price-earnings ratio, filled by the date mean.",
        )
    )
    catalogue.register_preparation("closing", _mark_closing_volume)
    catalogue.register_sessions("closing_sessions", _closing_share)
    catalogue.register(
        Factor(
            "closingVolumeShare", "closing", "closing_sessions", (), (filled_step("closingVolumeShare", "share"),),
            description="Part of a session's volume traded in its last half hour, filled by the date mean.",
        )
    )
    return catalogue


def _mark_closing_volume(bars: DataFrame) -> DataFrame:
    return bars.withColumn("closing_volume", F.when(F.col("trade_time") > CLOSING_STARTS, F.col("volume")).otherwise(0))


def _closing_share(bars: DataFrame) -> DataFrame:
    share = safe_ratio(F.sum("closing_volume").cast("double"), F.sum("volume"))
    return bars.groupBy("symbol", "trade_date").agg(share.alias("share"))


def _run(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return present(run_daily(MarketTables(spark, data_dir), new_store(spark), [name], catalogue=with_user_factors()))


def earnings_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored earnings yield of every daily bar; symbols without earnings take their date's mean."""
    return _run(spark, data_dir, "earningsYield")


def closing_volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored share of each session's volume that traded in the last half hour."""
    return _run(spark, data_dir, "closingVolumeShare")


EARNINGS_YIELD_SQL = with_tables(
    f"""SELECT symbol, trade_date, 'earningsYield' AS factor,
       {r6("coalesce(v, avg(v) OVER (PARTITION BY trade_date))")} AS value
FROM (SELECT b.symbol, b.trade_date, 1e0 / NULLIF(s.pe, 0) AS v
      FROM day_bars b LEFT JOIN basics s ON s.symbol = b.symbol AND s.trade_date = b.trade_date)"""
)
CLOSING_VOLUME_SHARE_SQL = with_tables(
    f"""SELECT symbol, trade_date, 'closingVolumeShare' AS factor,
       {r6("coalesce(v, avg(v) OVER (PARTITION BY trade_date))")} AS value
FROM (SELECT symbol, trade_date,
             CAST(sum(CASE WHEN trade_time > {CLOSING_STARTS} THEN volume ELSE 0 END) AS DOUBLE)
             / NULLIF(sum(volume), 0) AS v
      FROM minute_bars GROUP BY symbol, trade_date)"""
)
