"""Load jobs: clean each raw feed and publish it as a Parquet table.

Clean tables are written partitioned by month of ``trade_date`` and sorted by
key within files, so later date-range reads prune whole folders and skip
row groups.  Invalid minute bars are written beside the clean table with the
reason they were set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators.reshape import present
from panelforge.session import fresh_folder
from panelforge.sources.market import (
    MarketTables,
    clean_daily_bars,
    clean_daily_basic,
    clean_minute_bars,
    quarantined_minute_bars,
    read_raw,
)


def month_of(date_col: str = "trade_date") -> F.Column:
    return (F.year(date_col) * 100 + F.month(date_col)).cast("int")


def monthly_layout(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with their ``month``, range-partitioned on ``(month, *keys)`` and sorted by key.

    Spark samples the keys and cuts them into balanced ranges, so a month of
    a heavily traded symbol is split by date and time over several tasks
    (hashing on the month, or on month and symbol, would put it in one),
    while each task still writes into one or two month folders.
    """
    out = df.withColumn("month", month_of())
    return out.repartitionByRange("month", *keys).sortWithinPartitions(*keys)


def write_clean_table(df: DataFrame, path: str, keys: list[str], by_month: bool = True) -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back, in ``df``'s column order."""
    cols = df.columns
    out = df
    if by_month and "trade_date" in cols:
        monthly_layout(out, keys).write.mode("errorifexists").partitionBy("month").parquet(path)
    else:
        out.sortWithinPartitions(*keys).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path).select(*cols)


def load_daily_bars(spark: SparkSession, data_dir: str, digits: int | None = None) -> DataFrame:
    """Clean daily bars, one per ``(symbol, trade_date)``, published as a table."""
    clean = clean_daily_bars(read_raw(spark, data_dir, "stock_day_bar"))
    table = write_clean_table(clean, fresh_folder(spark, "day_bars"), ["symbol", "trade_date"])
    return present(table, digits)


def load_minute_bars(spark: SparkSession, data_dir: str, digits: int | None = None) -> DataFrame:
    """Clean minute bars with invalid bars quarantined, published as tables."""
    raw = read_raw(spark, data_dir, "stock_min_bar")
    root = fresh_folder(spark, "minute_bars")
    quarantine = quarantined_minute_bars(raw).withColumnRenamed("TradeDate", "trade_date")
    write_clean_table(quarantine, f"{root}/quarantine", ["symbol", "trade_date"])
    clean = clean_minute_bars(raw)
    table = write_clean_table(clean, f"{root}/clean", ["symbol", "trade_date", "trade_time"])
    return present(table, digits)


def load_daily_basic(spark: SparkSession, data_dir: str, digits: int | None = None) -> DataFrame:
    """Clean daily fundamentals keyed by normalised symbol, published as a table."""
    clean = clean_daily_basic(read_raw(spark, data_dir, "stock_daily_basic"))
    table = write_clean_table(clean, fresh_folder(spark, "daily_basic"), ["symbol", "trade_date"])
    return present(table, digits)


def load_benchmark_index(spark: SparkSession, data_dir: str, digits: int | None = None) -> DataFrame:
    """The benchmark index series, one row per trading day present."""
    return present(MarketTables(spark, data_dir).benchmark_index, digits)


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of invalid raw minute bars by reason."""
    raw = read_raw(spark, data_dir, "stock_min_bar")
    return quarantined_minute_bars(raw).groupBy("reason").agg(F.count(F.lit(1)).alias("bars"))
