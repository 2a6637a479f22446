"""The clean minute bars as a written table that every delivery keeps current.

Factor runs that read it neither clean nor de-duplicate the raw feed again.
Beside the bars, by month, lie the invalid rows set aside and an index of
sessions, from which refreshes tell how much history they need.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.session import staged
from panelforge.sources.factor_store import month_column, path_exists
from panelforge.sources.market import (
    BAR_MEASURES, MINUTE_BAR_SCHEMA, MINUTE_KEYS, MarketTables, latest_minute_bars, quarantined_minute_bars, received_minute_bars,
)
from panelforge.sources.session_index import SessionIndex

_BARS = (
    "symbol string, trade_date date, trade_time int, open double, high double, low double, close double, "
    "volume long, amount double, recv_ts timestamp, receipt long, month int"
)


class MinuteTable:
    """Clean minute bars, quarantine and session index under ``path``, for a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.index = SessionIndex(spark, f"{self.path}/sessions")

    def _stored(self, name: str, schema) -> DataFrame:
        path = f"{self.path}/{name}"
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    @property
    def _set_aside_schema(self):
        return self.spark.createDataFrame([], MINUTE_BAR_SCHEMA).selectExpr("*", "'' AS reason", "0 AS month").schema

    def read(self) -> DataFrame:
        """The clean bars: per key the latest of all rows folded in so far."""
        return self._stored("bars", _BARS).select(*MINUTE_KEYS, *BAR_MEASURES, "recv_ts")

    def quarantine(self) -> DataFrame:
        """Every distinct invalid row so far, with the reason."""
        return self._stored("quarantine", self._set_aside_schema).drop("month")

    def fold(self, raw: DataFrame) -> None:
        """Take in newly delivered rows of the raw feed.

        Only months that they have bars of are rewritten.  Of one key, the bar
        received last stays, whichever was folded in first, so neither repeated rows nor the
        order of deliveries matter, and a run that was stopped can be repeated.
        """
        bars = staged(latest_minute_bars(received_minute_bars(raw), "receipt").withColumn("month", month_column()), "new-bars")
        invalid = quarantined_minute_bars(raw).withColumn("month", F.coalesce(month_column("TradeDate"), F.lit(0))).distinct()
        self._merge("quarantine", self._set_aside_schema, staged(invalid, "new-invalid"), DataFrame.distinct)
        self._merge("bars", _BARS, bars, lambda all_: latest_minute_bars(all_, "receipt").withColumn("month", month_column()))
        self.index.recount(self.read(), bars.select("symbol", "trade_date").distinct())

    def _merge(self, name: str, schema, new: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Write ``new``, rows that ``merge`` leaves as they are, together with those stored of the same months."""
        merged = new
        if path_exists(self.spark, f"{self.path}/{name}"):
            months = F.broadcast(new.select("month").distinct())  # one row each
            merged = staged(merge(self._stored(name, schema).join(months, "month", "left_semi").unionByName(new)), f"merged-{name}")
        by_month = merged.hint("rebalance", "month").sortWithinPartitions("month", *[c for c in MINUTE_KEYS if c in merged.columns])
        by_month.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(f"{self.path}/{name}")


class KeptMarketTables(MarketTables):
    """Market tables whose minute bars and sessions come from a :class:`MinuteTable` instead of the raw feed."""

    def __init__(self, spark: SparkSession, data_dir: str, minute_table: MinuteTable, **options):
        super().__init__(spark, data_dir, **options)
        self.minute_table = minute_table

    @property
    def minute_bars(self) -> DataFrame:
        return self.minute_table.read()

    @property
    def minute_sessions(self) -> DataFrame:
        return self.minute_table.index.read()

    @property
    def minute_spans(self) -> DataFrame:
        return self.minute_sessions.groupBy("symbol").agg(F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"))
