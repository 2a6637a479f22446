"""A written table of sessions, so that jobs needn't read the minute feed to find them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions.columns import normalise_code
from panelforge.session import staged
from panelforge.sources.factor_store import month_column, path_exists
from panelforge.sources.market import MarketTables, count_sessions, with_keys

SESSION = ["symbol", "trade_date"]
_COLUMNS = "symbol string, trade_date date, bars long, first_time int, last_time int"


class SessionIndex:
    """Bar count and first and last bar time per symbol and session, by month under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(f"{_COLUMNS}, month int").parquet(self.path)

    def read(self) -> DataFrame:
        """The indexed sessions; none before the first update."""
        return self._stored().drop("month") if path_exists(self.spark, self.path) else self.spark.createDataFrame([], _COLUMNS)

    def update(self, tables: MarketTables, received_after=None) -> None:
        """Bring the sessions up to date that had deliveries after ``received_after``.

        Only those sessions are counted again, from all their deliveries, so a
        repeated or corrected bar never counts twice, and only their months are
        rewritten.  A new index counts every session.
        """
        if not path_exists(self.spark, self.path):
            self.recount(tables.minute_bars, None)
            return
        late = MarketTables(self.spark, tables.data_dir, received_after=received_after, landing_dir=tables.landing_dir)
        keys = late.raw("stock_min_bar").select(normalise_code("symbol").alias("symbol"), F.col("TradeDate").alias("trade_date"))
        self.recount(tables.minute_bars, staged(with_keys(keys).distinct(), "touched-sessions"))

    def recount(self, clean: DataFrame, touched: DataFrame | None) -> None:
        """Count the sessions in ``touched`` again from all clean bars; a new index counts every session."""
        if touched is None or not path_exists(self.spark, self.path):
            self._write(count_sessions(clean), "errorifexists")
            return
        first, last = touched.agg(F.min("trade_date"), F.max("trade_date")).first()
        if first is None:
            return
        bars = clean.where(F.col("trade_date").between(F.lit(first), F.lit(last)))
        counted = count_sessions(bars.join(touched, SESSION, "left_semi"))
        months = touched.select(month_column().alias("month")).distinct()
        others = self._stored().join(F.broadcast(months), "month", "left_semi").drop("month").join(touched, SESSION, "left_anti")
        self._write(staged(others.unionByName(counted), "sessions"), "overwrite")

    def _write(self, sessions: DataFrame, mode: str) -> None:
        by_month = sessions.withColumn("month", month_column()).hint("rebalance", "month")
        by_month.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(self.path)
