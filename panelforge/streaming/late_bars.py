"""Fold late bar deliveries into the factor store as they land.

Late or corrected bars arrive as Parquet files in a landing folder, one
subfolder per bar feed (``stock_day_bar``, ``stock_min_bar``).  A Structured
Streaming query watches both subfolders; for each micro-batch it takes the
earliest trade date that arrived and refreshes the store from that date on
with warm windows, exactly as a batch reprocessing would.  The file source
and the checkpoint make the job restartable: a batch that was interrupted is
replayed, and replaying a refresh gives the same store.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelforge.plans.catalogue import CATALOGUE, Catalogue
from panelforge.plans.runs import refresh, refresh_minute
from panelforge.sources.factor_store import FactorStore, hadoop_path
from panelforge.sources.market import LANDING_TABLES, RAW_SCHEMAS, MarketTables


def landing_dates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """A stream of the trade dates of bar files arriving in the landing folder.

    A feed's folder is created if it isn't there yet, so that its first file is seen.
    """
    for t in LANDING_TABLES:
        folder, fs = hadoop_path(spark, f"{landing_dir.rstrip('/')}/{t}")
        fs.mkdirs(folder)
    streams = [
        spark.readStream.schema(RAW_SCHEMAS[t])
        .option("recursiveFileLookup", "true")
        .parquet(f"{landing_dir.rstrip('/')}/{t}")
        .select(F.col("TradeDate").alias("trade_date"))
        for t in LANDING_TABLES
    ]
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def start_late_bar_stream(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    store: FactorStore,
    checkpoint: str,
    names: Iterable[str] | None = None,
    catalogue: Catalogue = CATALOGUE,
    available_now: bool = False,
    minute_store: FactorStore | None = None,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it processes what has landed and stops.

    With ``minute_store`` the minute tail-risk factors are refreshed from the
    same date as well.
    """
    names = list(names) if names is not None else None

    def fold_in(batch: DataFrame, batch_id: int) -> None:
        first = batch.agg(F.min("trade_date")).first()[0]
        if first is None:
            return
        tables = MarketTables(spark, data_dir, landing_dir=landing_dir)
        refresh(tables, store, names, first, None, catalogue)
        if minute_store is not None:
            refresh_minute(tables, minute_store, None, first, None)

    writer = landing_dates(spark, landing_dir).writeStream.foreachBatch(fold_in).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
