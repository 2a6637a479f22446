"""Steps that hold many bars in memory use more tasks than other shuffles, and stores write no more often than needed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelforge import session
from panelforge.operators.risk import chunked_with_halo
from panelforge.session import fresh_folder, staged
from panelforge.sources import minute_table
from panelforge.sources.factor_store import FactorStore
from panelforge.sources.market import MINUTE_BAR_SCHEMA, clean_minute_bars


def made_up_feed(spark, sessions=120):
    start, recv = dt.date(2024, 1, 1), dt.datetime(2024, 6, 1)
    rows = [("A.XA", start + dt.timedelta(days=i), 60_000 * t, 10.0, 11.0, 9.0, 10.5, 5, 50.0, recv) for i in range(sessions) for t in range(3)]
    return spark.createDataFrame(rows, MINUTE_BAR_SCHEMA)


def tasks(frame):
    return frame.select(F.spark_partition_id().alias("task")).distinct().count()


def shuffle_partitions(spark):
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_clean_minute_bars_are_not_merged_into_few_tasks(spark):
    assert tasks(clean_minute_bars(made_up_feed(spark))) > shuffle_partitions(spark)


def test_chunks_of_a_series_are_spread_over_more_tasks_than_other_shuffles(spark):
    bars = clean_minute_bars(made_up_feed(spark)).select("symbol", "trade_date", "trade_time", "close")
    assert tasks(chunked_with_halo(bars, 1, chunk_rows=4)) > shuffle_partitions(spark)


def test_larger_inputs_are_spread_over_more_tasks(spark, monkeypatch):
    feed = staged(made_up_feed(spark), "feed")
    size = session.input_bytes(feed)
    assert size > 0
    monkeypatch.setattr(session, "INPUT_BYTES_PER_TASK", size / 100)
    assert clean_minute_bars(feed).select(F.spark_partition_id()).distinct().count() > 4 * shuffle_partitions(spark)


def test_a_new_minute_table_takes_its_first_bars_as_they_are(spark, monkeypatch):
    written = []
    monkeypatch.setattr(minute_table, "staged", lambda frame, purpose: written.append(purpose) or staged(frame, purpose))
    table = minute_table.MinuteTable(spark, fresh_folder(spark, "kept"))
    table.fold(made_up_feed(spark, 3))
    assert written == ["new-bars", "new-invalid"] and table.read().count() == 9
    table.fold(made_up_feed(spark, 4))
    assert "merged-bars" in written and table.read().count() == 12


def test_an_upsert_lays_out_only_the_merged_rows(spark, monkeypatch):
    store = FactorStore(spark, fresh_folder(spark, "store"))
    rows = spark.range(12).selectExpr("'A.XA' AS symbol", "add_months(DATE '2024-01-05', int(id)) AS trade_date", "'f' AS factor", "1D AS value")
    store.upsert(rows)
    laid_out, stage = [], FactorStore._stage
    monkeypatch.setattr(FactorStore, "_stage", lambda self, df, label: laid_out.append(label) or stage(self, df, label))
    store.upsert(rows.withColumn("value", F.lit(2.0)))
    assert laid_out == ["merge"]
    assert [r.value for r in store.read().collect()] == [2.0] * 12
