"""Late bars folded in by the streaming job leave the store equal to a fresh full run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelforge.plans.compute import compute_long
from panelforge.plans.runs import run_daily
from panelforge.session import fresh_folder
from panelforge.sources.factor_store import FactorStore
from panelforge.sources.market import RAW_SCHEMAS, MarketTables, read_raw
from panelforge.streaming import start_late_bar_stream

CUTOFF = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)
NAMES = ["interDayReturnReverse_avg20", "umrTR10", "shio_avg20", "riskTurnoverRate"]


def test_stream_of_late_bars_matches_full_run(spark, tiny_dir):
    base = fresh_folder(spark, "stream_raw")
    landing = fresh_folder(spark, "stream_landing")
    for table in RAW_SCHEMAS:
        df = read_raw(spark, tiny_dir, table)
        if "recv_ts" in df.columns:
            df.where(F.col("recv_ts") > F.lit(CUTOFF)).write.parquet(f"{landing}/{table}")
            df = df.where(F.col("recv_ts") <= F.lit(CUTOFF))
        df.write.parquet(f"{base}/{table}.parquet")

    store = FactorStore(spark, fresh_folder(spark, "stream_store"))
    run_daily(MarketTables(spark, base), store, NAMES)
    query = start_late_bar_stream(
        spark, base, landing, store, fresh_folder(spark, "stream_checkpoint"), NAMES, available_now=True
    )
    query.awaitTermination(600)
    assert query.exception() is None

    got = {(r.factor, r.symbol, r.trade_date): r.value for r in store.read().collect()}
    want = {
        (r.factor, r.symbol, r.trade_date): r.value
        for r in compute_long(MarketTables(spark, tiny_dir), NAMES).collect()
    }
    assert got.keys() == want.keys()
    assert all(abs((got[k] or 0.0) - (want[k] or 0.0)) < 1e-12 for k in want)


def test_stream_restarts_from_its_checkpoint(spark, tiny_dir):
    """Two landing rounds, two runs on one checkpoint: the second folds in only the new files."""
    second_cut = dt.datetime(2024, 12, 27, tzinfo=dt.timezone.utc)
    base = fresh_folder(spark, "restart_raw")
    landing = fresh_folder(spark, "restart_landing")
    late = {}
    for table in RAW_SCHEMAS:
        df = read_raw(spark, tiny_dir, table)
        if "recv_ts" in df.columns:
            late[table] = df.where(F.col("recv_ts") > F.lit(CUTOFF))
            df = df.where(F.col("recv_ts") <= F.lit(CUTOFF))
        df.write.parquet(f"{base}/{table}.parquet")
    for table, rows in late.items():
        rows.where(F.col("recv_ts") <= F.lit(second_cut)).write.parquet(f"{landing}/{table}/round=1")

    names = ["interDayReturn_avg20", "shio"]
    store = FactorStore(spark, fresh_folder(spark, "restart_store"))
    run_daily(MarketTables(spark, base), store, names)
    checkpoint = fresh_folder(spark, "restart_checkpoint")
    first = start_late_bar_stream(spark, base, landing, store, checkpoint, names, available_now=True)
    first.awaitTermination(600)
    assert first.exception() is None
    batches_after_first = len(first.recentProgress)

    for table, rows in late.items():
        rows.where(F.col("recv_ts") > F.lit(second_cut)).write.parquet(f"{landing}/{table}/round=2")
    second = start_late_bar_stream(spark, base, landing, store, checkpoint, names, available_now=True)
    second.awaitTermination(600)
    assert second.exception() is None
    assert batches_after_first >= 1
    processed = sum(p["numInputRows"] for p in second.recentProgress)
    assert 0 < processed <= sum(r.count() for r in late.values())

    got = {(r.factor, r.symbol, r.trade_date): r.value for r in store.read().collect()}
    want = {
        (r.factor, r.symbol, r.trade_date): r.value
        for r in compute_long(MarketTables(spark, tiny_dir), names).collect()
    }
    assert got.keys() == want.keys()
    assert all(abs((got[k] or 0.0) - (want[k] or 0.0)) < 1e-12 for k in want)
