"""Warm refresh of the minute tail-risk factors and the store coverage report."""

from __future__ import annotations

import datetime as dt

from panelforge.plans.compute import compute_minute
from panelforge.plans.runs import run_daily, run_minute
from panelforge.session import fresh_folder
from panelforge.sources.factor_store import FactorStore
from panelforge.sources.market import MINUTE_BAR_SCHEMA, MarketTables

START = dt.date(2024, 3, 4)


def _raw_bars(spark, folder):
    """Made-up bars: a liquid symbol with 200 bars a session, a sparse one with 3, and a repeated bar."""
    recv = dt.datetime(2024, 3, 10, 8, 0)
    rows = []
    for day in range(1, 8):
        d = dt.date(2024, 3, day)
        for i in range(200):
            px = 10.0 + ((i * 7 + day * 3) % 23) / 10.0
            rows.append(("1000001.XA", d, 34_260_000 + i * 60_000, px, px + 0.1, px - 0.1, px, 100 + i, 1000.0, recv))
        for i in range(3):
            px = 5.0 + ((i + day) % 5) / 10.0
            rows.append(("2000002.XB", d, 34_260_000 + i * 60_000, px, px, px, px, 10, 50.0, recv))
    rows.append(rows[0])
    spark.createDataFrame(rows, MINUTE_BAR_SCHEMA).write.parquet(f"{folder}/stock_min_bar.parquet")


def test_store_with_no_rows_reads_empty(spark):
    store = FactorStore(spark, fresh_folder(spark, "empty_store"), "minute")
    store.upsert(spark.createDataFrame([], store.schema))
    assert store.read().count() == 0
    assert store.coverage().count() == 0


def test_coverage_counts_rows_nulls_and_symbols(spark, tiny_dir):
    store = FactorStore(spark, fresh_folder(spark, "coverage_store"))
    run_daily(MarketTables(spark, tiny_dir), store, ["interDayReturn", "shio"])
    rows = store.read().collect()
    expected = {}
    for r in rows:
        key = (r.factor, r.trade_date.year * 100 + r.trade_date.month)
        n, nulls, syms = expected.get(key, (0, 0, set()))
        expected[key] = (n + 1, nulls + (r.value is None), syms | {r.symbol})
    got = {(r.factor, r.month): (r.rows, r.null_values, r.symbols) for r in store.coverage().collect()}
    assert got == {k: (n, nulls, len(s)) for k, (n, nulls, s) in expected.items()}


def test_late_bars_reach_the_minute_store(spark, small_dir):
    from panelforge.plans.runs import reprocess_late_bars

    cutoff = dt.datetime(2024, 12, 20, tzinfo=dt.timezone.utc)
    names = ["interDayReturn"]
    daily = FactorStore(spark, fresh_folder(spark, "late_daily"))
    minute = FactorStore(spark, fresh_folder(spark, "late_minute"), "minute")
    before = MarketTables(spark, small_dir, received_until=cutoff)
    run_daily(before, daily, names)
    run_minute(before, minute)
    first = reprocess_late_bars(MarketTables(spark, small_dir), daily, cutoff, names, minute_store=minute)
    assert first is not None

    full = MarketTables(spark, small_dir)
    want = {(r.factor, r.symbol, r.trade_date, r.trade_time): r.value for r in compute_minute(full).collect()}
    got = {(r.factor, r.symbol, r.trade_date, r.trade_time): r.value for r in minute.read().collect()}
    assert got.keys() == want.keys()
    assert all(abs((got[k] or 0.0) - (want[k] or 0.0)) < 1e-12 for k in want)


def test_failed_overwrite_keeps_the_stage_for_restore(spark, monkeypatch):
    store = FactorStore(spark, fresh_folder(spark, "restore_store"))
    schema = "symbol string, trade_date date, factor string, value double"
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    store.upsert(spark.createDataFrame([("A", d1, "f", 1.0), ("B", d1, "f", 2.0)], schema))
    real_restore = FactorStore.restore
    kept = []

    def failing_restore(self, stage):
        kept.append(stage)
        raise RuntimeError("simulated loss of the writer")

    monkeypatch.setattr(FactorStore, "restore", failing_restore)
    try:
        store.upsert(spark.createDataFrame([("A", d2, "f", 3.0)], schema))
    except RuntimeError as err:
        assert kept[0] in "".join(getattr(err, "__notes__", []))
    else:
        raise AssertionError("the upsert should have failed")
    monkeypatch.setattr(FactorStore, "restore", real_restore)
    assert [stage.rstrip("/").rsplit("/", 1)[-1] for stage in store.pending_stages()] == [
        kept[0].rstrip("/").rsplit("/", 1)[-1]
    ]
    store.restore(kept[0])
    got = {(r.symbol, r.trade_date): r.value for r in store.read().collect()}
    assert got == {("A", d1): 1.0, ("B", d1): 2.0, ("A", d2): 3.0}


def test_empty_upsert_into_an_existing_store_changes_nothing(spark):
    store = FactorStore(spark, fresh_folder(spark, "empty_upsert"))
    schema = "symbol string, trade_date date, factor string, value double"
    store.upsert(spark.createDataFrame([("A", dt.date(2024, 3, 1), "f", 1.0)], schema))
    store.upsert(spark.createDataFrame([], schema))
    assert [(r.symbol, r.value) for r in store.read().collect()] == [("A", 1.0)]
