"""The kept table of clean minute bars: deliveries in any order, and runs that read it."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from panelforge.jobs.store_jobs import minute_table_upkeep
from panelforge.plans.runs import refresh, refresh_minute
from panelforge.session import fresh_folder
from panelforge.sources.factor_store import FactorStore
from panelforge.sources.market import MINUTE_BAR_SCHEMA, MarketTables, clean_minute_bars, count_sessions, quarantined_minute_bars
from panelforge.sources.minute_table import KeptMarketTables, MinuteTable


def rows(df):
    return sorted(map(tuple, df.select(sorted(df.columns)).collect()), key=str)


def test_deliveries_in_any_order_give_the_same_tables(spark):
    """Made-up deliveries: corrections, repeats, invalid rows and a code in small letters."""
    rng = random.Random(3)
    feed = []
    for i in range(240):
        day, time = dt.date(2024, rng.choice([1, 2, 3]), rng.randint(1, 3)), 60_000 * rng.randint(1, 6)
        low = rng.choice([None, 9.0, 9.0, 9.0, 12.0])
        recv = dt.datetime(2024, 4, 1) + dt.timedelta(minutes=i // 2)
        feed.append((rng.choice(["A.XA", "a.xa", "B.XA"]), day, time, 10.0, 11.0, low, float(i), rng.choice([5, 5, 5, -1, None]), 1.0, recv))
    feed += feed[:40]
    whole = spark.createDataFrame(feed, MINUTE_BAR_SCHEMA)
    want, invalid = clean_minute_bars(whole), quarantined_minute_bars(whole).distinct()
    for order in range(2):
        mixed = feed[:]
        random.Random(order).shuffle(mixed)
        table = MinuteTable(spark, fresh_folder(spark, "kept"))
        for part in (mixed[:100], mixed[100:], mixed[:30], []):
            table.fold(spark.createDataFrame(part, MINUTE_BAR_SCHEMA))
        assert rows(table.read()) == rows(want)
        assert rows(table.quarantine()) == rows(invalid)
        assert rows(table.index.read()) == rows(count_sessions(want))


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_kept_table_equals_the_cleaned_feed(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert rows(minute_table_upkeep(spark, folder)) == rows(MarketTables(spark, folder).minute_bars)


def test_refreshes_from_the_kept_table_never_read_the_feed(spark, small_dir, monkeypatch):
    raw, start = MarketTables(spark, small_dir), dt.date(2024, 12, 16)
    table = MinuteTable(spark, fresh_folder(spark, "kept"))
    table.fold(raw.raw("stock_min_bar"))
    kept = KeptMarketTables(spark, small_dir, table)
    read = MarketTables.raw

    def guarded(self, name):
        assert self is not kept or name != "stock_min_bar"
        return read(self, name)

    monkeypatch.setattr(MarketTables, "raw", guarded)
    day = lambda t: refresh(t, FactorStore(spark, fresh_folder(spark, "d")), ["shio_avg20"], start)
    minute = lambda t: refresh_minute(t, FactorStore(spark, fresh_folder(spark, "m"), "minute"), ["vaR240_m120"], start)
    for run in (day, minute):
        ours, theirs = ({tuple(r)[:-1]: r.value for r in run(t).collect()} for t in (kept, raw))
        assert ours == pytest.approx(theirs) and ours
