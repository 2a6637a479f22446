"""Hand-worked cases: replaced ranges, dates outside the calendar, codes with white space."""

from __future__ import annotations

import datetime as dt

import pytest

from panelforge.functions import normalise_code
from panelforge.session import fresh_folder
from panelforge.sources.factor_store import FactorStore

DAY = "symbol string, trade_date date, factor string, value double"


def _dates(store):
    return sorted((r.factor, str(r.trade_date), r.value) for r in store.read().collect())


@pytest.mark.parametrize("frequency", ["daily", "minute"])
def test_replaced_range_holds_only_the_rows_of_the_run(spark, frequency):
    minute = frequency == "minute"
    store = FactorStore(spark, fresh_folder(spark, "ranges"), *(["minute"] if minute else []))

    def rows(*cells):
        full = [(s, dt.date.fromisoformat(d), f, v) for s, d, f, v in cells]
        frame = spark.createDataFrame(full, DAY)
        return frame.selectExpr("*", "34260000 AS trade_time") if minute else frame

    store.upsert(rows(("1.XA", "2024-03-05", "f", 1.0), ("1.XA", "2024-04-05", "f", 2.0), ("1.XA", "2024-04-05", "g", 3.0)))
    span = ("2024-03-01", "2024-04-30")
    store.upsert(rows(("1.XA", "2024-03-06", "f", 4.0)), replace_range=span)
    assert _dates(store) == [("f", "2024-03-06", 4.0), ("g", "2024-04-05", 3.0)]
    store.upsert(rows(), replace_range=span, factors=["f"])
    assert _dates(store) == [("g", "2024-04-05", 3.0)]


def test_codes_compare_without_any_white_space_around(spark):
    codes = spark.createDataFrame([("1.xa\t",), (" 1.XA\r\n",), ("1.XA",)], "c string")
    assert codes.select(normalise_code("c").alias("c")).distinct().count() == 1


def test_a_large_day_of_one_factor_spreads_over_several_tasks(spark):
    rows = spark.range(0, 200_000, 1, 4).selectExpr(
        "concat(id, '.XA') AS symbol", "DATE '2024-03-05' AS trade_date", "'f' AS factor", "rand(1) AS value"
    )

    def files(purpose):
        store = FactorStore(spark, fresh_folder(spark, purpose))
        store.upsert(rows)
        assert store.read().count() == 200_000
        return len(spark.read.parquet(store.path).inputFiles())

    assert files("small") == 1
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(setting, "512k")
    try:
        assert files("large") > 1
    finally:
        spark.conf.unset(setting)
