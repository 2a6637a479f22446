"""A Python session aggregate gives what the same aggregate written with array functions gives."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelforge.operators.intraday import session_apply_pandas, session_vectors
from panelforge.sources.market import MarketTables


def summary_reducer():
    """Bar count, time of the first largest volume, last close; built here so it pickles by value."""

    def summary(pdf):
        vol = pdf["volume"]
        peak_time = None
        if vol.notna().any():
            peak_time = int(pdf.loc[vol.idxmax(), "trade_time"])
        return {"bars": len(pdf), "peak_time": peak_time, "last_close": pdf["close"].iloc[-1]}

    return summary


def test_python_session_aggregate_matches_array_version(spark, odd_dir):
    bars = MarketTables(spark, odd_dir).minute_bars
    got = session_apply_pandas(bars, summary_reducer(), "bars int, peak_time int, last_close double")
    vec = session_vectors(bars, {"t": "trade_time", "v": "volume", "c": "close"})
    with_volume = F.filter(F.col("bars"), lambda b: b["v"].isNotNull())
    peak = F.array_max(F.transform(with_volume, lambda b: F.struct(b["v"].alias("v"), (-b["t"]).alias("neg_t"))))
    want = vec.select(
        "symbol",
        "trade_date",
        F.size("bars").cast("int").alias("bars"),
        (-peak["neg_t"]).cast("int").alias("peak_time"),
        F.element_at(F.col("bars"), -1)["c"].alias("last_close"),
    )
    as_rows = lambda df: sorted(tuple(r) for r in df.collect())
    assert got.columns == want.columns
    assert as_rows(got) == as_rows(want)


def test_python_session_aggregate_on_built_rows(spark):
    # Made-up bars for the test.
    rows = [
        ("A", dt.date(2024, 1, 2), 34_320_000, 5, 10.0),
        ("A", dt.date(2024, 1, 2), 34_260_000, 9, 11.0),  # arrives out of time order
        ("A", dt.date(2024, 1, 2), 34_380_000, None, 12.0),
        ("B", dt.date(2024, 1, 2), 34_260_000, None, None),
    ]
    bars = spark.createDataFrame(rows, "symbol string, trade_date date, trade_time int, volume bigint, close double")
    got = session_apply_pandas(bars, summary_reducer(), "bars int, peak_time int, last_close double")
    assert sorted(tuple(r) for r in got.collect()) == [
        ("A", dt.date(2024, 1, 2), 3, 34_260_000, 12.0),
        ("B", dt.date(2024, 1, 2), 1, None, None),
    ]
