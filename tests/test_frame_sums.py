"""Trailing frame sums of constant cost against exact arithmetic."""

from __future__ import annotations

import datetime as dt
import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from panelforge.operators.risk import block_moments, tail_risk


@pytest.mark.parametrize("rows", [1, 2, 7, 40])
def test_frames_hold_their_last_rows(spark, rows):
    values = [None if i % 11 < 3 else float(i * i % 17) for i in range(100)]
    frame = spark.createDataFrame([("A", i, v) for i, v in enumerate(values)] + [("B", 0, 5.0)], "symbol string, pos long, v double")
    frame = frame.withColumn("_block", F.floor(F.col("pos") / rows))
    for stage in block_moments("v", rows, ("symbol",)):
        frame = frame.select("*", *[c.alias(n) for n, c in stage.items()])
    got = {r.pos: (r._n, r._s1, r._s2) for r in frame.where("symbol = 'A'").collect()}
    for i in range(100):
        own = [v for v in values[max(0, i - rows + 1) : i + 1] if v is not None]
        want = (len(own), sum(own), sum(v * v for v in own)) if own else (0, None, None)
        assert got[i] == want, i


def test_quiet_stretch_after_a_jump_keeps_its_precision(spark):
    """A high price that hardly moves, after one that fell by nine tenths."""
    close = [1e6 if i < 70 else 1e5 + 0.01 * (i % 5) for i in range(700)]
    start = dt.datetime(2024, 1, 2, 9, 30)
    times = [start + dt.timedelta(days=i // 100, minutes=i % 100) for i in range(700)]
    bars = spark.createDataFrame([("A", t.date(), t, c) for t, c in zip(times, close)], "symbol string, trade_date date, trade_time timestamp, close double")
    lag, rows = 10, 30
    got = {r.pos: r for r in tail_risk(bars, lag, rows, chunk_rows=128).collect()}
    assert len(got) == 700
    returns = [Fraction(0)] * lag + [max(Fraction(-99, 100), (Fraction(close[i]) - Fraction(close[i - lag])) / Fraction(close[i])) for i in range(lag, 700)]
    for i in range(1, 700):
        own = returns[max(0, i - rows + 1) : i + 1]
        mean = sum(own) / len(own)
        deviation = math.sqrt(sum((r - mean) ** 2 for r in own) / (len(own) - 1))
        assert got[i]["var"] == pytest.approx(1.6448536269514715 * deviation - float(mean), abs=1e-9), i


def test_chunks_keep_all_shuffle_partitions(spark):
    """Merged by their few shuffled bytes, chunks would need far more memory in one task's windows."""
    bars = spark.createDataFrame([("a", 1, t, 1.0) for t in range(50)], "symbol string, trade_date int, trade_time int, close double")
    out = tail_risk(bars, lag=3, rows=4, chunk_rows=10)
    assert out.rdd.getNumPartitions() == 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
