"""Neutral exposures: a worked case, their laws, and the job against its SQL."""

from __future__ import annotations

import math

import numpy as np
import pytest
from panelforge.operators.neutral import neutral_values

SCHEMA = "factor string, trade_date int, symbol string, value double, size double, industry string"


def test_rest_equals_that_of_a_dense_fit(spark):
    rng = np.random.default_rng(2)
    rows = []
    for day in range(3):
        for i in range(60):
            group = None if i % 7 == 0 else f"g{i % 4}"
            value = None if i == 5 else float(rng.normal() + (i % 4))
            rows.append(("f", day, f"s{i}", value, None if i == 9 else float(rng.normal(10, 2)), group))
        rows.append(("f", day, "alone", 9.0, 3.0, "single"))
    rows += [("flat", 0, f"s{i}", float(i), 5.0, "g") for i in range(4)] + [("none", 0, "s1", None, None, None)]
    got = {(r.factor, r.trade_date, r.symbol): r.neutral for r in neutral_values(spark.createDataFrame(rows, SCHEMA), "value", "size", "industry").collect()}
    assert len(got) == len(rows)
    for day in range(3):
        used = [r for r in rows if r[0] == "f" and r[1] == day and r[3] is not None and r[4] is not None]
        groups = sorted({str(r[5]) for r in used})
        x = np.array([[r[4], *(float(str(r[5]) == g) for g in groups)] for r in used])
        y = np.array([r[3] for r in used])
        rest = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
        for r, want in zip(used, rest):
            assert got[r[:3]] == pytest.approx(want, abs=1e-9)
        assert got["f", day, "alone"] == 0
        assert got["f", day, "s5"] is None and got["f", day, "s9"] is None
        for g in groups:
            assert sum(got[r[:3]] for r in used if str(r[5]) == g) == pytest.approx(0, abs=1e-9)
    assert [got["flat", 0, f"s{i}"] for i in range(4)] == [-1.5, -0.5, 0.5, 1.5]
    assert got["none", 0, "s1"] is None


def test_rows_laid_out_by_date_are_not_shuffled_again(spark):
    rows = spark.createDataFrame([("f", 1, "s", 1.0, 2.0, "g")], SCHEMA).repartition("trade_date")
    plan = neutral_values(rows, "value", "size", "industry")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
