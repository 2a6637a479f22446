"""The command-line runs write the same stores as the library calls."""

from __future__ import annotations

from panelforge.cli import main
from panelforge.plans.compute import compute_long
from panelforge.session import fresh_folder
from panelforge.sources.factor_store import FactorStore
from panelforge.sources.market import MarketTables


def test_daily_refresh_late_and_coverage_commands(spark, tiny_dir):
    store = fresh_folder(spark, "cli_day")
    minute = fresh_folder(spark, "cli_minute")
    names = "interDayReturn,shio_avg20"
    assert main(["daily", "--data", tiny_dir, "--store", store, "--factors", names], spark)["command"] == "daily"
    assert main(["minute", "--data", tiny_dir, "--minute-store", minute], spark)["command"] == "minute"
    main(["refresh", "--data", tiny_dir, "--store", store, "--factors", names, "--start", "2024-12-01",
          "--minute-store", minute], spark)
    late = main(["late", "--data", tiny_dir, "--store", store, "--factors", names,
                 "--received-until", "2024-12-30T00:00:00"], spark)
    assert late["first_recomputed_date"] is not None

    got = {(r.factor, r.symbol, r.trade_date): r.value for r in FactorStore(spark, store).read().collect()}
    want = {
        (r.factor, r.symbol, r.trade_date): r.value
        for r in compute_long(MarketTables(spark, tiny_dir), names.split(",")).collect()
    }
    assert got.keys() == want.keys()
    assert all(abs((got[k] or 0.0) - (want[k] or 0.0)) < 1e-12 for k in want)
    assert FactorStore(spark, minute, "minute").read().count() > 0

    summary = main(["coverage", "--store", store], spark)
    groups = {(factor, day.year * 100 + day.month) for factor, _, day in got}
    assert summary["partitions"] == len(groups)


def test_rebuild_and_coverage_of_a_missing_store(spark, tiny_dir):
    assert main(["coverage", "--store", fresh_folder(spark, "cli_nothing")], spark)["partitions"] == 0
    store = fresh_folder(spark, "cli_rebuild")
    main(["daily", "--data", tiny_dir, "--store", store, "--factors", "riskTR10"], spark)
    main(["daily", "--data", tiny_dir, "--store", store, "--factors", "interDayReturn", "--rebuild"], spark)
    assert {r.factor for r in FactorStore(spark, store).factors().collect()} == {"interDayReturn"}
