"""Command-line runs of the factor engine.

Each command reads the raw feeds from ``--data`` and writes to a factor store
(``--store``, and ``--minute-store`` for minute factors).  On a cluster, ship
the package (for example as ``panelforge.zip``) and submit this file::

    spark-submit --py-files panelforge.zip panelforge/cli.py daily --data /raw --store /factors/day
    ... daily    --data /raw --store /factors/day [--factors a,b] [--start D] [--end D] [--rebuild]
    ... minute   --data /raw --minute-store /factors/minute [--start D] [--end D] [--rebuild]
    ... refresh  --data /raw --store /factors/day --start D [--end D] [--minute-store /factors/minute]
    ... late     --data /raw --store /factors/day --received-until TS [--minute-store /factors/minute]
    ... coverage --store /factors/day
    ... bars     --data /raw --minute-table /clean/minute [--received-after TS]

``bars`` keeps the clean minute bars as a table, from new deliveries alone;
``daily``, ``minute`` and ``refresh`` read it with ``--minute-table``.

``python -m panelforge <command> ...`` does the same with the session that
``getOrCreate`` finds.  The session's settings (master, executors, and
``spark.checkpoint.dir``, which must name a shared folder) come from the
launcher; nothing here sets them.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from panelforge.plans.runs import refresh, refresh_minute, reprocess_late_bars, run_daily, run_minute
from panelforge.session import fresh_folder
from panelforge.sources.factor_store import FactorStore
from panelforge.sources.market import DEFAULT_BENCHMARK, MarketTables
from panelforge.sources.minute_table import KeptMarketTables, MinuteTable


def _names(text: str | None) -> list[str] | None:
    return [n.strip() for n in text.split(",") if n.strip()] if text else None


def _instant(text: str) -> dt.datetime:
    stamp = dt.datetime.fromisoformat(text)
    return stamp if stamp.tzinfo else stamp.replace(tzinfo=dt.timezone.utc)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="panelforge", description="Compute equity factors into factor stores.")
    commands = parser.add_subparsers(dest="command", required=True)

    def command(name: str, help_text: str, store: bool = True, minute_store: bool = False, data: bool = True):
        p = commands.add_parser(name, help=help_text)
        if data:
            p.add_argument("--data", required=True, help="folder holding the raw feeds")
            p.add_argument("--benchmark", default=DEFAULT_BENCHMARK, help="index code of the benchmark")
        if store:
            p.add_argument("--store", required=True, help="daily factor store")
        if name in ("daily", "minute", "refresh", "bars"):
            p.add_argument("--minute-table", required=name == "bars", help="table of clean minute bars")
        if minute_store:
            p.add_argument("--minute-store", required=name == "minute", help="minute factor store")
        return p

    daily = command("daily", "compute daily factors into the daily store")
    daily.add_argument("--factors", help="comma-separated names; default every enabled daily factor")
    daily.add_argument("--start")
    daily.add_argument("--end")
    daily.add_argument("--rebuild", action="store_true")

    minute = command("minute", "compute the minute tail-risk factors", store=False, minute_store=True)
    minute.add_argument("--start")
    minute.add_argument("--end")
    minute.add_argument("--rebuild", action="store_true")

    warm = command("refresh", "recompute a range with warm windows", minute_store=True)
    warm.add_argument("--factors")
    warm.add_argument("--start", required=True)
    warm.add_argument("--end")

    late = command("late", "fold in bars received after a cutoff", minute_store=True)
    late.add_argument("--factors")
    late.add_argument("--received-until", required=True, help="ISO timestamp; UTC when no offset is given")

    bars = command("bars", "fold deliveries into the table of clean minute bars", store=False)
    bars.add_argument("--received-after", help="ISO timestamp; only later deliveries are read")

    command("coverage", "rows, NULL values and symbols per factor and month", data=False)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> dict:
    """Run one command; returns a small summary that is also printed as JSON."""
    args = build_parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"panelforge-{args.command}").getOrCreate()
    summary: dict = {"command": args.command}
    if args.command == "coverage":
        summary["report"] = fresh_folder(spark, "coverage")
        coverage = FactorStore(spark, args.store).coverage().orderBy("factor", "month")
        coverage.write.csv(summary["report"], header=True)
        summary["partitions"] = spark.read.schema(coverage.schema).csv(summary["report"], header=True).count()
        print(json.dumps(summary))
        return summary

    if args.command == "bars":
        after = _instant(args.received_after) if args.received_after else None
        MinuteTable(spark, args.minute_table).fold(MarketTables(spark, args.data, received_after=after).raw("stock_min_bar"))
        print(json.dumps(summary))
        return summary

    tables = MarketTables(spark, args.data, benchmark=args.benchmark)
    if getattr(args, "minute_table", None):
        tables = KeptMarketTables(spark, args.data, MinuteTable(spark, args.minute_table), benchmark=args.benchmark)
    daily_store = FactorStore(spark, args.store) if getattr(args, "store", None) else None
    minute_store = FactorStore(spark, args.minute_store, "minute") if getattr(args, "minute_store", None) else None
    if args.command == "daily":
        run_daily(tables, daily_store, _names(args.factors), args.start, args.end, rebuild=args.rebuild)
    elif args.command == "minute":
        run_minute(tables, minute_store, None, args.start, args.end, rebuild=args.rebuild)
    elif args.command == "refresh":
        refresh(tables, daily_store, _names(args.factors), args.start, args.end)
        if minute_store is not None:
            refresh_minute(tables, minute_store, None, args.start, args.end)
    elif args.command == "late":
        first = reprocess_late_bars(
            tables, daily_store, _instant(args.received_until), _names(args.factors), minute_store=minute_store
        )
        summary["first_recomputed_date"] = first.isoformat() if first else None
    print(json.dumps(summary))
    return summary


if __name__ == "__main__":
    main(sys.argv[1:])
