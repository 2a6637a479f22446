"""Source descriptions: which physical columns a source exposes under which names.

A measure of a source is exposed as ``<source>_<indicator>``; a request may
name the short indicator (``close``) or the full name
(``stockDayKBar_close``).  Unknown names are an error.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.sources.market import BASIC_MEASURES, MarketTables


@dataclass(frozen=True)
class Source:
    """A table with its standard keys and its logical-to-physical measure names.

    ``read`` gives the table under its standard key names; ``unique`` says that no key repeats.
    """

    name: str
    keys: tuple[str, ...]
    indicators: dict[str, str] = field(default_factory=dict)
    frequency: str = "day"
    read: Callable[[MarketTables], DataFrame] | None = None
    unique: bool = False

    def full_name(self, indicator: str) -> str:
        if indicator in self.indicators:
            return indicator
        full = f"{self.name}_{indicator}"
        if full in self.indicators:
            return full
        raise KeyError(f"unknown indicator {indicator!r} of source {self.name!r}")

    @property
    def is_daily(self) -> bool:
        return self.frequency.lower() in ("day", "d", "daily")


def _measures(source: str, physical: Sequence[str]) -> dict[str, str]:
    return {f"{source}_{p}": p for p in physical}


# The sources the built-in factors read, with their clean key names.
DAY_BARS = Source(
    "stockDayKBar",
    ("symbol", "trade_date"),
    _measures("stockDayKBar", ("open", "high", "low", "close", "volume", "amount")),
    read=lambda tables: tables.day_bars,
    unique=True,
)
DAY_INDEX = Source(
    "stockDayIndex",
    ("trade_date",),
    _measures("stockDayIndex", ("open", "high", "low", "close", "pct_chg", "pre_close", "volume", "amount")),
    read=lambda tables: tables.benchmark_index,
    unique=True,
)
MINUTE_BARS = Source(
    "stockMin1KBar",
    ("symbol", "trade_date", "trade_time"),
    _measures("stockMin1KBar", ("open", "high", "low", "close", "volume", "amount")),
    frequency="minute",
    read=lambda tables: tables.minute_bars,
    unique=True,
)
DAY_BASIC = Source(
    "stockBasic",
    ("symbol", "trade_date"),
    _measures("stockBasic", BASIC_MEASURES),
    read=lambda tables: tables.daily_basic,
    unique=True,
)
STOCK_INFO = Source(
    "stockInfo",
    ("symbol",),
    _measures("stockInfo", ("name", "exchange", "board", "industry", "list_date", "delist_date")),
    frequency="static",
    read=lambda tables: tables.stock_info,
)

# Sources by name, in the order in which they join a working table.
SOURCES = {s.name: s for s in (DAY_BARS, MINUTE_BARS, DAY_INDEX, DAY_BASIC, STOCK_INFO)}


def user_source(name: str, keys: Sequence[str], measures: Sequence[str], read: Callable[[MarketTables], DataFrame]) -> Source:
    """A table of the user's own; a factor names its measures ``<name>_<measure>``."""
    return Source(name, tuple(keys), _measures(name, measures), read=read)


def project_indicators(df: DataFrame, source: Source, requested: Sequence[str]) -> DataFrame:
    """Keys plus the requested measures under their logical names, values unchanged."""
    names = [source.full_name(r) for r in requested]
    keys = [k for k in source.keys if k in df.columns]
    return df.select(*keys, *[F.col(source.indicators[n]).alias(n) for n in names])
