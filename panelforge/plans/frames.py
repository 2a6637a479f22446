"""Spine frames: the working tables on which factors are computed.

Inputs are restricted to the requested date range *before* any window runs,
so windows start cold at ``start`` unless a caller widens the range on
purpose (see ``plans.refresh``).  The date predicate sits on the raw scan's
date column, so Parquet row groups outside the range are skipped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.operators.intraday import session_smoothed_volume, session_tide
from panelforge.operators.joins import JoinStep, first_match, join_chain, nulls_last
from panelforge.sources.catalog import DAY_BARS, DAY_BASIC, SOURCES, Source
from panelforge.sources.market import MarketTables

DateLike = dt.date | str | None


def as_date(d: DateLike) -> dt.date | None:
    if d is None or d == "":
        return None
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def date_range_predicate(column: str | Column, start: DateLike = None, end: DateLike = None) -> Column:
    """Inclusive range on a date column; a missing bound is open."""
    c = F.col(column) if isinstance(column, str) else column
    s, e = as_date(start), as_date(end)
    cond = F.lit(True)
    if s is not None:
        cond = cond & (c >= F.lit(s))
    if e is not None:
        cond = cond & (c <= F.lit(e))
    return cond


def filter_date_range(df: DataFrame, start: DateLike = None, end: DateLike = None, column: str = "trade_date") -> DataFrame:
    """Keep rows whose date lies in ``[start, end]``; undated tables pass through whole."""
    if column not in df.columns:
        return df
    if as_date(start) is None and as_date(end) is None:
        return df
    return df.where(date_range_predicate(column, start, end))


# Short names a factor may ask for.
SHORT_NAMES = {"pct_chg": "stockDayIndex_pct_chg", "turnover": "stockBasic_turnover_rate"}


def measures_by_source(needs: Iterable[str], sources: Mapping[str, Source] = SOURCES) -> dict[str, list[Column]]:
    """The columns to read of each source, under the names in ``needs``; unknown ones raise ``KeyError``."""
    found: dict[str, list[Column]] = {}
    unknown = []
    for need in needs:
        full = SHORT_NAMES.get(need, need)
        source = next((s for s in sources.values() if full in s.indicators), None)
        if source is None:
            unknown.append(need)
        else:
            found.setdefault(source.name, []).append(F.col(source.indicators[full]).alias(need))
    if unknown:
        raise KeyError(f"unknown measures {sorted(unknown)}")
    return found


def with_measures(
    frame: DataFrame,
    tables: MarketTables,
    needs: Iterable[str],
    start: DateLike = None,
    end: DateLike = None,
    sources: Mapping[str, Source] = SOURCES,
    own: str | None = None,
) -> DataFrame:
    """``frame`` with the measures in ``needs``, each source joined on the keys it declares.

    Measures go by their full names, such as ``stockBasic_pe``; ``pct_chg`` and
    ``turnover`` are short for the benchmark's change and the turnover rate.
    ``own`` names the source whose rows ``frame`` holds.  Rows stay as they are: of rows that
    repeat a key of a source, one is used, the first by its measures.

    A source with one row per day, such as the benchmark, is bounded by the
    calendar and is broadcast.  For others Spark decides by their size; those
    keyed like the frame find it partitioned by its own de-duplication.
    """
    wanted = measures_by_source(needs, sources)
    for name, source in sources.items():
        if name not in wanted:
            continue
        if name == own:
            frame = frame.select("*", *wanted[name])
            continue
        keys = list(source.keys)
        missing = [k for k in keys if k not in frame.columns]
        if missing:
            raise ValueError(f"source {name!r} needs the keys {missing}, which the working table lacks")
        right = filter_date_range(source.read(tables), start, end).select(*keys, *wanted[name])
        if not source.unique:
            right = first_match(right, keys, [o for c in right.columns if c not in keys for o in nulls_last(c)])
        frame = join_chain(frame, [JoinStep(right, broadcast=keys == ["trade_date"])])
    return frame


def day_frame(
    tables: MarketTables, start: DateLike = None, end: DateLike = None, needs: Iterable[str] = (), sources: Mapping[str, Source] = SOURCES
) -> DataFrame:
    """Clean daily bars in range, with the measures in ``needs``."""
    bars = filter_date_range(tables.day_bars, start, end).select(
        "symbol", "trade_date", "open", "high", "low", "close", "volume", "amount"
    )
    return with_measures(bars, tables, needs, start, end, sources, own=DAY_BARS.name)


def basic_frame(
    tables: MarketTables, start: DateLike = None, end: DateLike = None, needs: Iterable[str] = (), sources: Mapping[str, Source] = SOURCES
) -> DataFrame:
    """Clean fundamentals in range: the turnover rate and the measures in ``needs``."""
    needs = list(needs)
    basics = filter_date_range(tables.daily_basic, start, end)
    own = measures_by_source(needs, sources).get(DAY_BASIC.name, [])
    frame = basics.select("symbol", "trade_date", "turnover_rate", *own)
    return with_measures(frame, tables, [n for n in needs if n not in frame.columns], start, end, sources)


def prepared_minute_bars(
    tables: MarketTables, start: DateLike = None, end: DateLike = None, length: int = 9, shift: int = 4
) -> DataFrame:
    """Clean minute bars in range with the tide family's smoothed volume ``mvol``.

    The smoothed-volume window hash-partitions the bars by session; the
    session reduction that follows reuses that partitioning, so the minute
    table is shuffled once after deduplication.
    """
    bars = filter_date_range(tables.minute_bars, start, end).select(
        "symbol", "trade_date", "trade_time", "close", "volume"
    )
    return bars.withColumn("mvol", session_smoothed_volume("volume", length, shift))


def session_frame(
    tables: MarketTables,
    start: DateLike = None,
    end: DateLike = None,
    absolute_trough: bool = False,
    length: int = 9,
    shift: int = 4,
) -> DataFrame:
    """One row per session with the raw tide slopes ``tide_full/strong/weak``."""
    return session_tide(
        prepared_minute_bars(tables, start, end, length, shift), absolute_trough=absolute_trough
    )
