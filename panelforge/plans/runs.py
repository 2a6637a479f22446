"""Factor runs against a factor store: compute, then upsert or rebuild.

These are the jobs a data team schedules: a daily run of requested factors
over a date range, a minute run of the tail-risk factors, a full backfill, a
warm refresh of a recent range, and the reprocessing of late bars.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.plans.catalogue import CATALOGUE, ENABLED_DAILY, MINUTE_FACTORS, Catalogue, factor_steps
from panelforge.plans.compute import compute_long, compute_minute
from panelforge.plans.frames import DateLike, as_date, date_range_predicate, filter_date_range
from panelforge.plans.minute import bars_before
from panelforge.plans.refresh import changed_minute_ranges, changed_ranges, late_dates, minute_warm_sessions, refresh_long, warm_reach
from panelforge.sources.factor_store import FactorStore
from panelforge.sources.market import MarketTables

# The shio family: nine daily factors computed from minute bars.
TIDE_FACTORS = (
    "shio",
    "shioStrong",
    "shioWeak",
    "shio_avg20",
    "shio_std20",
    "shioStrong_avg20",
    "shioStrong_std20",
    "shioWeak_avg20",
    "shioWeak_std20",
)


def check_names(names: Iterable[str], catalogue: Catalogue = CATALOGUE, frequency: str = "day") -> list[str]:
    """Requested names, validated: unknown names or the wrong frequency raise."""
    out = []
    for n in names:
        if n not in catalogue:
            raise KeyError(f"unknown factor {n!r}")
        if catalogue[n].frequency != frequency:
            raise ValueError(f"{n!r} is a {catalogue[n].frequency} factor")
        out.append(n)
    return list(dict.fromkeys(out))


def run_daily(
    tables: MarketTables,
    store: FactorStore,
    names: Iterable[str] | None = None,
    start: DateLike = None,
    end: DateLike = None,
    rebuild: bool = False,
    catalogue: Catalogue = CATALOGUE,
) -> DataFrame:
    """Compute requested daily factors over ``[start, end]`` (cold start) into the store.

    Only the requested names are written; prerequisites stay hidden.  With
    ``rebuild`` the store is replaced by this run's rows.  Returns the rows
    written, read back from the store.
    """
    names = check_names(ENABLED_DAILY if names is None else names, catalogue)
    rows = compute_long(tables, names, start, end, catalogue)
    if rebuild:
        store.rebuild(rows)
    else:
        store.upsert(rows)
    return store.read(names, start, end)


def run_minute(
    tables: MarketTables,
    store: FactorStore,
    names: Iterable[str] | None = None,
    start: DateLike = None,
    end: DateLike = None,
    rebuild: bool = False,
    catalogue: Catalogue = CATALOGUE,
) -> DataFrame:
    """Compute the minute factors over ``[start, end]`` into a minute store."""
    names = check_names(MINUTE_FACTORS if names is None else names, catalogue, "minute")
    rows = compute_minute(tables, names, start, end, catalogue=catalogue)
    if rebuild:
        store.rebuild(rows)
    else:
        store.upsert(rows)
    return store.read(names, start, end)


def refresh(
    tables: MarketTables,
    store: FactorStore,
    names: Iterable[str] | None,
    start: DateLike,
    end: DateLike = None,
    catalogue: Catalogue = CATALOGUE,
) -> DataFrame:
    """Recompute ``[start, end]`` with enough history that values equal a full run.

    Stored rows of the refreshed factors inside the range are replaced;
    everything outside the range is untouched.
    """
    names = check_names(ENABLED_DAILY if names is None else names, catalogue)
    rows = refresh_long(tables, names, start, end, catalogue)
    store.upsert(rows, replace_range=(start, end), factors=names)
    return store.read(names, start, end)


def refresh_minute(
    tables: MarketTables,
    store: FactorStore,
    names: Iterable[str] | None,
    start: DateLike,
    end: DateLike = None,
    catalogue: Catalogue = CATALOGUE,
) -> DataFrame:
    """Recompute the minute factors on ``[start, end]`` with warm windows.

    Every symbol reads the bars that the factors' steps reach back to (359 before
    its first bar in range for the tail-risk factors), so each value equals a
    full-history run; a symbol that needs less history reads less, even when
    a sparse symbol makes the scan start earlier.  Stored minute rows of these factors inside the range
    are replaced; rows outside it are untouched.
    """
    names = check_names(MINUTE_FACTORS if names is None else names, catalogue, "minute")
    begin, sessions = minute_warm_sessions(tables, start, bars_before(factor_steps(catalogue, names)))
    bars = filter_date_range(tables.minute_bars, begin, end)
    if sessions is not None:
        # One pass over the bars: two branches would each clean them.
        marked = bars.join(sessions.withColumn("_needed", F.lit(True)), ["symbol", "trade_date"], "left")
        bars = marked.where((F.col("trade_date") >= F.lit(as_date(start))) | F.col("_needed")).drop("_needed")
    rows = compute_minute(tables, names, begin, end, bars, catalogue, warm_reach(tables, catalogue))
    rows = rows.where(date_range_predicate("trade_date", start, end))
    store.upsert(rows, replace_range=(start, end), factors=names)
    return store.read(names, start, end)


def reprocess_late_bars(
    tables: MarketTables,
    store: FactorStore | None,
    received_until: dt.datetime,
    names: Iterable[str] | None = None,
    catalogue: Catalogue = CATALOGUE,
    minute_store: FactorStore | None = None,
) -> dt.date | None:
    """Fold bars received after ``received_until`` into stores built before them.

    The dates that a late bar can change, through windows and date means, are
    recomputed with warm windows and replaced in the daily ``store``, and in
    ``minute_store`` where given; dates beyond aren't written.  Returns the earliest trade date of a late bar, or None when no bar arrived late.
    """
    late = late_dates(tables, received_until)
    if not any(late.values()):
        return None
    if store is not None:
        names = check_names(ENABLED_DAILY if names is None else names, catalogue)
        for start, end in changed_ranges(tables, names, late, catalogue):
            refresh(tables, store, names, start, end, catalogue)
    if minute_store is not None and late["stock_min_bar"]:
        for start, end in changed_minute_ranges(tables, received_until, bars_before(factor_steps(catalogue, MINUTE_FACTORS))):
            refresh_minute(tables, minute_store, None, start, end, catalogue)
    return min(dates[0] for dates in late.values() if dates)
