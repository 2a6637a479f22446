"""Compute a set of named factors over a date range.

``compute_wide`` builds one wide frame per spine holding the requested
factors as columns; ``compute_long`` stacks them as
``(symbol, trade_date, factor, value)`` rows.  Only the requested factors
appear in the output; prerequisites are computed as hidden columns and
pruned away by Catalyst.  Prerequisites on other tables than the factor's are
computed there first, and theirs before them.  Unknown names raise ``KeyError``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.operators.joins import left_join
from panelforge.operators.reshape import to_long_format, union_factors
from panelforge.plans.catalogue import CATALOGUE, ENABLED_DAILY, MINUTE_FACTORS, Catalogue, add_factors
from panelforge.plans.frames import DateLike, basic_frame, day_frame, filter_date_range, session_frame, with_measures
from panelforge.plans.minute import add_minute_factors
from panelforge.session import staged
from panelforge.sources.catalog import MINUTE_BARS
from panelforge.sources.market import MarketTables

DAILY_KEYS = ["symbol", "trade_date"]
MINUTE_KEYS = ["symbol", "trade_date", "trade_time"]


def group_by_spine(names: Iterable[str], catalogue: Catalogue = CATALOGUE) -> dict[str, list[str]]:
    """Requested names grouped by the spine of each factor, in request order."""
    groups: dict[str, list[str]] = {}
    for n in dict.fromkeys(names):
        groups.setdefault(catalogue[n].spine, []).append(n)
    return groups


def spine_frame(
    tables: MarketTables,
    spine: str,
    names: list[str],
    start: DateLike = None,
    end: DateLike = None,
    catalogue: Catalogue = CATALOGUE,
    bars: DataFrame | None = None,
    **options,
) -> DataFrame:
    """The working table of one spine with the inputs the requested factors need.

    ``bars`` replaces the clean minute bars of ``tables`` on the minute spine.
    """
    factors = [catalogue[n] for n in catalogue.closure(names, one_table=True)]
    families = sorted({f.family for f in factors} & catalogue.preparations.keys())
    for_factors = {need for f in factors for need in f.needs}
    for_families = {need for f in families for need in catalogue.preparations[f][1]}
    aggregated = spine in catalogue.session_aggregates
    needs = sorted(for_families if aggregated else for_factors | for_families)
    sources = catalogue.sources
    if spine == "day":
        frame = day_frame(tables, start, end, needs, sources)
    elif spine == "basic":
        frame = basic_frame(tables, start, end, needs, sources)
    elif spine == "session":
        frame = with_measures(session_frame(tables, start, end, **options), tables, needs, start, end, sources)
    elif spine == "minute" or aggregated:
        frame = filter_date_range(tables.minute_bars if bars is None else bars, start, end)
        frame = with_measures(frame, tables, needs, start, end, sources, own=MINUTE_BARS.name)
    else:
        raise ValueError(f"no working table for spine {spine!r}")
    for family in families:
        frame = catalogue.preparations[family][0](frame)
    if aggregated:
        frame = with_measures(catalogue.session_aggregates[spine](frame), tables, sorted(for_factors), start, end, sources)
    return frame


# Says, for factors of one spine that must be right from a date on, from where the
# spine's rows are needed, and from where the factors of other tables must be right.
Reach = Callable[[str, list[str], DateLike], tuple[DateLike, dict[str, DateLike]]]


def from_the_start(spine: str, names: list[str], start: DateLike) -> tuple[DateLike, dict[str, DateLike]]:
    """Everything begins at ``start``: windows are cold there."""
    return start, {}


def with_other_factors(
    frame: DataFrame, tables: MarketTables, names: list[str], begin: DateLike, end: DateLike, since: dict[str, DateLike],
    catalogue: Catalogue, reach: Reach, **options,
) -> DataFrame:
    """``frame`` with the factors of other tables that ``names`` read, each computed on its own rows.

    They are written out before they are joined, so that no later pass over the
    frame computes them again.
    """
    for spine, group in group_by_spine(catalogue.from_other_tables(names), catalogue).items():
        if spine == "minute":
            raise ValueError(f"{names} hold one value a day and can't read the minute factors {group}")
        starts = [since.get(n, begin) for n in group]
        first = None if None in starts else min(starts)
        part = factor_table(tables, spine, group, first, end, catalogue, reach, **options)
        frame = left_join(frame, staged(part, "factors"), DAILY_KEYS)
    return frame


def factor_table(
    tables: MarketTables, spine: str, names: list[str], start: DateLike, end: DateLike, catalogue: Catalogue = CATALOGUE,
    reach: Reach = from_the_start, **options,
) -> DataFrame:
    """Keys and one column for each of ``names``, all of one daily spine, for ``[start, end]``."""
    begin, since = reach(spine, names, start)
    frame = spine_frame(tables, spine, names, begin, end, catalogue, **(options if spine == "session" else {}))
    frame = with_other_factors(frame, tables, names, begin, end, since, catalogue, reach, **options)
    wide = add_factors(frame, names, catalogue).select(*DAILY_KEYS, *names)
    return wide if begin == start else filter_date_range(wide, start, end)


def compute_wide(
    tables: MarketTables,
    names: Iterable[str] | None = None,
    start: DateLike = None,
    end: DateLike = None,
    catalogue: Catalogue = CATALOGUE,
    reach: Reach = from_the_start,
    **options,
) -> dict[str, DataFrame]:
    """One frame per spine: keys plus one column per requested daily factor."""
    names = list(ENABLED_DAILY if names is None else names)
    catalogue.closure(names)  # unknown names and cycles across tables stop here
    groups = group_by_spine(names, catalogue)
    if "minute" in groups:
        raise ValueError("minute factors are computed by compute_minute")
    return {spine: factor_table(tables, spine, group, start, end, catalogue, reach, **options) for spine, group in groups.items()}


def compute_long(
    tables: MarketTables,
    names: Iterable[str] | None = None,
    start: DateLike = None,
    end: DateLike = None,
    catalogue: Catalogue = CATALOGUE,
    reach: Reach = from_the_start,
    **options,
) -> DataFrame:
    """Requested daily factors as ``(symbol, trade_date, factor, value)`` rows, NULLs kept."""
    wide = compute_wide(tables, names, start, end, catalogue, reach, **options)
    parts = [to_long_format(df, DAILY_KEYS, [c for c in df.columns if c not in DAILY_KEYS]) for df in wide.values()]
    return union_factors(parts)


def compute_minute(
    tables: MarketTables,
    names: Iterable[str] | None = None,
    start: DateLike = None,
    end: DateLike = None,
    bars: DataFrame | None = None,
    catalogue: Catalogue = CATALOGUE,
    reach: Reach = from_the_start,
) -> DataFrame:
    """Minute factors as ``(symbol, trade_date, trade_time, factor, value)`` rows.

    ``bars`` optionally replaces the clean minute bars of ``tables``.  A minute
    factor may read daily factors, whose value every bar of the session gets.
    """
    names = list(names or MINUTE_FACTORS)
    catalogue.closure(names)
    for n in names:
        if catalogue[n].spine != "minute":
            raise ValueError(f"{n!r} is not a minute factor")
    frame = spine_frame(tables, "minute", names, start, end, catalogue, bars)
    frame = with_other_factors(frame, tables, names, start, end, {}, catalogue, reach)
    return to_long_format(add_minute_factors(frame, names, catalogue).select(*MINUTE_KEYS, *names), MINUTE_KEYS, names)


def daily_keys_frame(df: DataFrame) -> DataFrame:
    return df.select(*DAILY_KEYS, F.col("value"))
