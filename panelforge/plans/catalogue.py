"""The factor catalogue: every built-in factor as a sequence of column steps.

A factor is computed on a *spine*, the table that fixes its rows:

* ``day``      clean daily bars, one row per ``(symbol, trade_date)``;
* ``basic``    clean daily fundamentals;
* ``session``  one row per minute-bar session, carrying the raw tide slopes;
* ``minute``   clean minute bars (tail-risk factors, see ``plans.minute``);
* any name given to :meth:`Catalogue.register_sessions`: one row per session
  with the columns of a user's own aggregate of its minute bars.

A factor may depend on factors of other tables.  Those are computed on their
own rows first and joined on symbol and date (``plans.compute``).

Each factor is a list of :class:`Step` objects.  A step adds one column and
is either a per-symbol window step (``kind="symbol"``), a per-date step
(``kind="date"``, which may read the date means of its inputs), a plain row
expression, or a whole-table step
(``kind="table"``) whose ``build`` receives the frame so far and may compare
rows with a statistic of the whole frame (a scalar subquery: one partial
aggregate per task, no window over one partition).  On minute bars, steps over
one session (``kind="session"``) come before steps across sessions.  Steps read the spine's
columns and the columns of earlier steps by name.  :func:`add_factors`
schedules all requested steps together, so that sibling factors share one
shuffle per run of symbol windows and one aggregate per run of date means.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.functions import fill_constant, row_max, safe_ratio
from panelforge.operators.cross_section import (
    conditional_reversal,
    cross_section_fill,
    global_reversal,
    with_date_means,
)
from panelforge.operators.joins import STANDARD_KEYS
from panelforge.operators.risk import clip_return, cvar_from, framed_moments, moments_mean_and_deviation, var_from
from panelforge.operators.timeseries import previous_value, rolling_mean, rolling_std, rolling_sum
from panelforge.session import staged
from panelforge.sources.catalog import SOURCES, Source

SYMBOL_STEP = "symbol"
DATE_STEP = "date"
ROW_STEP = "row"
TABLE_STEP = "table"
SESSION_STEP = "session"

BUILT_IN_SPINES = ("day", "basic", "session", "minute")
FrameFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Step:
    """One column of a factor: ``name = build()``, reading ``inputs``.

    A ``TABLE_STEP``'s ``build`` takes the frame it is added to.  On minute bars, a
    ``SYMBOL_STEP``'s takes the window along the symbol's bars, and ``inputs`` name the
    bar columns too.  ``within`` splits the dates of a ``DATE_STEP`` into groups
    by further columns.
    """

    name: str
    kind: str
    inputs: tuple[str, ...]
    build: Callable[[], Column]
    lookback: int = 0  # earlier spine rows of the same symbol this step reads
    within: tuple[str, ...] = ()

    @property
    def reads(self) -> tuple[str, ...]:
        return (*self.inputs, *self.within)


@dataclass(frozen=True)
class Factor:
    """A named factor: where it lives, what it needs, and how it is built."""

    name: str
    family: str
    spine: str
    depends: tuple[str, ...]
    steps: tuple[Step, ...]
    frequency: str = "day"
    needs: tuple[str, ...] = ()  # extra measures, e.g. "turnover", "stockBasic_pe", "stockDayIndex_close"
    enabled: bool = True
    description: str = ""

    @property
    def output(self) -> str:
        return self.steps[-1].name


@dataclass
class Catalogue:
    """Registry of factors by name; user factors are registered the same way."""

    factors: dict[str, Factor] = field(default_factory=dict)
    preparations: dict[str, tuple[FrameFunction, tuple[str, ...]]] = field(default_factory=dict)  # by family, with measures
    session_aggregates: dict[str, FrameFunction] = field(default_factory=dict)  # by spine
    sources: dict[str, Source] = field(default_factory=lambda: dict(SOURCES))

    def register(self, factor: Factor) -> Factor:
        if factor.name in self.factors:
            raise ValueError(f"factor {factor.name!r} is already registered")
        self.factors[factor.name] = factor
        return factor

    def register_source(self, source: Source) -> None:
        """Let factors read the measures of a table that joins on the keys it declares."""
        taken = {m for s in self.sources.values() for m in s.indicators} & source.indicators.keys()
        if source.name in self.sources or taken:
            raise ValueError(f"source {source.name!r} is already registered")
        if source.read is None or not source.keys or not set(source.keys) <= set(STANDARD_KEYS):
            raise ValueError(f"source {source.name!r} must have a table and keys out of {STANDARD_KEYS}")
        self.sources[source.name] = source

    def register_preparation(self, family: str, prepare: FrameFunction, needs: Iterable[str] = ()) -> None:
        """Run ``prepare`` once on the working table for all factors of ``family``.

        ``needs`` names the measures it reads, whichever of the factors are requested.

        It adds columns to the spine's rows, or to the minute bars ahead of a
        user's session aggregate.  It may look at other bars of a session;
        what reads earlier days belongs in a step, where a refresh finds its
        look-back.
        """
        if family in self.preparations:
            raise ValueError(f"family {family!r} already has a preparation")
        self.preparations[family] = (prepare, tuple(needs))

    def register_sessions(self, spine: str, aggregate: FrameFunction) -> None:
        """Name a spine made by ``aggregate``: minute bars in, one row per ``(symbol, trade_date)`` out."""
        if spine in (*BUILT_IN_SPINES, *self.session_aggregates):
            raise ValueError(f"spine {spine!r} already exists")
        self.session_aggregates[spine] = aggregate

    def __getitem__(self, name: str) -> Factor:
        try:
            return self.factors[name]
        except KeyError:
            raise KeyError(f"unknown factor {name!r}") from None

    def __contains__(self, name: str) -> bool:
        return name in self.factors

    def names(self, spine: str | None = None, enabled_only: bool = True) -> list[str]:
        return [
            n
            for n, f in self.factors.items()
            if (spine is None or f.spine == spine) and (f.enabled or not enabled_only)
        ]

    def closure(self, names: Iterable[str], one_table: bool = False) -> list[str]:
        """Requested factors and all their prerequisites, prerequisites first.

        With ``one_table``, prerequisites on other spines, and what those need, are left out.
        """
        order: list[str] = []
        state: dict[str, int] = {}

        def visit(n: str, trail: tuple[str, ...]) -> None:
            if state.get(n) == 2:
                return
            if state.get(n) == 1:
                raise ValueError(f"dependency cycle: {' -> '.join((*trail, n))}")
            factor = self[n]
            state[n] = 1
            for d in factor.depends:
                if not one_table or self[d].spine == factor.spine:
                    visit(d, (*trail, n))
            state[n] = 2
            order.append(n)

        for n in names:
            visit(n, ())
        return order

    def from_other_tables(self, names: Iterable[str]) -> list[str]:
        """Factors on other spines that the requested ones, all of one spine, read."""
        local = [self[n] for n in self.closure(names, one_table=True)]
        return list(dict.fromkeys(d for f in local for d in f.depends if self[d].spine != f.spine))

    def copy(self) -> Catalogue:
        return Catalogue(dict(self.factors), dict(self.preparations), dict(self.session_aggregates), dict(self.sources))


def _raw(name: str) -> str:
    return f"_{name}_raw"


def filled_step(name: str, source: str) -> Step:
    return Step(name, DATE_STEP, (source,), lambda: cross_section_fill(source))


def rolled_factor(
    name: str, source: str, k: int, how: str, family: str, spine: str, description: str = ""
) -> Factor:
    """``fill(rolling_<how>(source, k))`` per symbol on the factor's spine."""
    roll = {"mean": rolling_mean, "std": rolling_std, "sum": rolling_sum}[how]
    raw = Step(_raw(name), SYMBOL_STEP, (source,), lambda: roll(source, k), lookback=k - 1)
    return Factor(name, family, spine, (source,), (raw, filled_step(name, _raw(name))), description=description)


def reversal_factor(
    name: str, a: str, b: str, family: str, spine: str, description: str = "", scope: str = "date"
) -> Factor:
    """``fill(-a where b is below its mean, else 0)``.

    ``scope="date"`` compares ``b`` with its date's mean; ``scope="global"``
    with its mean over the whole frame, computed once as a scalar subquery.
    """
    if scope == "date":
        raw = Step(_raw(name), DATE_STEP, (a, b), lambda: conditional_reversal(a, b))
    elif scope == "global":
        raw = Step(
            _raw(name), TABLE_STEP, (a, b), lambda frame: global_reversal(a, b, frame.select(F.avg(b)).scalar())
        )
    else:
        raise ValueError(f"unknown reversal scope {scope!r}")
    return Factor(name, family, spine, (a, b), (raw, filled_step(name, _raw(name))), description=description)


def _day_family(catalogue: Catalogue, base: str, label: str, reversal_scope: str = "date") -> None:
    """avg20 / std20 of ``base``, their reversal, and avg20 / std20 of the reversal."""
    rev = f"{base}Reverse"
    for src in (base, rev):
        if src == rev:
            catalogue.register(
                reversal_factor(
                    rev, f"{base}_avg20", f"{base}_std20", "stock", "day",
                    f"Reversal of {label}: minus its 20-row mean where its 20-row deviation is below the "
                    f"{'date' if reversal_scope == 'date' else 'overall'} mean.",
                    scope=reversal_scope,
                )
            )
        catalogue.register(
            rolled_factor(f"{src}_avg20", src, 20, "mean", "stock", "day", f"20-row mean of {src}, filled.")
        )
        catalogue.register(
            rolled_factor(f"{src}_std20", src, 20, "std", "stock", "day", f"20-row deviation of {src}, filled.")
        )


def _prev(c: str) -> Column:
    return previous_value(c)


def build_catalogue(reversal_scope: str = "date") -> Catalogue:
    """All built-in factors: 33 enabled daily factors and 2 minute factors.

    ``reversal_scope`` chooses the mean the three reversal factors compare
    with: each date's (default) or the whole run's (``"global"``).
    """
    cat = Catalogue()

    # Tide family: one row per session, then per-symbol windows over sessions.
    for name, raw in (("shio", "tide_full"), ("shioStrong", "tide_strong"), ("shioWeak", "tide_weak")):
        cat.register(
            Factor(
                name, "shio", "session", (), (filled_step(name, raw),),
                description=f"Session {raw.replace('_', ' ')} slope, filled across sessions of the date.",
            )
        )
        cat.register(rolled_factor(f"{name}_avg20", name, 20, "mean", "shio", "session", f"20-row mean of {name}."))
        cat.register(rolled_factor(f"{name}_std20", name, 20, "std", "shio", "session", f"20-row deviation of {name}."))

    # Tail risk, one value per minute bar: the moments of 120 clipped 240-bar returns.
    moments = ("_n", "_s1", "_s2")
    tail_steps = (
        Step("_earlier", SYMBOL_STEP, ("close",), lambda w: F.lag("close", 240).over(w), lookback=240),
        Step("ret240", ROW_STEP, ("close", "_earlier"), lambda: clip_return("close", "_earlier")),
        *(
            Step(m, SYMBOL_STEP, ("ret240",), lambda w, m=m: framed_moments("ret240", w.rowsBetween(-119, 0))[m], lookback=119)
            for m in moments
        ),
    )
    for name, risk in (("vaR240_m120", var_from), ("cvaR240_m120", cvar_from)):
        value = Step(name, ROW_STEP, moments, lambda risk=risk: risk(*moments_mean_and_deviation()))
        cat.register(
            Factor(
                name, "vaR", "minute", (), (*tail_steps, value), frequency="minute",
                description="Rolling normal 95% tail risk of the clipped 240-bar return over 120 bars.",
            )
        )

    # Overnight return and its family.
    cat.register(
        Factor(
            "interDayReturn", "stock", "day", (),
            (
                Step(
                    "interDayReturn", SYMBOL_STEP, (),
                    lambda: fill_constant(safe_ratio(F.col("open") - _prev("close"), _prev("close")), 0.0),
                    lookback=1,
                ),
            ),
            description="(open - previous close) / previous close, 0 where undefined.",
        )
    )
    _day_family(cat, "interDayReturn", "the overnight return", reversal_scope)

    # Previous day's intraday return and its family.
    cat.register(
        Factor(
            "intraDayReturn", "stock", "day", (),
            (
                Step(
                    "intraDayReturn", SYMBOL_STEP, (),
                    lambda: fill_constant(safe_ratio(_prev("close") - _prev("open"), _prev("close")), 0.0),
                    lookback=1,
                ),
            ),
            description="(previous close - previous open) / previous close, 0 where undefined.",
        )
    )
    _day_family(cat, "intraDayReturn", "the intraday return", reversal_scope)

    # Turnover change and its family.
    cat.register(
        Factor(
            "intraDayTurnoverRateDiff", "stock", "day", (),
            (
                Step(
                    "intraDayTurnoverRateDiff", SYMBOL_STEP, (),
                    lambda: fill_constant(F.col("turnover") - _prev("turnover"), 0.0),
                    lookback=1,
                ),
            ),
            needs=("turnover",),
            description="turnover - previous turnover on daily-bar rows, 0 where undefined.",
        )
    )
    _day_family(cat, "intraDayTurnoverRateDiff", "the turnover change", reversal_scope)

    # Risk-weighted momentum family.
    cat.register(
        Factor(
            "dayOverBenchRet", "stock", "day", (),
            (
                Step(
                    "dayOverBenchRet", ROW_STEP, (),
                    lambda: fill_constant(
                        safe_ratio(F.col("close") - F.col("open"), F.col("open")) - F.col("pct_chg") / F.lit(100.0),
                        0.0,
                    ),
                ),
            ),
            needs=("pct_chg",),
            description="Open-to-close return minus the benchmark's percent change / 100, 0 where undefined.",
        )
    )
    true_range = Step(
        _raw("riskTR10"), SYMBOL_STEP, (),
        lambda: safe_ratio(
            row_max(
                F.col("high") - F.col("low"),
                F.abs(F.col("high") - _prev("close")),
                F.abs(F.col("low") - _prev("close")),
            ),
            _prev("close"),
        ),
        lookback=1,
    )
    cat.register(
        Factor(
            "riskTR10", "stock", "day", (), (true_range, filled_step("riskTR10", _raw("riskTR10"))),
            description="One-day true range relative to the previous close, filled.",
        )
    )
    cat.register(rolled_factor("adjRiskTR10", "riskTR10", 10, "mean", "stock", "day", "10-row mean of riskTR10."))
    cat.register(
        Factor(
            "riskTurnoverRate", "stock", "basic", (), (filled_step("riskTurnoverRate", "turnover_rate"),),
            description="Turnover rate on daily-basics rows, filled by the date mean.",
        )
    )
    cat.register(
        Factor(
            "umrTR10", "stock", "day", ("adjRiskTR10", "dayOverBenchRet"),
            (
                Step(
                    _raw("umrTR10"), SYMBOL_STEP, ("adjRiskTR10", "dayOverBenchRet"),
                    lambda: rolling_sum(F.col("adjRiskTR10") * F.col("dayOverBenchRet"), 10),
                    lookback=9,
                ),
                filled_step("umrTR10", _raw("umrTR10")),
            ),
            description="10-row sum of excess return times smoothed true range, filled.",
        )
    )
    cat.register(
        Factor(
            "umrTurnoverRate10", "stock", "day", ("dayOverBenchRet",),
            (
                filled_step("_umr_turnover_risk", "turnover"),
                Step(
                    _raw("umrTurnoverRate10"), SYMBOL_STEP, ("_umr_turnover_risk", "dayOverBenchRet"),
                    lambda: rolling_sum(F.col("_umr_turnover_risk") * F.col("dayOverBenchRet"), 10),
                    lookback=9,
                ),
                filled_step("umrTurnoverRate10", _raw("umrTurnoverRate10")),
            ),
            needs=("turnover",),
            description="10-row sum of excess return times turnover filled on daily-bar rows, filled.",
        )
    )
    return cat


CATALOGUE = build_catalogue()

# The daily factors enabled by default, 33 in all: tide 9, reversal families 18, momentum 6.
ENABLED_DAILY = tuple(n for n, f in CATALOGUE.factors.items() if f.frequency == "day" and f.enabled)
MINUTE_FACTORS = ("vaR240_m120", "cvaR240_m120")


def _phase_kind(p: int) -> str:
    return SYMBOL_STEP if p % 2 == 0 else DATE_STEP


def schedule(steps: list[Step], spine_columns: set[str]) -> list[list[Step]]:
    """Group steps into phases that alternate symbol windows and date groupings.

    Each step goes in a phase after all of its inputs; it is first placed as
    early as possible and then moved as late as its consumers allow, so that
    steps of one kind gather and the number of shuffles stays small.
    """
    by_name = {s.name: s for s in steps}

    def inputs_of(s: Step) -> list[str]:
        return [i for i in s.reads if i in by_name and i not in spine_columns]

    phase: dict[str, int] = {}
    for s in steps:  # steps arrive in dependency order
        earliest = max((phase[i] for i in inputs_of(s)), default=-1) + 1
        if s.kind not in (ROW_STEP, TABLE_STEP) and _phase_kind(earliest) != s.kind:
            earliest += 1
        phase[s.name] = earliest
    last = max(phase.values(), default=0)
    consumers: dict[str, list[str]] = {s.name: [] for s in steps}
    for s in steps:
        for i in inputs_of(s):
            consumers[i].append(s.name)
    for s in reversed(steps):
        limit = min((phase[c] for c in consumers[s.name]), default=last + 1) - 1
        latest = limit
        if s.kind not in (ROW_STEP, TABLE_STEP):
            while latest > phase[s.name] and _phase_kind(latest) != s.kind:
                latest -= 1
        phase[s.name] = max(phase[s.name], latest)
    groups: dict[int, list[Step]] = {}
    for s in steps:
        groups.setdefault(phase[s.name], []).append(s)
    return [groups[p] for p in sorted(groups)]


def factor_steps(catalogue: Catalogue, names: Iterable[str]) -> list[Step]:
    """Steps of the requested factors and their prerequisites on the same spine, inputs first."""
    seen: set[str] = set()
    out: list[Step] = []
    for n in catalogue.closure(names, one_table=True):
        for s in catalogue[n].steps:
            if s.name not in seen:
                seen.add(s.name)
                out.append(s)
    return out


def add_factors(frame: DataFrame, names: Iterable[str], catalogue: Catalogue = CATALOGUE) -> DataFrame:
    """Add the requested factors as columns of ``frame``.

    Date means read the frame a second time.  A chain with one such point runs
    as a single job.  One that takes them at several points between symbol windows
    would double its plan at each.  So there the given frame is written out once under the
    work root, and the means of each point, one row per day, as well.  Earlier
    windows run again for each point, but the wide frame of factors is never written or shuffled.
    """
    names = list(names)
    groups = schedule(factor_steps(catalogue, names), set(frame.columns))
    several = len(_mean_points(groups)) > 1
    if several:
        frame = staged(frame, "factor-inputs")
    for group in groups:
        columns = frame.columns
        for within in sorted({s.within for s in group if s.kind == DATE_STEP}):
            averaged = sorted({i for s in group if s.kind == DATE_STEP and s.within == within for i in s.inputs})
            frame = with_date_means(frame, averaged, within, written=several)
        built = [(s.build(frame) if s.kind == TABLE_STEP else s.build()).alias(s.name) for s in group]
        frame = frame.select(*columns, *built)
    return frame


def _mean_points(groups: list[list[Step]]) -> set[int]:
    """Phases whose date means are the first since the spine or since symbol windows."""
    points: set[int] = set()
    windowed = True
    for p, group in enumerate(groups):
        kinds = {s.kind for s in group}
        if windowed and DATE_STEP in kinds:
            points.add(p)
            windowed = False
        windowed = windowed or SYMBOL_STEP in kinds
    return points
