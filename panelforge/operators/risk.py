"""Cross-session minute operators: long lags and rolling tail risk.

A symbol's whole minute history is one ordered series, and a window over it
would put a heavily traded symbol into one task.  Instead each symbol's bars
are numbered across sessions (``pos``) and cut into chunks of ``chunk_rows``
consecutive bars.  Every chunk also receives a halo: copies of the ``halo``
bars just before it.  A window partitioned by ``(symbol, chunk)`` then sees
everything a lag or trailing frame of at most ``halo`` rows needs, the halo
rows are dropped afterwards, and the result equals a window over the whole
symbol while no partition holds more than ``chunk_rows + halo`` bars.

Numbering uses a per-session bar count (one row per session), a cumulative
sum over the sessions of a symbol, and a row number within the session.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelforge.functions.columns import ColumnLike, as_column, clip_values, fill_constant, safe_ratio
from panelforge.functions.normal import normal_cvar_multiplier, normal_var_multiplier
from panelforge.operators.timeseries import by_session
from panelforge.session import spread

# Bars per cross-session chunk; the halo adds a few hundred copies to each.
DEFAULT_CHUNK_ROWS = 16384


def _bar_count(bars: DataFrame) -> Column:
    """Rows per group, counted through the bars' first value column.

    ``count(v) + count_if(v IS NULL)`` is the row count, but unlike
    ``count(1)`` it keeps ``v`` in this branch of the plan.  With a single
    value column (the close, for tail risk) the branch then matches the
    bars' own plan, and Spark reuses the de-duplicating shuffle of the minute
    feed instead of reading and shuffling the raw input a second time.
    """
    values = [c for c in bars.columns if c not in ("symbol", "trade_date", "trade_time")]
    if not values:
        return F.count(F.lit(1))
    v = F.col(values[0])
    return F.count(v) + F.count_if(v.isNull())


def with_symbol_positions(bars: DataFrame) -> DataFrame:
    """Add ``pos``: zero-based position of each bar in its symbol's series.

    Bars are ordered by ``(trade_date, trade_time)`` across sessions.
    """
    sessions = bars.groupBy("symbol", "trade_date").agg(_bar_count(bars).alias("_bars"))
    before = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sessions.select(
        "symbol", "trade_date", F.coalesce(F.sum("_bars").over(before), F.lit(0)).alias("_offset")
    )
    numbered = bars.join(offsets, ["symbol", "trade_date"], "inner")
    return numbered.withColumn(
        "pos", (F.col("_offset") + F.row_number().over(by_session()) - 1).cast("long")
    ).drop("_offset")


def chunked_with_halo(bars: DataFrame, halo: int, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Number bars along each symbol's series and assign chunks with halos.

    Adds ``pos``, ``_chunk`` and ``_copy``: rows with ``_copy = 1`` are the
    halo copies of the last ``halo`` bars of the previous chunk.

    Windows over the chunks take many times the memory of the few shuffled columns, hence :func:`spread`.
    """
    if chunk_rows <= halo:
        raise ValueError("chunk_rows must exceed halo")
    numbered = with_symbol_positions(bars)
    pos = F.col("pos")
    in_halo_zone = (pos % chunk_rows) >= (chunk_rows - halo)
    copies = F.when(in_halo_zone, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    chunks = numbered.withColumn("_copy", F.explode(copies)).withColumn(
        "_chunk", F.floor(pos / chunk_rows).cast("long") + F.col("_copy")
    )
    return spread(chunks, "symbol", "_chunk")


def across_sessions(
    bars: DataFrame,
    stages: Callable[[WindowSpec, Column], list[dict[str, Column]]],
    halo: int,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Evaluate cross-session window columns exactly, without one task per symbol.

    ``stages(window, pos)`` returns a list of column dictionaries, added one
    after the other so that a later stage may window over an earlier one.
    ``window`` is ordered along the symbol's series; warm-up rules must use
    ``pos``, not ``row_number``, since a chunk starts mid-series.  ``halo``
    must cover the deepest total look-back of all stages.
    """
    out = chunked_with_halo(bars, halo, chunk_rows)
    window = Window.partitionBy("symbol", "_chunk").orderBy("pos")
    for stage in stages(window, F.col("pos")):
        out = out.select("*", *[c.alias(n) for n, c in stage.items()])
    return out.where(F.col("_copy") == 0).drop("_copy", "_chunk")


def rolling_apply_pandas(
    bars: DataFrame,
    value: str,
    reducer: Callable,
    rows: int,
    min_periods: int,
    out: str,
    keys: tuple[str, ...] = ("symbol", "trade_date", "trade_time"),
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Any pandas rolling reduction over each symbol's last ``rows`` bars.

    ``reducer`` receives a ``pandas`` ``Rolling`` object (window ``rows``,
    ``min_periods`` non-NULL values) and returns a Series, e.g.
    ``lambda r: r.median()``.  Each ``(symbol, chunk)`` group, at most
    ``chunk_rows + rows - 1`` bars, is reduced in one Arrow batch by
    ``applyInPandas``; halo rows feed the frames and are then dropped.
    """
    staged = chunked_with_halo(bars.select(*keys, value), rows - 1, chunk_rows)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in bars.select(*keys).schema.fields)
    schema = f"{schema}, {out} double"

    def per_chunk(pdf):
        pdf = pdf.sort_values("pos")
        series = pdf[value].astype("float64")
        pdf[out] = reducer(series.rolling(rows, min_periods=min_periods)).to_numpy()
        kept = pdf[pdf["_copy"] == 0]
        return kept[[*keys, out]]

    return staged.groupBy("symbol", "_chunk").applyInPandas(per_chunk, schema)


def lag_rows(x: ColumnLike, k: int, window: WindowSpec) -> Column:
    return F.lag(as_column(x), k).over(window)


def clipped_return(close: ColumnLike, lag: int, window: WindowSpec, bound: float = 0.99) -> Column:
    """``(close - close lag bars earlier) / close``; 0 where undefined; clipped to ``±bound``."""
    c = as_column(close)
    return clip_return(c, F.lag(c, lag).over(window), bound)


def clip_return(close: ColumnLike, earlier: ColumnLike, bound: float = 0.99) -> Column:
    """The clipped return from an earlier close, as a plain expression."""
    c = as_column(close)
    raw = safe_ratio(c - as_column(earlier), c)
    return clip_values(fill_constant(raw, 0.0), -bound, bound)


def framed_moments(values: ColumnLike, frame: WindowSpec) -> dict[str, Column]:
    """Count, sum and sum of squares of the non-NULL values in a row frame.

    These three are cheap to maintain as a frame slides.  Add them as
    columns of their own before deriving statistics: a window expression
    repeated inside a larger expression is evaluated once per occurrence.
    """
    r = as_column(values)
    return {"_n": F.count(r).over(frame), "_s1": F.sum(r).over(frame), "_s2": F.sum(r * r).over(frame)}


def block_moments(values: ColumnLike, rows: int, keys: tuple[str, ...]) -> list[dict[str, Column]]:
    """Stages that give the moments of each trailing frame of ``rows`` rows at a constant cost per row.

    The series is cut into blocks of ``rows`` rows by ``pos``.  A frame is the
    end of one block and the beginning of the next, so two running sums, one
    from either end of a block, answer all frames.  Nothing is subtracted, and
    quiet stretches after large values keep their precision.  ``keys``
    partition the series; the results are those of :func:`framed_moments`.
    """
    r = as_column(values)
    block = Window.partitionBy(*keys, "_block")
    begun = framed_moments(r, block.orderBy("pos").rowsBetween(Window.unboundedPreceding, 0))
    ended = framed_moments(r, block.orderBy(F.col("pos").desc()).rowsBetween(Window.unboundedPreceding, 0))
    series = Window.partitionBy(*keys).orderBy("_block", "pos")
    split = F.col("pos") % rows != rows - 1  # else the frame is a whole block

    def both(name: str) -> Column:
        before = F.when(split, F.lag(f"{name}_end", rows - 1).over(series))
        return F.coalesce(F.col(f"{name}_begin") + before, F.col(f"{name}_begin"), before)

    return [
        {f"{n}_begin": c for n, c in begun.items()},
        {f"{n}_end": c for n, c in ended.items()},
        {n: both(n) for n in begun},
    ]


def moments_mean_and_deviation(
    n: ColumnLike = "_n", s1: ColumnLike = "_s1", s2: ColumnLike = "_s2"
) -> tuple[Column, Column]:
    """Mean and sample deviation from count, sum and sum of squares.

    The variance is clamped at zero against rounding; fewer than two values
    give no deviation.
    """
    n, s1, s2 = as_column(n), as_column(s1), as_column(s2)
    variance = F.greatest((s2 - s1 * s1 / n) / (n - F.lit(1)), F.lit(0.0))
    return F.when(n > 0, s1 / n), F.when(n > 1, F.sqrt(variance))


def var_from(mu: Column, sigma: Column, confidence: float = 0.95) -> Column:
    """Normal value at risk, losses positive."""
    return F.lit(normal_var_multiplier(confidence)) * sigma - mu


def cvar_from(mu: Column, sigma: Column, confidence: float = 0.95) -> Column:
    """Normal expected shortfall, losses positive."""
    return F.lit(normal_cvar_multiplier(confidence)) * sigma - mu


def rolling_var_cvar(
    returns: ColumnLike,
    window: WindowSpec,
    rows: int = 120,
    confidence: float = 0.95,
) -> tuple[Column, Column]:
    """Rolling normal value at risk and expected shortfall in one expression each.

    Convenient for small frames; :func:`tail_risk` stages the frame moments
    instead so that each is computed once.
    """
    m = framed_moments(returns, window.rowsBetween(1 - rows, 0))
    mu, sigma = moments_mean_and_deviation(m["_n"], m["_s1"], m["_s2"])
    return var_from(mu, sigma, confidence), cvar_from(mu, sigma, confidence)


def tail_risk(
    bars: DataFrame,
    lag: int = 240,
    rows: int = 120,
    confidence: float = 0.95,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Per clean minute bar: ``ret``, and rolling ``var`` and ``cvar`` of that return.

    ``ret`` is the clipped ``lag``-bar return.  Mean and deviation come from
    the count, sum and sum of squares of one frame of ``rows`` bars (fewer at
    the start of a series); a single bar has no deviation, so both risk
    values are NULL there.  The frame sums come from :func:`block_moments`,
    whose cost doesn't grow with ``rows``.
    """

    def stages(window: WindowSpec, pos: Column) -> list[dict[str, Column]]:
        mu, sigma = moments_mean_and_deviation()
        series = Window.partitionBy("symbol", "_chunk").orderBy("_block", "pos")
        return [
            {"_block": F.floor(pos / rows)},
            {"_earlier": F.lag("close", lag).over(series)},
            {"ret": clip_return("close", "_earlier")},
            *block_moments("ret", rows, ("symbol", "_chunk")),
            {"var": var_from(mu, sigma, confidence), "cvar": cvar_from(mu, sigma, confidence)},
        ]

    out = across_sessions(bars, stages, halo=lag + rows - 1, chunk_rows=chunk_rows)
    return out.select(*[c for c in out.columns if not c.startswith("_")])


def rolling_stat_across_sessions(
    bars: DataFrame,
    value: ColumnLike,
    rows: int,
    stats: dict[str, Callable[[Column], Column]],
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Trailing-frame aggregates of ``value`` over each symbol's series."""

    def stages(window: WindowSpec, pos: Column) -> list[dict[str, Column]]:
        frame = window.rowsBetween(1 - rows, 0)
        return [{n: f(as_column(value)).over(frame) for n, f in stats.items()}]

    return across_sessions(bars, stages, halo=rows - 1, chunk_rows=chunk_rows)


def rolling_apply(
    bars: DataFrame,
    value: ColumnLike,
    aggregate: Callable[[Column], Column],
    rows: int,
    min_periods: int,
    out: str,
    finish: Callable[[Column], Column] | None = None,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Any aggregate over each symbol's last ``rows`` bars, across sessions.

    ``aggregate`` maps a column to an aggregate column: a built-in such as
    ``F.avg`` or ``F.collect_list``, or a grouped-agg ``pandas_udf`` for
    arbitrary Python; ``finish`` optionally maps the framed result, e.g. an
    array reduction over the collected values.  Parameters are bound by
    closing over them.  The result is NULL where the frame holds fewer than
    ``min_periods`` non-NULL values.
    """

    def stages(window: WindowSpec, pos: Column) -> list[dict[str, Column]]:
        frame = window.rowsBetween(1 - rows, 0)
        v = as_column(value)
        framed = {"_framed": aggregate(v).over(frame), "_count": F.count(v).over(frame)}
        result = finish(F.col("_framed")) if finish is not None else F.col("_framed")
        return [framed, {out: F.when(F.col("_count") >= min_periods, result)}]

    return across_sessions(bars, stages, halo=rows - 1, chunk_rows=chunk_rows).drop("_framed", "_count")


def sorted_median(values: ColumnLike) -> Column:
    """Median of an array (NULLs ignored); the mean of the two middle values for an even count."""
    s = F.array_sort(F.filter(as_column(values), lambda x: x.isNotNull()))
    n = F.size(s)
    lower = F.element_at(s, F.floor((n + 1) / 2).cast("int"))
    upper = F.element_at(s, F.floor(n / 2).cast("int") + 1)
    return F.when(n > 0, (lower + upper) / F.lit(2.0))
