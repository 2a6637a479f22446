"""Intraday operators over sessions: one symbol on one trading day.

The volume "tide" of a session is read from its smoothed volume ``V`` and its
closes ``P``, both in time order (positions from 0):

* ``k`` is the first position of the largest ``V`` (the peak),
* ``m`` is the first position of the lowest ``P`` before the peak,
* ``n`` is the first position of the lowest ``P`` after the peak, counted
  from ``k + 1``.  By default ``n`` is then used as a whole-session position,
  as the factor definitions have it; ``absolute_trough=True`` adds ``k + 1``.

Sessions are reduced with a single ``groupBy(symbol, trade_date)`` that
collects ``(trade_time, V, P)`` structs, sorts them, and evaluates the tide
with native array functions.  A session of one-minute bars holds at most
1,440 bars whatever the size of the table, so the collected array is bounded,
and the sessions of a heavily traded symbol spread over many tasks by date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.functions.columns import ColumnLike, as_column, conditional_choice, fill_constant, safe_ratio
from panelforge.operators.timeseries import by_session, lagged_window_sum

SESSION_KEYS = ("symbol", "trade_date")


def bar_vwap(amount: ColumnLike = "amount", volume: ColumnLike = "volume") -> Column:
    """Average traded price of a bar, ``amount / volume``; 0 where undefined."""
    return fill_constant(safe_ratio(amount, volume), 0.0)


def session_smoothed_volume(volume: ColumnLike = "volume", length: int = 9, shift: int = 4) -> Column:
    """``length``-bar volume sum, shifted ``shift`` bars later within the session.

    With the defaults this is the sum over positions ``i-12 .. i-4``, NULL for
    the first twelve bars of a session.
    """
    return lagged_window_sum(volume, length, shift, by_session())


def session_position() -> Column:
    """Zero-based position of a bar within its session."""
    return (F.row_number().over(by_session()) - 1).cast("int")


def session_vectors(
    bars: DataFrame,
    fields: dict[str, ColumnLike],
    order: ColumnLike = "trade_time",
    keys: tuple[str, ...] = SESSION_KEYS,
) -> DataFrame:
    """One row per session with a time-sorted array ``bars`` of the given fields."""
    entry = F.struct(as_column(order).alias("_t"), *[as_column(c).alias(n) for n, c in fields.items()])
    return bars.groupBy(*keys).agg(F.sort_array(F.collect_list(entry)).alias("bars"))


def session_apply_pandas(
    bars: DataFrame,
    reducer,
    schema: str,
    columns: tuple[str, ...] = ("trade_time", "volume", "close"),
    keys: tuple[str, ...] = SESSION_KEYS,
) -> DataFrame:
    """Any Python aggregate over each session's time-ordered bars, one row per session.

    ``reducer(pdf)`` receives one session as a pandas DataFrame sorted by
    ``trade_time`` (the key columns plus ``columns``) and returns a dict of
    output values; ``schema`` lists the output columns after the keys.
    Sessions are Spark groups shuffled by ``(symbol, trade_date)``; a session
    of one-minute bars holds at most 1,440 bars, so every group is small and
    the sessions of a heavily traded symbol spread over many tasks by date.
    Prefer :func:`session_vectors` with array functions when the aggregate
    can be written with them: it stays in the JVM.
    """
    import pandas as pd

    key_fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in bars.select(*keys).schema.fields)
    out_schema = f"{key_fields}, {schema}"
    names = [f.strip().split(" ")[0] for f in schema.split(",")]

    def per_session(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("trade_time", kind="stable").reset_index(drop=True)
        values = reducer(pdf)
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update({n: values.get(n) for n in names})
        return pd.DataFrame([row])

    return bars.select(*keys, *[c for c in columns if c not in keys]).groupBy(*keys).applyInPandas(
        per_session, out_schema
    )


def field_vector(field: str, vectors: ColumnLike = "bars") -> Column:
    return as_column(vectors).getField(field)


def first_position_of_max(x: ColumnLike) -> Column:
    """Zero-based first position of the largest non-NULL element; -1 if none."""
    x = as_column(x)
    return F.coalesce(F.array_position(x, F.array_max(x)).cast("int") - 1, F.lit(-1))


def first_position_of_min(x: ColumnLike) -> Column:
    """Zero-based first position of the smallest non-NULL element; -1 if none."""
    x = as_column(x)
    return F.coalesce(F.array_position(x, F.array_min(x)).cast("int") - 1, F.lit(-1))


def head_slice(x: ColumnLike, stop: ColumnLike) -> Column:
    """``x[:stop]``; NULL (no candidates) when ``stop <= 0``."""
    x, stop = as_column(x), as_column(stop)
    return F.when(stop > 0, F.slice(x, F.lit(1), stop))


def tail_slice(x: ColumnLike, start: ColumnLike) -> Column:
    """``x[start:]``; NULL (no candidates) when empty or ``start <= 0``."""
    x, start = as_column(x), as_column(start)
    remaining = F.size(x) - start
    return F.when((start > 0) & (remaining > 0), F.slice(x, start + 1, remaining))


def tide_positions(volume_vector: ColumnLike, price_vector: ColumnLike, peak: ColumnLike | None = None) -> dict[str, Column]:
    """``k``, ``m`` and the slice-relative ``n`` of a session, as columns; ``peak`` is ``k`` where it is known."""
    v, p = as_column(volume_vector), as_column(price_vector)
    k = first_position_of_max(v) if peak is None else as_column(peak)
    m = first_position_of_min(head_slice(p, k))
    n = F.when(k >= 0, first_position_of_min(tail_slice(p, k + 1))).otherwise(F.lit(-1))
    return {"k": k, "m": m, "n": n}


def slope(prices: Column, a: Column, b: Column) -> Column:
    """``(P[b] - P[a]) / P[a] / (b - a)``, NULL on a zero or NULL divisor or a missing index."""
    pa, pb = F.get(prices, a), F.get(prices, b)
    return safe_ratio(safe_ratio(pb - pa, pa), b - a)


def tide_values(
    volume_vector: ColumnLike,
    price_vector: ColumnLike,
    k: ColumnLike = "k",
    m: ColumnLike = "m",
    n: ColumnLike = "n",
    absolute_trough: bool = False,
) -> dict[str, Column]:
    """Full, strong and weak tide slopes of a session.

    ``full = slope(m, n)``; ``rise = slope(m, k)`` and ``ebb = slope(k, n)``;
    strong picks ``rise`` when ``V[m] < V[n]`` and weak when ``V[n] < V[m]``,
    NULL ranking below every number.
    """
    v, p = as_column(volume_vector), as_column(price_vector)
    k, m, n = as_column(k), as_column(m), as_column(n)
    if absolute_trough:
        n = F.when(n >= 0, k + 1 + n).otherwise(n)
    rise, ebb = slope(p, m, k), slope(p, k, n)
    vm, vn = F.get(v, m), F.get(v, n)
    return {
        "full": slope(p, m, n),
        "strong": conditional_choice(vm, vn, rise, ebb),
        "weak": conditional_choice(vn, vm, rise, ebb),
    }


def session_tide(
    bars: DataFrame,
    volume: str = "mvol",
    price: str = "close",
    absolute_trough: bool = False,
) -> DataFrame:
    """Reduce bars carrying a smoothed volume to one tide row per session.

    Output: ``symbol, trade_date, k, m, n, peak_close, tide_full, tide_strong, tide_weak``.
    """
    vec = session_vectors(bars, {"v": volume, "p": price})
    # Vectors first, then the peak, then the troughs: in one select, each mention would be computed again.
    staged = vec.select(*SESSION_KEYS, field_vector("v").alias("_v"), field_vector("p").alias("_p"))
    staged = staged.withColumn("k", first_position_of_max("_v"))
    troughs = tide_positions("_v", "_p", "k")
    staged = staged.select("*", troughs["m"].alias("m"), troughs["n"].alias("n"))
    vals = tide_values("_v", "_p", absolute_trough=absolute_trough)
    return staged.select(
        *SESSION_KEYS,
        "k",
        "m",
        "n",
        F.get(F.col("_p"), F.col("k")).alias("peak_close"),
        vals["full"].alias("tide_full"),
        vals["strong"].alias("tide_strong"),
        vals["weak"].alias("tide_weak"),
    )
