"""Per-symbol time-series operators: lags, shifts and trailing windows.

Frames are counted in rows, whatever the calendar gap.  A trailing window of
``k`` rows is NULL on a group's first ``k - 1`` rows (warm-up) and otherwise
aggregates the non-NULL values of the current and ``k - 1`` previous rows.
Warm-up is decided by ``row_number`` so that a partial frame never leaks out.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from panelforge.functions.columns import ColumnLike, as_column

SYMBOL = "symbol"
DATE = "trade_date"
TIME = "trade_time"


def symbol_window(order: Sequence[str] = (DATE,), partition: Sequence[str] = (SYMBOL,)) -> WindowSpec:
    """Rows of one symbol (or another partition) in time order."""
    return Window.partitionBy(*partition).orderBy(*order)


def by_symbol_daily() -> WindowSpec:
    return symbol_window((DATE,))


def by_symbol_minute() -> WindowSpec:
    return symbol_window((DATE, TIME))


def by_session() -> WindowSpec:
    return symbol_window((TIME,), (SYMBOL, DATE))


def previous_value(x: ColumnLike, window: WindowSpec | None = None) -> Column:
    """Value of the previous row of the group; NULL on the first row."""
    return F.lag(as_column(x), 1).over(window or by_symbol_daily())


def shift_rows(x: ColumnLike, k: int, window: WindowSpec) -> Column:
    """Value ``k`` rows earlier (``k < 0`` looks ahead)."""
    if k >= 0:
        return F.lag(as_column(x), k).over(window)
    return F.lead(as_column(x), -k).over(window)


def rolling(
    aggregate: Callable[[Column], Column],
    x: ColumnLike,
    k: int,
    window: WindowSpec | None = None,
) -> Column:
    """``aggregate`` over the trailing ``k`` rows, NULL during the first ``k - 1`` rows."""
    w = window or by_symbol_daily()
    framed = aggregate(as_column(x)).over(w.rowsBetween(1 - k, 0))
    return F.when(F.row_number().over(w) >= k, framed)


def rolling_sum(x: ColumnLike, k: int, window: WindowSpec | None = None) -> Column:
    return rolling(F.sum, x, k, window)


def rolling_mean(x: ColumnLike, k: int, window: WindowSpec | None = None) -> Column:
    return rolling(F.avg, x, k, window)


def rolling_std(x: ColumnLike, k: int, window: WindowSpec | None = None) -> Column:
    """Sample standard deviation; NULL with fewer than two non-NULL values."""
    return rolling(F.stddev_samp, x, k, window)


def lagged_window_sum(x: ColumnLike, length: int, shift: int, window: WindowSpec) -> Column:
    """Sum of ``length`` rows ending ``shift`` rows before the current one.

    Defined only once a full ``length``-row sum exists at the shifted row,
    i.e. from row ``length + shift`` (one-based) on; a negative shift looks
    ahead and also needs the shifted row to exist.
    """
    frame = window.rowsBetween(-(length - 1) - shift, -shift)
    total = F.sum(as_column(x)).over(frame)
    ready = F.row_number().over(window) >= length + shift
    if shift < 0:
        ready = ready & F.lead(F.lit(1), -shift).over(window).isNotNull()
    return F.when(ready, total)
