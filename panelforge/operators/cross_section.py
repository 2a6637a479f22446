"""Cross-sectional operators: statistics over all symbols of one date.

:func:`with_date_means` computes the date means of a frame in one aggregate,
combined map-side, and broadcasts them back: the result holds one row per
trading day, however many symbols there are.  No task gathers the rows of a
date, and the frame itself isn't shuffled.  The operators below are plain
column expressions over such a frame.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.functions.columns import ColumnLike, as_column, below_with_tolerance
from panelforge.session import staged

DATE = "trade_date"


def _mean_name(x: str, within: Sequence[str] = ()) -> str:
    return "_".join(["", x, *within, "date_mean"])


def with_date_means(frame: DataFrame, columns: Iterable[str], within: Sequence[str] = (), written: bool = False) -> DataFrame:
    """``frame`` with the date means of ``columns``, for :func:`date_mean` to read.

    With ``within``, a date's rows are first split by these columns, such as an
    industry.  Means nothing reads are pruned away.  The frame is read twice, so a
    costly one is best written out first.  With ``written`` the means are computed at once and
    written out, so that later steps don't repeat this reading.  A row without a date or group has no mean.
    """
    keys = {DATE: "_mean_date", **{c: f"_mean_{c}" for c in within}}
    means = frame.groupBy(*(F.col(c).alias(k) for c, k in keys.items())).agg(*(F.avg(c).alias(_mean_name(c, within)) for c in columns))
    if written:
        means = staged(means, "date-means")
    # One row per day is bounded by the calendar; groups of a day aren't, so there Spark decides.
    right = means if within else F.broadcast(means)
    return frame.join(right, [F.col(c) == F.col(k) for c, k in keys.items()], "left").drop(*keys.values())


def date_mean(x: str, within: Sequence[str] = ()) -> Column:
    """Mean of the non-NULL values of column ``x`` on the row's date (and group); NULL when there are none."""
    return F.col(_mean_name(x, within))


def cross_section_fill(x: str) -> Column:
    """Replace NULL by the date mean; an all-NULL date stays NULL.

    Non-NULL values are unchanged and the date mean is unchanged by the fill.
    """
    return F.coalesce(F.col(x), date_mean(x))


def conditional_reversal(a: str, b: str, rel_tol: float = 1e-12) -> Column:
    """``-a`` where ``b`` is below its date mean, else ``0.0``.

    "Below" means ``b < mu - rel_tol * |mu|``: a ``b`` equal to the mean up to
    rounding is not below, so the result does not depend on summation order.
    A NULL ``b`` or mean is never below.  A NULL ``a`` leaves a NULL, which
    :func:`cross_section_fill` fills in a second pass.
    """
    return F.when(below_with_tolerance(F.col(b), date_mean(b), rel_tol), -F.col(a)).otherwise(F.lit(0.0))


def global_reversal(a: ColumnLike, b: ColumnLike, overall_mean: ColumnLike, rel_tol: float = 1e-12) -> Column:
    """Reversal against a mean over the whole table instead of per date.

    ``overall_mean`` is a column holding that one number, typically joined
    from a one-row aggregate.
    """
    a, b = as_column(a), as_column(b)
    return F.when(below_with_tolerance(b, as_column(overall_mean), rel_tol), -a).otherwise(F.lit(0.0))
