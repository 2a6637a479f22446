"""Factor values without what groups and a continuous exposure explain of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.columns import safe_ratio


def neutral_values(
    df: DataFrame, value: str, exposure: str, group: str, within: Sequence[str] = ("factor", "trade_date"), out: str = "neutral"
) -> DataFrame:
    """Add ``out``, what is left of ``value`` after least squares on ``exposure`` and one constant per ``group``.

    There is one fit for each combination of ``within``, such as a factor on a
    date.  Rows with a NULL value or exposure stay out of it and get NULL; NULL is a
    group like any other.  Where no group varies in its exposure, only the
    groups' means are taken off.  A rest below 1e-9 times the fit's largest value is rounding, and becomes 0.

    With a constant per group, the slope follows from each group's own spread.
    A fit has at most one row per listed symbol.  Rows that already lie by some of ``within`` aren't shuffled.
    """
    x, y, g = F.col(exposure).cast("double"), F.col(value), F.col(group)
    used = x.isNotNull() & y.isNotNull()
    for k in within:
        used = used & F.col(k).isNotNull()
    of_fit, of_group = Window.partitionBy(*within), Window.partitionBy(*within, g)
    centred = {"_dx": F.when(used, x) - F.avg(F.when(used, x)).over(of_group), "_dy": F.when(used, y) - F.avg(F.when(used, y)).over(of_group)}
    rows = df.select("*", *[c.alias(n) for n, c in centred.items()])
    dx, dy = F.col("_dx"), F.col("_dy")
    fitted = rows.select(
        "*", F.sum(dx * dy).over(of_fit).alias("_xy"), F.sum(dx * dx).over(of_fit).alias("_xx"),
        F.max(F.when(used, F.abs(y))).over(of_fit).alias("_largest"),
    )
    rest = dy - F.coalesce(safe_ratio("_xy", "_xx"), F.lit(0.0)) * dx
    left = F.when(used, F.when(F.abs(rest) < 1e-9 * F.col("_largest"), 0.0).otherwise(rest))
    return fitted.select(*df.columns, left.alias(out))
