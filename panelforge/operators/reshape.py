"""Reshaping and presentation of factor results."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.functions import report_round


def to_long_format(df: DataFrame, keys: Sequence[str], factors: Sequence[str]) -> DataFrame:
    """One ``(keys..., factor, value)`` row per input row and factor column, NULL values kept."""
    narrowed = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in factors])
    return narrowed.unpivot(list(keys), list(factors), "factor", "value")


def union_factors(parts: Iterable[DataFrame]) -> DataFrame:
    """Stack long factor tables computed on different row sets; no row is merged."""
    parts = list(parts)
    if not parts:
        raise ValueError("nothing to stack")
    return reduce(lambda a, b: a.unionByName(b), parts)


def to_wide_panel(long: DataFrame, factors: Sequence[str], keys: Sequence[str] = ("symbol", "trade_date")) -> DataFrame:
    """One row per key present in any factor, one column per factor.

    A ``groupBy`` on the key with one conditional aggregate per factor: the
    factor list is known up front, so no pivot discovery pass is needed, and
    partial aggregation runs before the shuffle.
    """
    picks = [F.max(F.when(F.col("factor") == F.lit(f), F.col("value"))).alias(f) for f in factors]
    return long.where(F.col("factor").isin(list(factors))).groupBy(*keys).agg(*picks)


def ordered_output(df: DataFrame, order: Sequence[str] = ("trade_date", "symbol")) -> DataFrame:
    """Rows sorted by the given keys; a range-partitioned global sort."""
    return df.orderBy(*order)


def factor_preview(long: DataFrame, factors: Sequence[str], rows: int = 10) -> DataFrame:
    """Up to ``rows`` rows of each named factor.

    Each factor gets its own limit, which Spark runs as a per-partition limit
    followed by a limit over at most ``rows`` rows per partition, so no task
    ever holds a whole factor.
    """
    parts = [long.where(F.col("factor") == F.lit(f)).limit(rows) for f in factors]
    return union_factors(parts)


def latest_per_symbol(df: DataFrame, date: str = "trade_date", key: str = "symbol") -> DataFrame:
    """Each symbol's row with the greatest date (unique per symbol).

    ``max_by`` per column gives a hash aggregate with map-side partial
    aggregation; no window or sort over a symbol's history is needed.
    """
    others = [c for c in df.columns if c not in (key, date)]
    return df.groupBy(key).agg(
        F.max(date).alias(date), *[F.max_by(c, date).alias(c) for c in others]
    ).select(*df.columns)


def present(df: DataFrame, digits: int | None = 6, columns: Sequence[str] | None = None) -> DataFrame:
    """Round computed double columns for reporting.

    ``columns`` names the columns to round (default: every double column);
    values carried unchanged from the input should be left out so that they
    stay bit-identical.  ``digits=None`` keeps full precision.
    """
    if digits is None:
        return df
    doubles = {f.name for f in df.schema.fields if f.dataType.typeName() == "double"}
    chosen = doubles if columns is None else doubles & set(columns)
    return df.select(
        *[report_round(F.col(c), digits).alias(c) if c in chosen else F.col(c) for c in df.columns]
    )
