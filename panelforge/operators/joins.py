"""Left joins that keep the spine's rows.

Every join here is a left equi-join on the keys that both sides declare,
out of ``symbol``, ``trade_date`` and ``trade_time``; the spine (left side)
fixes the row set.  Right sides with repeated keys are first reduced to one
row per key (:func:`first_match`) so that a spine row is never multiplied.

No join algorithm is forced except where the right side's size is bounded by
construction (a benchmark series has one row per trading day).  Elsewhere
Spark's size check decides: a right side under
``spark.sql.autoBroadcastJoinThreshold`` is broadcast, and a larger one gets
a shuffle join, re-planned at run time by adaptive execution.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STANDARD_KEYS = ("symbol", "trade_date", "trade_time")


def shared_keys(left: DataFrame, right: DataFrame, candidates: Sequence[str] = STANDARD_KEYS) -> list[str]:
    """Standard keys present on both sides."""
    return [k for k in candidates if k in left.columns and k in right.columns]


def _in_left_order(joined: DataFrame, left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left columns first, in their order, then the right side's non-key columns."""
    return joined.select(*left.columns, *[c for c in right.columns if c not in keys])


def left_join(left: DataFrame, right: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Left join on ``keys`` (default: the standard keys both sides declare)."""
    keys = list(keys) if keys is not None else shared_keys(left, right)
    if not keys:
        raise ValueError("the two sides share no key")
    return _in_left_order(left.join(right, keys, "left"), left, right, keys)


def join_daily_panels(left: DataFrame, right: DataFrame, section: str | None = None, parts: int = 4) -> DataFrame:
    """Two daily panels joined on ``(symbol, trade_date)``.

    ``section`` names a column of ``left``, such as its factor, when the symbols of
    each date and section are compared next.  The joined rows then lie by date and
    ``part``, an added number that a section's rows share, and windows and groups over
    ``trade_date``, ``part`` and more need no further shuffle.  ``right`` must have one row per key.
    """
    keys = ["symbol", "trade_date"]
    if section is None:
        return left_join(left, right, keys)
    rows = left.select("*", F.pmod(F.xxhash64(section), F.lit(parts)).cast("int").alias("part"), F.lit(True).alias("_left"))
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    both = rows.unionByName(right.dropna(subset=keys).select("*", every_part.alias("part")), allowMissingColumns=True)
    same = Window.partitionBy("trade_date", "part", "symbol")
    matched = [F.max(c).over(same).alias(c) for c in right.columns if c not in keys]
    return both.repartition("trade_date", "part").select(*left.columns, "part", "_left", *matched).where("_left").drop("_left")


def join_minute_daily(minute: DataFrame, daily: DataFrame) -> DataFrame:
    """Each minute bar gets its session's daily values; the minute side fixes the rows."""
    if "trade_time" not in minute.columns:
        raise ValueError("the minute table must be on the left")
    return left_join(minute, daily, ["symbol", "trade_date"])


def join_benchmark(left: DataFrame, series: DataFrame) -> DataFrame:
    """Attach a market series (no symbol, one row per trading day) to every row.

    The series is broadcast: it holds at most one row per calendar day.
    """
    joined = left.join(F.broadcast(series), "trade_date", "left")
    return _in_left_order(joined, left, series, ["trade_date"])


def join_minute_panels(left: DataFrame, right: DataFrame) -> DataFrame:
    return left_join(left, right, ["symbol", "trade_date", "trade_time"])


def join_static(left: DataFrame, attributes: DataFrame) -> DataFrame:
    """Attach undated per-symbol attributes."""
    return left_join(left, attributes, ["symbol"])


def first_match(right: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One right row per key: the smallest under ``order``.

    Implemented as ``min`` over a struct led by the ordering columns, an
    aggregate with a map-side partial step, so a key repeated in a third of
    the rows still collapses before the shuffle.
    """
    values = [c for c in right.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in values])
    best = right.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in values])


def nulls_last(c: str) -> list[Column]:
    """Ordering columns that sort ``c`` ascending with NULL last."""
    return [F.col(c).isNull(), F.col(c)]


def join_first_match(left: DataFrame, right: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Left join keeping exactly one right match per left row."""
    return left_join(left, first_match(right, keys, order), keys)


@dataclass(frozen=True)
class JoinStep:
    """A source to join onto the spine, on the standard keys both declare."""

    frame: DataFrame
    broadcast: bool = False


def join_chain(spine: DataFrame, steps: Sequence[JoinStep]) -> DataFrame:
    """Join later sources onto the spine, left to right."""

    def step(acc: DataFrame, s: JoinStep) -> DataFrame:
        keys = shared_keys(acc, s.frame)
        right = F.broadcast(s.frame) if s.broadcast else s.frame
        return _in_left_order(acc.join(right, keys, "left"), acc, s.frame, keys)

    return reduce(step, steps, spine)


def join_factors(first: DataFrame, second: DataFrame, keys: Sequence[str] = ("symbol", "trade_date")) -> DataFrame:
    """Align two factor results; the first fixes the rows."""
    return left_join(first, second, list(keys))
