"""Dealing a corpus into shards of nearly equal bytes by sampled splitters."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.llm.text import stored

_SEED = 0x5EED


def _range_of(key: Column, splitters: list[int]) -> Column:
    """Number of splitters at or below ``key``, found in two short steps."""
    step = max(1, math.isqrt(len(splitters)))
    blocks = [splitters[i : i + step] for i in range(0, len(splitters), step)]
    longs = lambda values: "array(" + ",".join(f"cast({v} as bigint)" for v in values) + ")"
    if not blocks:
        return F.lit(0)
    at_or_below = lambda values: F.size(F.filter(values, lambda s: s <= key))
    block = F.greatest(at_or_below(F.expr(longs([b[0] for b in blocks]))) - 1, F.lit(0))
    return block * step + at_or_below(F.get(F.expr("array(" + ",".join(map(longs, blocks)) + ")"), block))


def shard_by_bytes(
    docs: DataFrame,
    shards: int = 16,
    text_col: str = "text",
    ranges_per_shard: int = 64,
    samples_per_range: int = 50,
    rows_per_piece: int = 20_000_000,
    bytes_per_piece: int = 256_000_000,
) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row so that shards hold nearly equal bytes.

    Rows are ordered by a hash of their text, so equal texts lie together.  A
    sample weighted by size gives splitters that cut this order into ranges of
    about equal bytes.  A range that holds more than its share, or more than
    ``bytes_per_piece`` or ``rows_per_piece``, is subdivided by text; only a text whose copies
    alone exceed these limits is split by row.  Sums over the pieces then place every row exactly:
    a shard takes its share of all bytes, give or take one group of equal
    texts.  ``slot`` numbers a shard's rows from 0 without gaps.

    A row's size is its text's UTF-8 bytes plus 1 (NULL text: 1), returned as
    ``size`` with the text's ``text_crc32`` (NULL text: 0).  Columns of ``docs``
    with these names, in any case, are replaced; others may have any name.  Repeated rows are placed one by one.  An
    empty table gives an empty result.

    Two small aggregates scan the input first; its rows are shuffled once.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    columns = [c for c in docs.columns if c.lower() not in ("size", "text_crc32", "shard", "slot")]
    # The input's columns travel in a struct, out of the way of the names used here.
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in columns)).alias("_input"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("_key"),
        F.xxhash64(F.lit(_SEED), *(F.col(f"`{c}`") for c in columns)).alias("_row"),
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    ranges = shards * ranges_per_shard
    chance = F.lit(ranges * samples_per_range / max(total, 1)) * F.col("size")
    sample = rows.where(F.pmod("_row", F.lit(1_000_003)) / 1_000_003.0 < chance)
    cuts = [i / ranges for i in range(1, ranges)]
    splitters = sample.agg(F.percentile_approx("_key", cuts, 20 * ranges)).first()[0] or []
    rows = rows.withColumn("_range", _range_of(F.col("_key"), sorted(set(splitters))))

    share = max(total / ranges, 1.0)
    limit = min(share, bytes_per_piece)
    filled = rows.groupBy("_range").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).select(
        "_range",
        F.greatest(
            F.when(F.col("bytes") > 2 * share, F.ceil(F.col("bytes") / share)).otherwise(1),
            F.ceil(F.col("bytes") / bytes_per_piece),
            F.ceil(F.col("n") / rows_per_piece),
        ).alias("_parts"),
    )
    # One row per range: at most shards * ranges_per_shard rows are broadcast.
    rows = rows.join(F.broadcast(stored(filled, "ranges")), "_range")
    # Copies that together exceed a limit: fewer texts than there are pieces.
    heavy = rows.where("_parts > 1").groupBy("_range", "_key").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).where(
        (F.col("bytes") > limit) | (F.col("n") > rows_per_piece)
    )
    heavy = stored(heavy.select("_range", "_key", F.lit(True).alias("_heavy")), "heavy-texts")
    by = F.when(F.col("_heavy"), F.col("_row")).otherwise(F.col("_key"))
    rows = rows.join(F.broadcast(heavy), ["_range", "_key"], "left").withColumn("_piece", F.pmod(F.xxhash64(by), F.col("_parts")))
    before = Window.orderBy("_range", "_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.groupBy("_range", "_piece").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).select(
        "_range", "_piece",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_rows_before"),
    )
    # At most about three pieces for each range, beside those that hold bytes_per_piece or rows_per_piece.
    pieces = F.broadcast(stored(pieces, "pieces"))

    piece = Window.partitionBy("_range", "_piece").orderBy("_key")
    upto = F.sum("size").over(piece.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    group = F.sum("size").over(piece.rangeBetween(Window.currentRow, Window.currentRow))
    number = F.row_number().over(Window.partitionBy("_range", "_piece").orderBy("_key", "_row"))

    def placed(of: DataFrame) -> DataFrame:
        seen = of.withColumns({"_upto": upto, "_group": group, "_number": number}).join(pieces, ["_range", "_piece"])
        middle = F.col("_bytes_before") + F.col("_upto") - F.col("_group") / 2
        return seen.withColumns({
            "shard": F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int"),
            "_rank": F.col("_rows_before") + F.col("_number") - 1,
        })

    narrow = placed(rows.select("_range", "_piece", "_key", "_row", "size"))
    first = stored(narrow.groupBy("shard").agg(F.min("_rank").alias("_first")), "shards")
    return placed(rows).join(F.broadcast(first), "shard").select(
        *(F.col("_input")[c].alias(c) for c in columns), "size", "text_crc32", "shard", (F.col("_rank") - F.col("_first")).alias("slot")
    )
