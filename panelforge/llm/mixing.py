"""Mixing sources to target weights by fitting each source's word budget."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.llm.text import stored, word_count

WEIGHTS = (5.0, 2.0, 1.0)
_HASH_SLOTS = 1024


def source_targets(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Share the sum of ``sizes`` by weight, no source above ``most`` times its size.

    What a capped source can't take is shared again among the others.
    """
    targets = [0.0] * len(sizes)
    open_, budget = set(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = budget / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        if not full:
            for i in open_:
                targets[i] = unit * weights[i]
            break
        for i in full:
            targets[i] = float(most * sizes[i])
            budget -= targets[i]
        open_ -= full
    return targets


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words meet ``budget``.

    ``lengths`` are distinct and positive.  Every length first gives its
    proportional share, rounded down, and then one more document while the
    budget is far off; a bounded-knapsack table closes the rest with the
    largest reachable sum that doesn't exceed it.
    """
    total = int((lengths * counts).sum())
    budget = min(budget, total)
    if budget <= 0:
        return np.zeros_like(counts)
    share = counts * (budget / total)
    taken = np.minimum(np.floor(share).astype(np.int64), counts)
    left = budget - int((taken * lengths).sum())
    near = 4 * int(lengths.max())
    for i in np.argsort(taken - share, kind="stable"):
        if left <= near:
            break
        if taken[i] < counts[i]:
            taken[i] += 1
            left -= int(lengths[i])

    reached = np.zeros(left + 1, bool)
    reached[0] = True
    came_from: list[tuple[int, int]] = []
    last = np.full(left + 1, -1, np.int64)
    for i in np.argsort(lengths, kind="stable")[::-1]:
        spare, copies = min(int(counts[i] - taken[i]), left // int(lengths[i])), 1
        while spare > 0 and not reached[left]:
            copies = min(copies, spare)
            step = copies * int(lengths[i])
            new = np.flatnonzero(reached[: left + 1 - step]) + step
            new = new[~reached[new]]
            last[new] = len(came_from)
            reached[new] = True
            came_from.append((i, copies))
            spare, copies = spare - copies, 2 * copies
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, copies = came_from[last[at]]
        taken[i] += copies
        at -= copies * int(lengths[i])
    return taken


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    most_repeats: int = 3,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often each document is taken so that sources meet their target weights.

    Sources in code-point order, NULL last, get ``weights`` in turn, and all
    targets together equal the words of the input.  Returns per input row
    ``doc_id``, ``source``, ``size`` (words; NULL text: 0), ``source_size``,
    ``target`` (its source's), ``copies`` and ``taken`` (words, repeats
    counted).  A source takes all its documents as often as its target allows;
    a budget fitted on the count of documents by length picks those taken once
    more, in the order of a seeded hash, so reruns agree.  Documents without
    words count nothing and are taken with the whole rounds only.  Repeated
    rows are documents of their own.  An empty table gives an empty result.

    The driver sees one row per source; the budgets are fitted per source on
    one row per distinct length.
    """
    sized = stored(
        docs.select(
            F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
            F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("_order"),
        ).withColumn("_slot", F.pmod("_order", F.lit(_HASH_SLOTS))),
        "sizes",
    )
    by_slot = sized.groupBy("source", "size", "_slot").agg(F.count("*").alias("n"))
    totals = by_slot.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("total")).collect()
    totals = sorted(totals, key=lambda r: (r.source is None, r.source))
    sizes = [int(r.total) for r in totals]
    turn = [float(weights[i % len(weights)]) for i in range(len(sizes))]
    targets = source_targets(sizes, turn, most_repeats)
    plan = docs.sparkSession.createDataFrame(
        [
            (r.source, s, t, rounds := min(most_repeats, int(t // s)) if s else 1, round(t - rounds * s) if s else 0)
            for r, s, t in zip(totals, sizes, targets, strict=True)
        ],
        "source string, source_size long, target double, rounds int, rest long",
    )

    def fit(lengths: pd.DataFrame) -> pd.DataFrame:
        lengths = lengths.sort_values("size")
        extra = fit_budget(lengths["size"].to_numpy(), lengths["n"].to_numpy(), int(lengths["rest"].iloc[0]))
        return pd.DataFrame({"source": lengths["source"], "size": lengths["size"], "extra": extra})

    lengths = by_slot.where("size > 0").groupBy("source", "size").agg(F.sum("n").alias("n"))
    more = (
        lengths.join(plan, lengths["source"].eqNullSafe(plan["source"]))
        .select(lengths["source"], "size", "n", "rest").where("rest > 0")
        .groupBy("source").applyInPandas(fit, "source string, size long, extra long").where("extra > 0")
    )
    # Rank of a document among those of its source and length, hash slot by hash slot.
    earlier = Window.partitionBy("source", "size").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = by_slot.withColumn("_before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    same = lambda a, b, names: [a[c].eqNullSafe(b[c]) for c in names]
    slots = slots.join(more, same(slots, more, ("source", "size"))).select(
        slots["source"], slots["size"], "_slot", (F.col("extra") - F.col("_before")).alias("_open")
    ).where("_open > 0")
    within = Window.partitionBy("source", "size", "_slot").orderBy("_order", "doc_id")
    ranked = sized.withColumn("_rank", F.row_number().over(within))
    chosen = ranked.join(slots, same(ranked, slots, ("source", "size", "_slot")), "left").select(
        "doc_id", ranked["source"], ranked["size"], F.coalesce(F.col("_rank") <= F.col("_open"), F.lit(False)).cast("int").alias("once_more")
    )
    copies = F.col("rounds") + F.col("once_more")
    return chosen.join(plan, chosen["source"].eqNullSafe(plan["source"])).select(
        "doc_id", chosen["source"], "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken")
    )
