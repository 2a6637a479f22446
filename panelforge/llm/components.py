"""Connected components of a large graph, as DataFrame steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.text import stored


def connected_components(edges: DataFrame, max_rounds: int = 50) -> DataFrame:
    """Smallest node reachable from each node of ``edges`` (``a``, ``b``: long).

    Returns ``node`` and ``component`` for every node that has an edge to
    another one; self-loops and NULL ends are ignored.  Each round hangs the
    larger neighbours of every node below its smallest one, then the smaller
    ones, which turns any component into a star in a logarithmic number of
    rounds.  A round's edges are written to the shared work folder.  Hubs only
    ever meet in an aggregate with map-side minimum or in a join whose large
    partitions adaptive execution can split.
    """
    links = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    links = stored(links, "components")
    before = None
    for _ in range(max_rounds):
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            break
        before = state
        links = stored(_small_star(_large_star(links)), "components")
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return links.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    # (v, u) with v > u hangs below u's smallest neighbour.
    return (
        links.select(F.col("v").alias("u"), F.col("u").alias("w")).join(smallest, "u")
        .select(F.col("w").alias("u"), F.col("m").alias("v")).where("u > v").distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    hung = links.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v")
    return hung.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct()
